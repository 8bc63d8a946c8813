-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH monthly AS (
  SELECT r.facility_id, CAST(date_trunc('month', r.reading_ts) AS DATE) AS month,
         sum(r.gas_kwh * fg.kgco2e_per_kwh + r.electricity_kwh * fe.kgco2e_per_kwh) / 1000 AS t
  FROM energy_readings r
  JOIN facilities f ON f.facility_id = r.facility_id
  JOIN emission_factors fe ON fe.grid_region = f.grid_region AND fe.fuel = 'electricity'
       AND CAST(r.reading_ts AS DATE) BETWEEN fe.valid_from AND fe.valid_to
  JOIN emission_factors fg ON fg.grid_region = f.grid_region AND fg.fuel = 'gas'
       AND CAST(r.reading_ts AS DATE) BETWEEN fg.valid_from AND fg.valid_to
  GROUP BY ALL
),
bounds AS (SELECT facility_id, min(reading_ts) AS lo, max(reading_ts) + INTERVAL 1 HOUR AS hi FROM energy_readings GROUP BY ALL),
months AS (
  SELECT m.*, year(month) * 12 + month(month) - 1 AS n FROM monthly m JOIN bounds b USING (facility_id)
  WHERE lo <= month AND month + INTERVAL 1 MONTH <= hi AND t IS NOT NULL
),
totals AS (
  SELECT a.facility_id, a.month, a.n, sum(b.t) AS t
  FROM months a JOIN months b ON b.facility_id = a.facility_id AND b.n BETWEEN a.n - 11 AND a.n
  GROUP BY ALL HAVING count(*) = 12
),
trend AS (
  SELECT facility_id, max(month) AS last_month, max(n) AS n, arg_max(t, n) AS now, CASE WHEN count(*) >= 3 THEN 12 * regr_slope(t, n) END AS slope
  FROM totals GROUP BY ALL
),
ahead AS (
  SELECT g.facility_id, target_year, last_month, now, slope,
         CASE WHEN slope IS NOT NULL THEN greatest(now + slope * greatest(target_year * 12 + 11 - n, 0) / 12, 0) END AS forecast,
         baseline_tco2e * (1 - target_reduction_pct / 100) AS goal
  FROM targets g LEFT JOIN trend t ON t.facility_id = g.facility_id WHERE scope = 'facility'
)
SELECT facility_id, target_year, last_month, round(now, 3) AS current_tco2e, round(slope, 3) AS trend_tco2e_per_year,
       round(forecast, 3) AS forecast_tco2e, round(goal, 3) AS goal_tco2e, round(forecast - goal, 3) AS gap_tco2e, forecast <= goal AS meets_goal
FROM ahead
