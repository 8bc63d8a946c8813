-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH bounds AS (SELECT facility_id, min(reading_ts) AS lo, max(reading_ts) + INTERVAL 1 HOUR AS hi FROM energy_readings GROUP BY ALL),
goals AS (
  SELECT g.facility_id, g.baseline_year, g.baseline_tco2e, f.grid_region, f.city, b.lo, b.hi,
         CASE WHEN b.lo <= make_timestamp(year(b.hi) - 1, 1, 1, 0, 0, 0) THEN year(b.hi) - 1 END AS current_year
  FROM targets g JOIN facilities f ON f.facility_id = g.facility_id LEFT JOIN bounds b ON b.facility_id = g.facility_id
  WHERE g.scope = 'facility'
),
used AS (
  SELECT facility_id, CAST(date_trunc('month', reading_ts) AS DATE) AS month, 'electricity' AS fuel, sum(electricity_kwh) AS kwh FROM energy_readings GROUP BY ALL
  UNION ALL SELECT facility_id, CAST(date_trunc('month', reading_ts) AS DATE), 'gas', sum(gas_kwh) FROM energy_readings GROUP BY ALL
),
felt AS (
  SELECT city, CAST(date_trunc('month', weather_ts) AS DATE) AS month, 'electricity' AS fuel, sum(cooling_degree_hours::DECIMAL(18,6))::DOUBLE AS dh FROM weather GROUP BY ALL
  UNION ALL SELECT city, CAST(date_trunc('month', weather_ts) AS DATE), 'gas', sum(heating_degree_hours::DECIMAL(18,6))::DOUBLE FROM weather GROUP BY ALL
),
training AS (
  SELECT g.facility_id, u.fuel, u.kwh, a.dh, b.dh AS later, u.kwh / day(last_day(u.month)) AS y, a.dh / day(last_day(u.month)) AS x
  FROM goals g JOIN used u ON u.facility_id = g.facility_id AND year(u.month) = g.baseline_year
       AND u.kwh IS NOT NULL AND g.lo <= u.month AND u.month + INTERVAL 1 MONTH <= g.hi
  JOIN felt a ON a.city = g.city AND a.fuel = u.fuel AND a.month = u.month AND a.dh IS NOT NULL
  LEFT JOIN felt b ON b.city = g.city AND b.fuel = u.fuel AND b.month = make_date(g.current_year, month(u.month), 1)
),
fits AS (
  SELECT facility_id, fuel, sum(kwh) AS kwh, CASE WHEN max(x) > min(x) THEN regr_slope(y, x) ELSE 0 END * CASE WHEN count(later) = count(*) THEN sum(later - dh) END AS shift
  FROM training GROUP BY ALL HAVING count(*) >= 3
),
effect AS (
  SELECT g.facility_id, CASE WHEN count(*) = 2 AND count(shift) = 2 AND sum(kgco2e_per_kwh * kwh) <> 0 THEN sum(kgco2e_per_kwh * shift) / sum(kgco2e_per_kwh * kwh) END AS effect
  FROM goals g JOIN fits USING (facility_id) JOIN emission_factors ef ON ef.grid_region = g.grid_region AND ef.fuel = fits.fuel
       AND make_date(g.baseline_year, 12, 31) BETWEEN ef.valid_from AND ef.valid_to
  GROUP BY g.facility_id
),
now AS (
  SELECT g.facility_id, sum(r.gas_kwh * fg.kgco2e_per_kwh + r.electricity_kwh * fe.kgco2e_per_kwh) / 1000 AS t
  FROM goals g JOIN energy_readings r ON r.facility_id = g.facility_id AND year(r.reading_ts) = g.current_year
  JOIN emission_factors fe ON fe.grid_region = g.grid_region AND fe.fuel = 'electricity' AND CAST(r.reading_ts AS DATE) BETWEEN fe.valid_from AND fe.valid_to
  JOIN emission_factors fg ON fg.grid_region = g.grid_region AND fg.fuel = 'gas' AND CAST(r.reading_ts AS DATE) BETWEEN fg.valid_from AND fg.valid_to
  GROUP BY ALL
),
joined AS (
  SELECT g.*, baseline_tco2e * (1 + effect) AS adjusted, t FROM goals g LEFT JOIN effect USING (facility_id) LEFT JOIN now USING (facility_id)
)
SELECT facility_id, baseline_year, current_year::INT AS current_year, round(baseline_tco2e, 3) AS baseline_tco2e, round(adjusted, 3) AS adjusted_baseline_tco2e,
       round(t, 3) AS current_tco2e, round((baseline_tco2e - t) / nullif(baseline_tco2e, 0) * 100, 1) AS reduction_pct,
       round((adjusted - t) / nullif(adjusted, 0) * 100, 1) AS adjusted_reduction_pct
FROM joined
