-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH p AS (
  SELECT r.*, CAST(r.reading_ts AS DATE) AS d,
         fe.kgco2e_per_kwh::DECIMAL(12,6) AS ef, fg.kgco2e_per_kwh::DECIMAL(12,6) AS gf,
         r.gas_kwh::DECIMAL(18,3) * fg.kgco2e_per_kwh::DECIMAL(12,6) AS s1,
         r.electricity_kwh::DECIMAL(18,3) * fe.kgco2e_per_kwh::DECIMAL(12,6) AS s2,
         r.gas_kwh::DECIMAL(18,3) * fg.kgco2e_per_kwh::DECIMAL(12,6)
           + r.electricity_kwh::DECIMAL(18,3) * fe.kgco2e_per_kwh::DECIMAL(12,6) AS tot
  FROM energy_readings r
  JOIN facilities f ON f.facility_id = r.facility_id
  JOIN emission_factors fe ON fe.grid_region = f.grid_region AND fe.fuel = 'electricity'
       AND CAST(r.reading_ts AS DATE) BETWEEN fe.valid_from AND fe.valid_to
  JOIN emission_factors fg ON fg.grid_region = f.grid_region AND fg.fuel = 'gas'
       AND CAST(r.reading_ts AS DATE) BETWEEN fg.valid_from AND fg.valid_to
),
now AS (SELECT facility_id, max(reading_ts) AS now_ts FROM energy_readings GROUP BY facility_id),
tr AS (
  SELECT n.facility_id, n.now_ts, sum(p.tot) AS kg, count(p.d) AS n
  FROM now n JOIN facilities f ON f.facility_id = n.facility_id
  LEFT JOIN p ON p.facility_id = n.facility_id AND p.reading_ts > n.now_ts - INTERVAL 365 DAY
  GROUP BY n.facility_id, n.now_ts
),
t AS (SELECT DISTINCT * FROM targets WHERE scope = 'facility'),
pr AS (
  SELECT tr.facility_id, tr.now_ts, t.baseline_year, t.baseline_tco2e, t.target_year, t.target_reduction_pct,
         round(CAST(tr.kg AS DECIMAL(30,9)) * 0.001, 3)::DOUBLE AS current_12mo_tco2e,
         CAST(CAST(tr.kg AS DECIMAL(30,9)) * 0.001 AS DOUBLE) AS cur,
         CASE WHEN t.baseline_tco2e <> 0 THEN (t.baseline_tco2e - CAST(CAST(tr.kg AS DECIMAL(30,9)) * 0.001 AS DOUBLE)) / t.baseline_tco2e * 100 END AS ach,
         CASE WHEN t.target_year <> t.baseline_year
              THEN t.target_reduction_pct * (year(tr.now_ts) - t.baseline_year) / (t.target_year - t.baseline_year) END AS req
  FROM tr JOIN t ON t.facility_id = tr.facility_id
  WHERE tr.n > 0
)
SELECT facility_id, baseline_tco2e, current_12mo_tco2e, round(ach, 1) AS pct_reduction_so_far FROM pr WHERE ach < 0
