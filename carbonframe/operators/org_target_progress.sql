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
now AS (SELECT max(reading_ts) AS now_ts FROM energy_readings),
cur AS (
  SELECT sum(p.tot) AS kg, count(DISTINCT p.facility_id) AS n_sites
  FROM p, now WHERE p.reading_ts > now.now_ts - INTERVAL 365 DAY
),
o AS (SELECT DISTINCT * FROM targets WHERE scope = 'org'),
x AS (
  SELECT now.now_ts, o.*, cur.kg, cur.n_sites,
         CAST(CAST(cur.kg AS DECIMAL(30,9)) * 0.001 AS DOUBLE) AS c,
         CASE WHEN o.baseline_tco2e <> 0 THEN (o.baseline_tco2e - CAST(CAST(cur.kg AS DECIMAL(30,9)) * 0.001 AS DOUBLE)) / o.baseline_tco2e * 100 END AS ach,
         CASE WHEN o.target_year <> o.baseline_year
              THEN o.target_reduction_pct * (year(now.now_ts) - o.baseline_year) / (o.target_year - o.baseline_year) END AS req
  FROM o, now, cur
)
SELECT now_ts, baseline_year, baseline_tco2e, target_year, target_reduction_pct, round(CAST(kg AS DECIMAL(30,9)) * 0.001, 3)::DOUBLE AS current_12mo_tco2e,
       round(ach, 1) AS pct_reduction_so_far, round(req, 1) AS required_reduction_by_now_pct, ach >= req AS on_track,
       n_sites::BIGINT AS n_sites
FROM x
