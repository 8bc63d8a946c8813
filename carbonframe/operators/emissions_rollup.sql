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
g AS (
  SELECT CASE WHEN grouping(facility_id) = 0 THEN 'facility' ELSE 'portfolio' END AS level,
         facility_id, CAST(date_trunc('month', reading_ts) AS DATE) AS period_start,
         sum(s1) AS s1, sum(s2) AS s2, sum(tot) AS tot, count(*) AS n
  FROM p GROUP BY GROUPING SETS ((facility_id, CAST(date_trunc('month', reading_ts) AS DATE)), (CAST(date_trunc('month', reading_ts) AS DATE)))
)
SELECT level, facility_id, period_start, round(CAST(s1 AS DECIMAL(30,9)) * 0.001, 3)::DOUBLE AS scope1_tco2e, round(CAST(s2 AS DECIMAL(30,9)) * 0.001, 3)::DOUBLE AS scope2_tco2e,
       round(CAST(tot AS DECIMAL(30,9)) * 0.001, 3)::DOUBLE AS total_tco2e, n::BIGINT AS n_readings
FROM g
