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
site AS (
  SELECT f.facility_id, coalesce(sum(p.tot), 0) AS kg
  FROM facilities f LEFT JOIN p ON p.facility_id = f.facility_id
    AND p.reading_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND p.reading_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  GROUP BY f.facility_id
)
SELECT 'facility' AS scope, facility_id, 2024 AS baseline_year, round(CAST(kg AS DECIMAL(30,9)) * 0.001, 3)::DOUBLE AS baseline_tco2e FROM site
UNION ALL
SELECT 'org', NULL, 2024, round(CAST(coalesce(sum(kg), 0) AS DECIMAL(30,9)) * 0.001, 3)::DOUBLE FROM site
