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
un AS (
  SELECT w.request_id, count(r.reading_ts) AS n
  FROM window_requests w
  LEFT JOIN energy_readings r ON r.facility_id = w.facility_id
    AND r.reading_ts >= CAST(w.start_date AS TIMESTAMPTZ) AND r.reading_ts < CAST(w.end_date + 1 AS TIMESTAMPTZ)
  GROUP BY w.request_id
),
pe AS (
  SELECT w.request_id,
         round(CAST(coalesce(sum(p.s1), 0) AS DECIMAL(30,9)) * 0.001, 3)::DOUBLE AS scope1_tco2e,
         round(CAST(coalesce(sum(p.s2), 0) AS DECIMAL(30,9)) * 0.001, 3)::DOUBLE AS scope2_tco2e,
         round(CAST(coalesce(sum(p.tot), 0) AS DECIMAL(30,9)) * 0.001, 3)::DOUBLE AS total_tco2e,
         round(coalesce(sum(p.electricity_kwh::DECIMAL(18,3)), 0), 1)::DOUBLE AS electricity_kwh,
         round(coalesce(sum(p.gas_kwh::DECIMAL(18,3)), 0), 1)::DOUBLE AS gas_kwh,
         count(p.d)::BIGINT AS n_priced
  FROM window_requests w
  LEFT JOIN p ON p.facility_id = w.facility_id
    AND p.reading_ts >= CAST(w.start_date AS TIMESTAMPTZ) AND p.reading_ts < CAST(w.end_date + 1 AS TIMESTAMPTZ)
  GROUP BY w.request_id
)
SELECT pe.*, (un.n - pe.n_priced)::BIGINT AS n_unpriced FROM pe JOIN un USING (request_id)
