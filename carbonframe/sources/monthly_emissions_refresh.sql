-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY received_ts DESC,
           CASE source WHEN 'meter' THEN 3 WHEN 'manual' THEN 2 WHEN 'estimate' THEN 1 ELSE 0 END DESC,
           electricity_kwh DESC NULLS LAST, gas_kwh DESC NULLS LAST) AS rn
    FROM energy_readings
  ) WHERE rn = 1
)
SELECT r.facility_id, CAST(date_trunc('month', r.reading_ts) AS DATE) AS month,
       sum(r.gas_kwh * fg.kgco2e_per_kwh) / 1000 AS scope1_tco2e,
       sum(r.electricity_kwh * fe.kgco2e_per_kwh) / 1000 AS scope2_tco2e,
       sum(r.gas_kwh * fg.kgco2e_per_kwh + r.electricity_kwh * fe.kgco2e_per_kwh) / 1000 AS total_tco2e,
       count(*) AS n_readings, max(r.received_ts) AS last_received_ts
FROM current r
JOIN facilities f ON f.facility_id = r.facility_id
JOIN emission_factors fe ON fe.grid_region = f.grid_region AND fe.fuel = 'electricity'
     AND CAST(r.reading_ts AS DATE) BETWEEN fe.valid_from AND fe.valid_to
JOIN emission_factors fg ON fg.grid_region = f.grid_region AND fg.fuel = 'gas'
     AND CAST(r.reading_ts AS DATE) BETWEEN fg.valid_from AND fg.valid_to
GROUP BY 1, 2
