-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH priced AS (
  SELECT r.*, CAST(r.reading_ts AS DATE) AS day, r.gas_kwh * fg.kgco2e_per_kwh AS s1, r.electricity_kwh * fe.kgco2e_per_kwh AS s2,
         r.gas_kwh * fg.kgco2e_per_kwh + r.electricity_kwh * fe.kgco2e_per_kwh AS tot
  FROM energy_readings r
  JOIN facilities f ON f.facility_id = r.facility_id
  JOIN emission_factors fe ON fe.grid_region = f.grid_region AND fe.fuel = 'electricity'
       AND CAST(r.reading_ts AS DATE) BETWEEN fe.valid_from AND fe.valid_to
  JOIN emission_factors fg ON fg.grid_region = f.grid_region AND fg.fuel = 'gas'
       AND CAST(r.reading_ts AS DATE) BETWEEN fg.valid_from AND fg.valid_to
),
spans AS (
  SELECT facility_id, min(reading_ts) <= TIMESTAMP '2024-01-01' AND max(reading_ts) + INTERVAL 1 HOUR >= TIMESTAMP '2026-01-01' AS spans_both
  FROM energy_readings GROUP BY facility_id
),
fuels AS (
  SELECT facility_id, year(reading_ts) AS year, 'e' AS fuel, electricity_kwh AS kwh, s2 / 1000 AS t FROM priced
  UNION ALL SELECT facility_id, year(reading_ts), 'g', gas_kwh, s1 / 1000 FROM priced
),
years AS (
  SELECT f.facility_id, x.fuel, coalesce(s.spans_both, false) AS steady,
         coalesce(sum(u.kwh) FILTER (u.year = 2024), 0) AS e0, coalesce(sum(u.kwh) FILTER (u.year = 2025), 0) AS e1,
         coalesce(sum(u.t) FILTER (u.year = 2024), 0) AS t0, coalesce(sum(u.t) FILTER (u.year = 2025), 0) AS t1
  FROM facilities f CROSS JOIN (VALUES ('e'), ('g')) x(fuel)
  LEFT JOIN spans s ON s.facility_id = f.facility_id
  LEFT JOIN fuels u ON u.facility_id = f.facility_id AND u.fuel = x.fuel
  GROUP BY ALL
),
effects AS (
  SELECT facility_id, fuel, steady, t1 - t0 AS change,
         CASE WHEN e0 = 0 OR e1 = 0 THEN t1 - t0 ELSE (e1 - e0) * (t0 / e0 + t1 / e1) / 2 END AS volume,
         CASE WHEN e0 = 0 OR e1 = 0 THEN 0 ELSE (t1 / e1 - t0 / e0) * (e0 + e1) / 2 END AS factor
  FROM years
)
SELECT facility_id, round(sum(change), 3) AS change_tco2e,
       round(coalesce(sum(volume) FILTER (steady AND fuel = 'e'), 0), 3) AS electricity_effect,
       round(coalesce(sum(volume) FILTER (steady AND fuel = 'g'), 0), 3) AS gas_effect,
       round(coalesce(sum(factor) FILTER (steady), 0), 3) AS factor_effect,
       round(coalesce(sum(change) FILTER (NOT steady), 0), 3) AS coverage_effect
FROM effects GROUP BY GROUPING SETS ((facility_id), ())
