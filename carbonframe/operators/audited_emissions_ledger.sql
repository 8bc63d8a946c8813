-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY received_ts DESC,
           CASE source WHEN 'meter' THEN 3 WHEN 'manual' THEN 2 WHEN 'estimate' THEN 1 ELSE 0 END DESC,
           electricity_kwh DESC NULLS LAST, gas_kwh DESC NULLS LAST) AS rn
    FROM energy_readings
  ) WHERE rn = 1
),
usual AS (
  SELECT meter_id, facility_id, median(electricity_kwh) FILTER (electricity_kwh > 0) AS ue, median(gas_kwh) FILTER (gas_kwh > 0) AS ug
  FROM current GROUP BY ALL
),
checked AS (
  SELECT c.facility_id, c.meter_id, c.reading_ts, CAST(date_trunc('month', c.reading_ts) AS DATE) AS month,
         coalesce(c.gas_kwh, 0) * fg.kgco2e_per_kwh AS s1, coalesce(c.electricity_kwh, 0) * fe.kgco2e_per_kwh AS s2,
         f.facility_id IS NOT NULL AND fe.fuel IS NOT NULL AND fg.fuel IS NOT NULL
         AND (c.electricity_kwh IS NOT NULL OR c.gas_kwh IS NOT NULL)
         AND coalesce(c.electricity_kwh >= 0, true) AND coalesce(c.gas_kwh >= 0, true)
         AND c.reading_ts = date_trunc('hour', c.reading_ts) AND c.source IN ('meter', 'estimate', 'manual')
         AND coalesce(c.electricity_kwh <= 100 * u.ue, true) AND coalesce(c.gas_kwh <= 100 * u.ug, true) AS used
  FROM current c JOIN usual u ON u.meter_id = c.meter_id AND u.facility_id = c.facility_id
  LEFT JOIN facilities f ON f.facility_id = c.facility_id
  LEFT JOIN emission_factors fe ON fe.grid_region = f.grid_region AND fe.fuel = 'electricity'
       AND CAST(c.reading_ts AS DATE) BETWEEN fe.valid_from AND fe.valid_to
  LEFT JOIN emission_factors fg ON fg.grid_region = f.grid_region AND fg.fuel = 'gas'
       AND CAST(c.reading_ts AS DATE) BETWEEN fg.valid_from AND fg.valid_to
),
spans AS (SELECT facility_id, meter_id, min(reading_ts) AS lo, max(reading_ts) AS hi FROM checked GROUP BY ALL),
hours AS (
  SELECT facility_id, meter_id, unnest(generate_series(
           CASE WHEN lo = date_trunc('hour', lo) THEN lo ELSE date_trunc('hour', lo) + INTERVAL 1 HOUR END, hi, INTERVAL 1 HOUR)) AS h
  FROM spans
),
missing AS (
  SELECT h.facility_id, h.meter_id, CAST(date_trunc('month', h.h) AS DATE) AS month, count(*) AS n
  FROM hours h ANTI JOIN (SELECT * FROM checked WHERE used) c
    ON c.facility_id = h.facility_id AND c.meter_id = h.meter_id AND c.reading_ts = h.h
  GROUP BY ALL
),
meters AS (
  SELECT facility_id, meter_id, month, count(*) FILTER (used) AS used, count(*) FILTER (NOT used) AS rejected,
         sum(s1) FILTER (used) AS s1, sum(s2) FILTER (used) AS s2
  FROM checked GROUP BY ALL
),
months AS (
  SELECT facility_id, CAST(unnest(generate_series(date_trunc('month', min(lo)), max(hi), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM spans GROUP BY facility_id
),
totals AS (
  SELECT facility_id, month, sum(s1) AS s1, sum(s2) AS s2, sum(used) AS used, sum(rejected) AS rejected, sum(n) AS n,
         sum(CASE WHEN used > 0 THEN n * (s1 + s2) / used END) AS estimate
  FROM meters FULL JOIN missing USING (facility_id, meter_id, month) GROUP BY ALL
)
SELECT m.facility_id, m.month, s1 / 1000 AS scope1_tco2e, s2 / 1000 AS scope2_tco2e, coalesce(estimate, 0) / 1000 AS estimated_tco2e,
       coalesce(used, 0)::BIGINT AS n_used, coalesce(rejected, 0)::BIGINT AS n_rejected, coalesce(n, 0)::BIGINT AS n_missing
FROM months m LEFT JOIN totals t ON t.facility_id = m.facility_id AND t.month = m.month
