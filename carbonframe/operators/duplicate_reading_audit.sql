-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH k AS (
  SELECT facility_id, meter_id, reading_ts, count(*) AS c,
         count(DISTINCT (electricity_kwh, gas_kwh, source, received_ts)) AS nd,
         count(DISTINCT (electricity_kwh, gas_kwh, source)) AS nv
  FROM energy_readings GROUP BY facility_id, meter_id, reading_ts
)
SELECT facility_id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_keys, (sum(c) - sum(nd))::BIGINT AS n_exact_repeats,
       count(*) FILTER (WHERE nv > 1)::BIGINT AS n_conflicting_keys
FROM k GROUP BY facility_id
