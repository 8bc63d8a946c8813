-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH h AS (
  SELECT facility_id, reading_ts, sum(electricity_kwh::DECIMAL(18,3)) AS load
  FROM energy_readings GROUP BY facility_id, reading_ts HAVING sum(electricity_kwh::DECIMAL(18,3)) IS NOT NULL
),
m AS (
  SELECT facility_id, CAST(date_trunc('month', reading_ts) AS DATE) AS month, reading_ts, load,
         row_number() OVER (PARTITION BY facility_id, CAST(date_trunc('month', reading_ts) AS DATE) ORDER BY load DESC, reading_ts) AS rn,
         count(*) OVER (PARTITION BY facility_id, CAST(date_trunc('month', reading_ts) AS DATE)) AS n,
         sum(load) OVER (PARTITION BY facility_id, CAST(date_trunc('month', reading_ts) AS DATE)) AS s
  FROM h
)
SELECT facility_id, month, load::DOUBLE AS peak_kwh, reading_ts AS peak_ts, n::BIGINT AS n_hours, s::DOUBLE / n AS mean_kwh
FROM m WHERE rn = 1
