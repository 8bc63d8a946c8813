-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH seen AS (SELECT facility_id, min(reading_ts) AS first_ts, max(reading_ts) + INTERVAL 1 HOUR AS after FROM energy_readings GROUP BY facility_id),
c AS (
  SELECT facility_id, first_ts,
         CAST(date_trunc('month', after) - INTERVAL 1 MONTH AS DATE) AS m,
         year(after) - 1 AS y
  FROM seen
)
SELECT facility_id,
       CASE WHEN CAST(m AS TIMESTAMPTZ) >= first_ts THEN m END AS complete_month_start,
       CASE WHEN CAST(m AS TIMESTAMPTZ) >= first_ts THEN last_day(m) END AS complete_month_end,
       CASE WHEN CAST(make_date(y, 1, 1) AS TIMESTAMPTZ) >= first_ts THEN y END::INT AS complete_year
FROM c
