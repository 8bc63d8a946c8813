-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH m AS (
  SELECT city, CAST(date_trunc('month', weather_ts) AS DATE) AS month,
         sum(temp_c::DECIMAL(18,2)) AS t_sum, count(temp_c) AS t_n,
         sum(heating_degree_hours::DECIMAL(18,2)) AS hdh, sum(cooling_degree_hours::DECIMAL(18,2)) AS cdh,
         count(*) AS n_rows, count(DISTINCT weather_ts) AS n_hours
  FROM weather GROUP BY 1, 2
)
SELECT city, month, CASE WHEN t_n > 0 THEN round(t_sum / t_n::DECIMAL(18,0), 1)::DOUBLE END AS avg_temp_c,
       round(hdh, 1)::DOUBLE AS heating_degree_hours, round(cdh, 1)::DOUBLE AS cooling_degree_hours,
       n_rows::BIGINT AS n_rows, n_hours::BIGINT AS n_hours
FROM m
