-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
SELECT city, min(weather_ts) AS first_ts, max(weather_ts) AS last_ts, count(*)::BIGINT AS n_rows,
       count(DISTINCT weather_ts)::BIGINT AS n_hours,
       ((epoch_us(max(weather_ts)) - epoch_us(min(weather_ts))) // 3600000000 + 1
         - count(DISTINCT weather_ts) FILTER (WHERE epoch_us(weather_ts) % 3600000000 = 0))::BIGINT AS n_missing_hours,
       count(*) FILTER (WHERE temp_c IS NULL)::BIGINT AS n_null_temp,
       (count(*) - count(DISTINCT (weather_ts, temp_c, heating_degree_hours, cooling_degree_hours)))::BIGINT AS n_repeat_rows
FROM weather GROUP BY city
