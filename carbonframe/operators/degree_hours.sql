-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
SELECT weather_ts, city, temp_c,
       round(CASE WHEN temp_c IS NULL THEN NULL ELSE greatest(0, 18 - temp_c::DECIMAL(18,2)) END, 2)::DOUBLE AS heating_degree_hours,
       round(CASE WHEN temp_c IS NULL THEN NULL ELSE greatest(0, temp_c::DECIMAL(18,2) - 22) END, 2)::DOUBLE AS cooling_degree_hours
FROM weather
