-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH w AS (SELECT city, max(weather_ts) AS wl FROM weather GROUP BY city),
r AS (SELECT facility_id, max(reading_ts) AS rl FROM energy_readings GROUP BY facility_id)
SELECT f.facility_id, f.city,
       CASE WHEN f.city IS NULL THEN 'null_city' WHEN w.wl IS NULL THEN 'no_weather' ELSE 'has_weather' END AS status,
       w.wl AS weather_last_ts, r.rl AS reading_last_ts, (epoch_us(r.rl) - epoch_us(w.wl)) / 3.6e9 AS weather_lag_hours
FROM facilities f LEFT JOIN w ON w.city = f.city LEFT JOIN r ON r.facility_id = f.facility_id
