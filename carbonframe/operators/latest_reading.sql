-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
SELECT facility_id, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts, count(*)::BIGINT AS n_readings
FROM energy_readings GROUP BY facility_id
