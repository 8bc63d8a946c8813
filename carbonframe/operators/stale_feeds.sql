-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH seen AS (SELECT facility_id, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts FROM energy_readings GROUP BY facility_id)
SELECT f.facility_id, s.first_ts, s.last_ts, (epoch_us(TIMESTAMPTZ '2026-06-14 18:00:00+00') - epoch_us(s.last_ts)) / 3.6e9 AS lag_hours,
       s.last_ts IS NULL AS never_seen, s.last_ts IS NULL OR s.last_ts < TIMESTAMPTZ '2026-06-14 18:00:00+00' - INTERVAL 48 HOUR AS is_stale
FROM facilities f LEFT JOIN seen s USING (facility_id)
