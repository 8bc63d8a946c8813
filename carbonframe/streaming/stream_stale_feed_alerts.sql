-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH c AS (SELECT max(received_ts) AS clock FROM energy_readings),
s AS (SELECT facility_id, max(reading_ts) AS last_ts FROM energy_readings GROUP BY facility_id)
SELECT s.facility_id, s.last_ts, (epoch_us(c.clock) - epoch_us(s.last_ts)) / 3.6e9 AS lag_hours,
       (epoch_us(c.clock) - epoch_us(s.last_ts)) / 3.6e9 > 48 AS is_stale
FROM s, c
