-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
SELECT facility_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE received_ts - reading_ts > INTERVAL 24 HOUR)::BIGINT AS n_late_1d,
       count(*) FILTER (WHERE received_ts - reading_ts > INTERVAL 7 DAY)::BIGINT AS n_late_7d,
       max(epoch_us(received_ts) - epoch_us(reading_ts)) / 3.6e9 AS max_delay_hours,
       count(*) FILTER (WHERE received_ts < reading_ts + INTERVAL 1 HOUR)::BIGINT AS n_before_hour
FROM energy_readings GROUP BY facility_id
