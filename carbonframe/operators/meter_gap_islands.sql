-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH h AS (SELECT DISTINCT meter_id, reading_ts FROM energy_readings WHERE epoch_us(reading_ts) % 3600000000 = 0),
o AS (SELECT meter_id, min(facility_id) AS facility_id FROM energy_readings GROUP BY meter_id),
n AS (SELECT meter_id, reading_ts, lead(reading_ts) OVER (PARTITION BY meter_id ORDER BY reading_ts) AS nxt FROM h)
SELECT n.meter_id, o.facility_id, n.reading_ts + INTERVAL 1 HOUR AS gap_start, n.nxt - INTERVAL 1 HOUR AS gap_end,
       ((epoch_us(n.nxt) - epoch_us(n.reading_ts)) // 3600000000 - 1)::BIGINT AS n_hours
FROM n JOIN o USING (meter_id)
WHERE n.nxt IS NOT NULL AND n.nxt > n.reading_ts + INTERVAL 1 HOUR
