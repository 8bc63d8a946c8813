-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
SELECT facility_id, count(*)::BIGINT AS n_rows, count(DISTINCT meter_id)::BIGINT AS n_meters,
       min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
FROM energy_readings r WHERE NOT EXISTS (SELECT 1 FROM facilities f WHERE f.facility_id = r.facility_id)
GROUP BY facility_id
