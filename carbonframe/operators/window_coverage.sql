-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH seen AS (SELECT facility_id, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts FROM energy_readings GROUP BY facility_id),
inside AS (
  SELECT w.request_id, min(r.reading_ts) AS cs, max(r.reading_ts) AS ce, count(r.reading_ts) AS n, count(DISTINCT r.reading_ts) AS nh
  FROM window_requests w LEFT JOIN energy_readings r ON r.facility_id = w.facility_id
    AND r.reading_ts >= CAST(w.start_date AS TIMESTAMPTZ) AND r.reading_ts < CAST(w.end_date + 1 AS TIMESTAMPTZ)
  GROUP BY w.request_id
)
SELECT w.request_id,
  CASE WHEN w.facility_id IS NULL OR f.facility_id IS NULL THEN 'unknown_facility'
       WHEN w.start_date IS NULL OR w.end_date IS NULL OR w.start_date > w.end_date THEN 'invalid_window'
       WHEN CAST(w.start_date AS TIMESTAMPTZ) > TIMESTAMPTZ '2026-06-14 18:00:00+00' THEN 'future'
       WHEN s.first_ts IS NULL THEN 'no_data'
       WHEN CAST(w.end_date + 1 AS TIMESTAMPTZ) <= s.first_ts THEN 'pre_history'
       WHEN i.n = 0 THEN 'no_data'
       WHEN CAST(w.start_date AS TIMESTAMPTZ) < s.first_ts OR CAST(w.end_date + 1 AS TIMESTAMPTZ) > s.last_ts + INTERVAL 1 HOUR THEN 'partial'
       ELSE 'ok' END AS status,
  i.cs AS covered_start, i.ce AS covered_end, i.n::BIGINT AS n_readings,
  CASE WHEN w.start_date IS NOT NULL AND w.end_date IS NOT NULL AND w.start_date <= w.end_date
       THEN i.nh / ((w.end_date - w.start_date + 1) * 24.0) END AS density
FROM window_requests w
LEFT JOIN (SELECT DISTINCT facility_id FROM facilities) f ON f.facility_id = w.facility_id
LEFT JOIN seen s ON s.facility_id = w.facility_id
JOIN inside i ON i.request_id = w.request_id
