-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
SELECT facility_id, CAST(date_trunc('month', reading_ts) AS DATE) AS month, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE source = 'estimate')::BIGINT AS n_estimate,
       count(*) FILTER (WHERE source = 'manual')::BIGINT AS n_manual,
       count(*) FILTER (WHERE source = 'estimate') / count(*) AS estimate_share
FROM energy_readings GROUP BY 1, 2
