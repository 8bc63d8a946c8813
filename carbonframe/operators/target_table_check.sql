-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
SELECT DISTINCT * FROM (
  SELECT 'facility' AS scope, f.facility_id, 'missing_target' AS issue FROM facilities f
    WHERE NOT EXISTS (SELECT 1 FROM targets t WHERE t.scope = 'facility' AND t.facility_id = f.facility_id)
  UNION ALL SELECT 'org', NULL, 'missing_target' WHERE NOT EXISTS (SELECT 1 FROM targets WHERE scope = 'org')
  UNION ALL SELECT scope, facility_id, 'unknown_facility' FROM targets t
    WHERE scope = 'facility' AND (facility_id IS NULL OR NOT EXISTS (SELECT 1 FROM facilities f WHERE f.facility_id = t.facility_id))
  UNION ALL SELECT scope, facility_id, 'duplicate' FROM targets GROUP BY scope, facility_id HAVING count(*) > 1
  UNION ALL SELECT scope, facility_id, 'zero_baseline' FROM targets WHERE baseline_tco2e <= 0
  UNION ALL SELECT scope, facility_id, 'equal_years' FROM targets WHERE target_year = baseline_year
  UNION ALL SELECT scope, facility_id, 'null_goal' FROM targets WHERE target_reduction_pct IS NULL
)
