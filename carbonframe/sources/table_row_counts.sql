-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
SELECT 'facilities' AS table_name, true AS present, count(*)::BIGINT AS n_rows FROM facilities
UNION ALL SELECT 'energy_readings', true, count(*)::BIGINT FROM energy_readings
UNION ALL SELECT 'weather', true, count(*)::BIGINT FROM weather
UNION ALL SELECT 'emission_factors', true, count(*)::BIGINT FROM emission_factors
UNION ALL SELECT 'targets', true, count(*)::BIGINT FROM targets
