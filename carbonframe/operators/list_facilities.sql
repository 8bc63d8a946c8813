-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
SELECT facility_id, name, type, city, grid_region, floor_area_sqm
FROM facilities ORDER BY facility_id
