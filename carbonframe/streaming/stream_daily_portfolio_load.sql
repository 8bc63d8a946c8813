-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
SELECT CAST(reading_ts AS DATE) AS day, sum(electricity_kwh::DECIMAL(18,3))::DOUBLE AS electricity_kwh,
       sum(gas_kwh::DECIMAL(18,3))::DOUBLE AS gas_kwh, count(*)::BIGINT AS n_rows, count(DISTINCT facility_id)::BIGINT AS n_facilities
FROM energy_readings GROUP BY 1
