-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
SELECT facility_id, CAST(date_trunc('month', reading_ts) AS DATE) AS month,
       round(sum(electricity_kwh::DECIMAL(18,3)), 1)::DOUBLE AS electricity_kwh,
       round(sum(gas_kwh::DECIMAL(18,3)), 1)::DOUBLE AS gas_kwh,
       count(*)::BIGINT AS n_readings
FROM energy_readings GROUP BY 1, 2
