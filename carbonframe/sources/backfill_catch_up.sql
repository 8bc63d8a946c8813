-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
SELECT reading_ts, facility_id, electricity_kwh, gas_kwh, source, meter_id, received_ts
FROM energy_readings WHERE reading_ts < TIMESTAMPTZ '2026-06-14 18:00:00+00'
