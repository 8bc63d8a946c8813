-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
SELECT reading_ts, facility_id, electricity_kwh, gas_kwh, source, meter_id, received_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY received_ts DESC,
         CASE source WHEN 'meter' THEN 3 WHEN 'manual' THEN 2 WHEN 'estimate' THEN 1 ELSE 0 END DESC,
         electricity_kwh DESC NULLS LAST, gas_kwh DESC NULLS LAST) AS rn
  FROM energy_readings
) WHERE rn = 1
