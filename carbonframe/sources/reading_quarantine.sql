-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH x AS (
  SELECT r.*, list_sort(list_filter([
      CASE WHEN f.facility_id IS NULL THEN 'unknown_facility' END,
      CASE WHEN r.electricity_kwh IS NULL AND r.gas_kwh IS NULL THEN 'no_energy' END,
      CASE WHEN coalesce(r.electricity_kwh < 0, false) OR coalesce(r.gas_kwh < 0, false) THEN 'negative_energy' END,
      CASE WHEN epoch_us(r.reading_ts) % 3600000000 <> 0 THEN 'not_whole_hour' END,
      CASE WHEN r.source IS NULL OR r.source NOT IN ('meter', 'estimate', 'manual') THEN 'bad_source' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM energy_readings r LEFT JOIN (SELECT DISTINCT facility_id FROM facilities) f ON f.facility_id = r.facility_id
)
SELECT reading_ts, facility_id, electricity_kwh, gas_kwh, source, meter_id, received_ts, reasons FROM x WHERE len(reasons) > 0
