-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH rows AS (
  SELECT *, date_trunc('month', reading_ts) + INTERVAL 1 MONTH + INTERVAL 10 DAY AS closes, max(received_ts) OVER () AS newest,
         CASE source WHEN 'meter' THEN 3 WHEN 'manual' THEN 2 WHEN 'estimate' THEN 1 ELSE 0 END AS rank
  FROM energy_readings
),
closed AS (SELECT * FROM rows WHERE closes <= newest),
picked AS (
  SELECT 'now' AS side, * FROM closed
  QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY received_ts DESC, rank DESC, electricity_kwh DESC NULLS LAST, gas_kwh DESC NULLS LAST) = 1
  UNION ALL
  SELECT 'then', * FROM closed WHERE received_ts < closes
  QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY received_ts DESC, rank DESC, electricity_kwh DESC NULLS LAST, gas_kwh DESC NULLS LAST) = 1
),
priced AS (
  SELECT r.*, CAST(date_trunc('month', r.reading_ts) AS DATE) AS month, r.gas_kwh * fg.kgco2e_per_kwh + r.electricity_kwh * fe.kgco2e_per_kwh AS tot
  FROM picked r
  JOIN facilities f ON f.facility_id = r.facility_id
  JOIN emission_factors fe ON fe.grid_region = f.grid_region AND fe.fuel = 'electricity'
       AND CAST(r.reading_ts AS DATE) BETWEEN fe.valid_from AND fe.valid_to
  JOIN emission_factors fg ON fg.grid_region = f.grid_region AND fg.fuel = 'gas'
       AND CAST(r.reading_ts AS DATE) BETWEEN fg.valid_from AND fg.valid_to
),
compared AS (
  SELECT a.*, b.meter_id IS NULL AND a.side = 'now' AS late,
         a.side = 'now' AND b.meter_id IS NOT NULL
         AND (a.electricity_kwh IS DISTINCT FROM b.electricity_kwh OR a.gas_kwh IS DISTINCT FROM b.gas_kwh) AS corrected
  FROM priced a LEFT JOIN priced b
    ON b.side = 'then' AND b.meter_id = a.meter_id AND b.reading_ts = a.reading_ts AND b.facility_id = a.facility_id
)
SELECT facility_id, month,
       round(coalesce(sum(tot) FILTER (side = 'then'), 0) / 1000, 3) AS published_tco2e,
       round(coalesce(sum(tot) FILTER (side = 'now'), 0) / 1000, 3) AS current_tco2e,
       round((coalesce(sum(tot) FILTER (side = 'now'), 0) - coalesce(sum(tot) FILTER (side = 'then'), 0)) / 1000, 3) AS restated_tco2e,
       count(*) FILTER (late) AS n_late, count(*) FILTER (corrected) AS n_corrected
FROM compared GROUP BY ALL
