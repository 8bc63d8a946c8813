-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH p AS (
  SELECT r.facility_id, date_trunc('month', CAST(r.reading_ts AS DATE))::DATE AS month,
         r.gas_kwh::DECIMAL(18,3) * fg.kgco2e_per_kwh::DECIMAL(12,6)
           + r.electricity_kwh::DECIMAL(18,3) * fe.kgco2e_per_kwh::DECIMAL(12,6) AS tot
  FROM energy_readings r
  JOIN facilities f ON f.facility_id = r.facility_id
  JOIN emission_factors fe ON fe.grid_region = f.grid_region AND fe.fuel = 'electricity'
       AND CAST(r.reading_ts AS DATE) BETWEEN fe.valid_from AND fe.valid_to
  JOIN emission_factors fg ON fg.grid_region = f.grid_region AND fg.fuel = 'gas'
       AND CAST(r.reading_ts AS DATE) BETWEEN fg.valid_from AND fg.valid_to
),
m AS (SELECT facility_id, month, sum(tot) AS kg FROM p GROUP BY facility_id, month),
t AS (SELECT DISTINCT * FROM targets WHERE scope = 'facility'),
y AS (
  SELECT a.facility_id, a.month, count(*) AS months_covered, sum(b.kg) AS kg12
  FROM m a JOIN m b ON b.facility_id = a.facility_id
       AND b.month BETWEEN a.month - INTERVAL 11 MONTH AND a.month
  GROUP BY a.facility_id, a.month
),
pr AS (
  SELECT y.facility_id, y.month, y.months_covered, y.kg12,
         t.baseline_year, t.baseline_tco2e, t.target_year, t.target_reduction_pct,
         CASE WHEN t.baseline_tco2e <> 0 THEN (t.baseline_tco2e - CAST(CAST(y.kg12 AS DECIMAL(30,9)) * 0.001 AS DOUBLE)) / t.baseline_tco2e * 100 END AS ach,
         CASE WHEN t.target_year <> t.baseline_year
              THEN t.target_reduction_pct * (year(y.month) - t.baseline_year) / (t.target_year - t.baseline_year) END AS req
  FROM y JOIN t ON t.facility_id = y.facility_id
)
SELECT facility_id, month, CAST(months_covered AS INTEGER) AS months_covered,
       round(CAST(kg12 AS DECIMAL(30,9)) * 0.001, 3)::DOUBLE AS trailing_12mo_tco2e,
       baseline_year, baseline_tco2e, target_year, target_reduction_pct,
       round(ach, 1) AS pct_reduction_so_far, round(req, 1) AS required_reduction_pct,
       CASE WHEN months_covered = 12 THEN ach >= req END AS on_track,
       round(req, 1) - round(ach, 1) AS gap_pp
FROM pr
