-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH priced AS (
  SELECT r.*, CAST(r.reading_ts AS DATE) AS day, r.gas_kwh * fg.kgco2e_per_kwh AS s1, r.electricity_kwh * fe.kgco2e_per_kwh AS s2,
         r.gas_kwh * fg.kgco2e_per_kwh + r.electricity_kwh * fe.kgco2e_per_kwh AS tot
  FROM energy_readings r
  JOIN facilities f ON f.facility_id = r.facility_id
  JOIN emission_factors fe ON fe.grid_region = f.grid_region AND fe.fuel = 'electricity'
       AND CAST(r.reading_ts AS DATE) BETWEEN fe.valid_from AND fe.valid_to
  JOIN emission_factors fg ON fg.grid_region = f.grid_region AND fg.fuel = 'gas'
       AND CAST(r.reading_ts AS DATE) BETWEEN fg.valid_from AND fg.valid_to
),
feed AS (SELECT min(reading_ts) AS lo, max(reading_ts) + INTERVAL 1 HOUR AS hi FROM energy_readings),
y AS (SELECT year(hi) - 1 AS year FROM feed WHERE lo <= make_timestamp(year(hi) - 1, 1, 1, 0, 0, 0)),
sites AS (
  SELECT f.facility_id, y.year,
         coalesce(min(r.reading_ts) <= make_timestamp(any_value(y.year), 1, 1, 0, 0, 0)
           AND max(r.reading_ts) + INTERVAL 1 HOUR >= make_timestamp(any_value(y.year) + 1, 1, 1, 0, 0, 0), false) AS complete,
         coalesce(min(r.reading_ts) <= make_timestamp(any_value(y.year) - 1, 1, 1, 0, 0, 0)
           AND max(r.reading_ts) + INTERVAL 1 HOUR >= make_timestamp(any_value(y.year) + 1, 1, 1, 0, 0, 0), false) AS comparable,
         count(r.reading_ts) FILTER (year(r.reading_ts) = y.year) AS n,
         count(r.reading_ts) FILTER (year(r.reading_ts) = y.year AND r.source <> 'meter') AS other
  FROM facilities f CROSS JOIN y LEFT JOIN energy_readings r ON r.facility_id = f.facility_id
  GROUP BY f.facility_id, y.year
),
sums AS (
  SELECT facility_id, year(reading_ts) AS year, sum(s1) / 1000 AS s1, sum(s2) / 1000 AS s2, sum(tot) / 1000 AS tot FROM priced GROUP BY ALL
),
joined AS (
  SELECT s.*, a.s1, a.s2, a.tot, b.tot AS prior
  FROM sites s LEFT JOIN sums a ON a.facility_id = s.facility_id AND a.year = s.year
  LEFT JOIN sums b ON b.facility_id = s.facility_id AND b.year = s.year - 1
)
SELECT CASE WHEN grouping(facility_id) = 1 THEN 'org' ELSE 'facility' END AS level, facility_id, any_value(year)::INT AS report_year,
       sum(s1) AS scope1_tco2e, sum(s2) AS scope2_tco2e, sum(tot) AS total_tco2e, sum(prior) AS prior_total_tco2e,
       CASE WHEN sum(prior) FILTER (comparable) <> 0
            THEN (sum(tot) FILTER (comparable) / sum(prior) FILTER (comparable) - 1) * 100 END AS change_pct,
       count(*) FILTER (complete) AS n_complete, count(*) FILTER (comparable) AS n_comparable,
       CASE WHEN sum(n) > 0 THEN sum(other) / sum(n) END AS estimated_share
FROM joined GROUP BY GROUPING SETS ((facility_id), ())
