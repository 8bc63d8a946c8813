-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH b AS (SELECT facility_id, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts FROM energy_readings GROUP BY facility_id),
cal AS (
  SELECT facility_id, CAST(unnest(generate_series(
           CAST(CASE WHEN first_ts = date_trunc('month', first_ts) THEN date_trunc('month', first_ts)
                     ELSE date_trunc('month', first_ts) + INTERVAL 1 MONTH END AS TIMESTAMP),
           CAST(date_trunc('month', last_ts + INTERVAL 1 HOUR) - INTERVAL 1 MONTH AS TIMESTAMP),
           INTERVAL 1 MONTH)) AS DATE) AS month
  FROM b
),
s AS (
  SELECT facility_id, CAST(date_trunc('month', reading_ts) AS DATE) AS month,
         sum(electricity_kwh::DECIMAL(18,3))::DOUBLE AS e, sum(gas_kwh::DECIMAL(18,3))::DOUBLE AS g
  FROM energy_readings GROUP BY 1, 2
),
l AS (
  SELECT c.facility_id, 'electricity' AS fuel, c.month, s.e AS kwh FROM cal c LEFT JOIN s USING (facility_id, month)
  UNION ALL
  SELECT c.facility_id, 'gas', c.month, s.g FROM cal c LEFT JOIN s USING (facility_id, month)
),
y AS (
  SELECT l.facility_id, l.fuel, l.month, l.kwh, day(last_day(l.month))::INT AS days,
         l.kwh / day(last_day(l.month)) AS kwh_per_day, pr.kwh AS prior_kwh,
         day(last_day(CAST(l.month - INTERVAL 1 YEAR AS DATE))) AS prior_days
  FROM l LEFT JOIN l pr ON pr.facility_id = l.facility_id AND pr.fuel = l.fuel AND pr.month = CAST(l.month - INTERVAL 1 YEAR AS DATE)
),
yoy AS (
  SELECT facility_id, fuel, month, kwh, days, kwh_per_day, prior_kwh, prior_days,
         CASE WHEN prior_kwh <> 0 THEN (kwh - prior_kwh) / prior_kwh * 100 END AS raw_change_pct,
         CASE WHEN prior_kwh <> 0 THEN (kwh_per_day - prior_kwh / prior_days) / (prior_kwh / prior_days) * 100 END AS per_day_change_pct
  FROM y
),
nb AS (
  SELECT a.facility_id, a.fuel, a.month, a.kwh_per_day,
         avg(o.kwh_per_day) AS neighbour_mean
  FROM yoy a LEFT JOIN yoy o ON o.facility_id = a.facility_id AND o.fuel = a.fuel AND o.month <> a.month
       AND o.kwh_per_day IS NOT NULL
       AND abs((year(o.month) * 12 + month(o.month)) - (year(a.month) * 12 + month(a.month))) <= 2
  WHERE a.kwh_per_day IS NOT NULL
  GROUP BY a.facility_id, a.fuel, a.month, a.kwh_per_day
),
nbc AS (
  SELECT *, CASE WHEN neighbour_mean <> 0 THEN (kwh_per_day - neighbour_mean) / neighbour_mean * 100 END AS neighbour_change_pct FROM nb
),
j AS (
  SELECT y.facility_id, y.fuel, y.month, y.per_day_change_pct, n.neighbour_change_pct,
         coalesce(y.per_day_change_pct >= 30, false) AS a, coalesce(n.neighbour_change_pct >= 30, false) AS b
  FROM yoy y LEFT JOIN nbc n USING (facility_id, fuel, month)
)
SELECT facility_id, fuel, month, CASE WHEN a AND b THEN 'both' WHEN a THEN 'yoy' ELSE 'neighbour' END AS reason,
       per_day_change_pct, neighbour_change_pct
FROM j WHERE a OR b
