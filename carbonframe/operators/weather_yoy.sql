-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH m AS (
  SELECT city, CAST(date_trunc('month', weather_ts) AS DATE) AS month,
         sum(heating_degree_hours::DECIMAL(18,2)) AS h, sum(cooling_degree_hours::DECIMAL(18,2)) AS c
  FROM weather GROUP BY 1, 2
)
SELECT f.facility_id, m.month, m.h::DOUBLE AS heating_dh, p.h::DOUBLE AS prior_heating_dh,
       CASE WHEN p.h <> 0 THEN ((m.h - p.h) / p.h * 100)::DOUBLE END AS heating_change_pct,
       m.c::DOUBLE AS cooling_dh, p.c::DOUBLE AS prior_cooling_dh,
       CASE WHEN p.c <> 0 THEN ((m.c - p.c) / p.c * 100)::DOUBLE END AS cooling_change_pct
FROM facilities f JOIN m ON m.city = f.city
LEFT JOIN m p ON p.city = m.city AND p.month = CAST(m.month - INTERVAL 1 YEAR AS DATE)
