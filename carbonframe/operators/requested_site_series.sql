-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH energy AS (
  SELECT q.request_id, CAST(date_trunc('month', r.reading_ts) AS DATE) AS month, sum(r.electricity_kwh::DECIMAL(24,9)) AS e, sum(r.gas_kwh::DECIMAL(24,9)) AS g
  FROM window_requests q JOIN energy_readings r ON r.facility_id = q.facility_id
       AND r.reading_ts >= q.start_date AND r.reading_ts < q.end_date + INTERVAL 1 DAY
  GROUP BY ALL
),
climate AS (
  SELECT q.request_id, CAST(date_trunc('month', w.weather_ts) AS DATE) AS month, sum(w.temp_c::DECIMAL(18,6)) / count(w.temp_c) AS t,
         sum(w.heating_degree_hours::DECIMAL(18,6)) AS h, sum(w.cooling_degree_hours::DECIMAL(18,6)) AS c
  FROM window_requests q JOIN facilities f ON f.facility_id = q.facility_id JOIN weather w ON w.city = f.city
       AND w.weather_ts >= q.start_date AND w.weather_ts < q.end_date + INTERVAL 1 DAY
  GROUP BY ALL
)
SELECT request_id, month, round(e, 1)::DOUBLE AS electricity_kwh, round(g, 1)::DOUBLE AS gas_kwh, round(t, 1)::DOUBLE AS avg_temp_c,
       round(h, 1)::DOUBLE AS heating_degree_hours, round(c, 1)::DOUBLE AS cooling_degree_hours
FROM energy FULL JOIN climate USING (request_id, month)
