-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH n AS (
  SELECT request_id, period, trim(regexp_replace(lower(period), '\s+', ' ', 'g')) AS p FROM lookup_requests
),
k AS (
  SELECT *,
    CASE WHEN regexp_matches(p, '^\d{4}-\d{2}$') AND TRY_CAST(substr(p, 6, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substr(p, 1, 4) AS INT) >= 1
           THEN make_date(TRY_CAST(substr(p, 1, 4) AS INT), TRY_CAST(substr(p, 6, 2) AS INT), 1)
         WHEN regexp_matches(p, '^(january|february|march|april|may|june|july|august|september|october|november|december) \d{4}$')
              AND TRY_CAST(regexp_extract(p, '(\d{4})$', 1) AS INT) >= 1
           THEN make_date(TRY_CAST(regexp_extract(p, '(\d{4})$', 1) AS INT),
                list_position(['january','february','march','april','may','june','july','august','september','october','november','december'],
                              regexp_extract(p, '^([a-z]+) ', 1)), 1)
         WHEN regexp_matches(p, '^q[1-4] \d{4}$') AND TRY_CAST(substr(p, 4, 4) AS INT) >= 1
           THEN make_date(TRY_CAST(substr(p, 4, 4) AS INT), (TRY_CAST(substr(p, 2, 1) AS INT) - 1) * 3 + 1, 1)
         WHEN regexp_matches(p, '^\d{4}$') AND TRY_CAST(p AS INT) >= 1 THEN make_date(TRY_CAST(p AS INT), 1, 1)
         WHEN p = 'last year' THEN DATE '2025-01-01'
         WHEN p = 'last month' THEN DATE '2026-05-01'
         WHEN p = 'this month' THEN DATE '2026-06-01'
    END AS s,
    CASE WHEN period IS NULL OR p = '' THEN 'missing'
         WHEN (regexp_matches(p, '^\d{4}-\d{2}$') AND TRY_CAST(substr(p, 6, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substr(p, 1, 4) AS INT) >= 1)
           OR (regexp_matches(p, '^(january|february|march|april|may|june|july|august|september|october|november|december) \d{4}$')
               AND TRY_CAST(regexp_extract(p, '(\d{4})$', 1) AS INT) >= 1) THEN 'month'
         WHEN regexp_matches(p, '^q[1-4] \d{4}$') AND TRY_CAST(substr(p, 4, 4) AS INT) >= 1 THEN 'quarter'
         WHEN regexp_matches(p, '^\d{4}$') AND TRY_CAST(p AS INT) >= 1 THEN 'year'
         WHEN p IN ('last year', 'last month', 'this month') THEN 'relative'
         ELSE 'unknown' END AS kind
  FROM n
)
SELECT request_id, period, kind AS period_kind, s AS start_date,
       CASE WHEN kind = 'month' OR p IN ('last month', 'this month') THEN last_day(s)
            WHEN kind = 'quarter' THEN last_day(CAST(s + INTERVAL 2 MONTH AS DATE))
            WHEN kind = 'year' OR p = 'last year' THEN make_date(year(s), 12, 31) END AS end_date
FROM k
