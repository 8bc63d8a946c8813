-- Reference SQL for DuckDB; the session runs in UTC and the source tables are views.
WITH m AS (
  SELECT request_id, mention,
         CASE WHEN mention IS NULL OR trim(regexp_replace(lower(mention), '\s+', ' ', 'g')) = '' THEN []
              ELSE string_split(trim(regexp_replace(lower(mention), '\s+', ' ', 'g')), ' ') END AS toks
  FROM lookup_requests
),
ft AS (
  SELECT facility_id, lower(facility_id) AS lid,
         list_distinct(list_concat(
           CASE WHEN name IS NULL OR trim(regexp_replace(lower(name), '\s+', ' ', 'g')) = '' THEN [] ELSE string_split(trim(regexp_replace(lower(name), '\s+', ' ', 'g')), ' ') END,
           CASE WHEN city IS NULL OR trim(regexp_replace(lower(city), '\s+', ' ', 'g')) = '' THEN [] ELSE string_split(trim(regexp_replace(lower(city), '\s+', ' ', 'g')), ' ') END,
           CASE WHEN type IS NULL OR trim(regexp_replace(lower(type), '\s+', ' ', 'g')) = '' THEN [] ELSE string_split(trim(regexp_replace(lower(type), '\s+', ' ', 'g')), ' ') END)) AS ftoks
  FROM facilities
),
ids AS (
  SELECT m.request_id, list_sort(list(ft.facility_id)) AS c FROM m JOIN ft ON len(m.toks) = 1 AND m.toks[1] = ft.lid GROUP BY m.request_id
),
tk AS (
  SELECT m.request_id, list_sort(list(ft.facility_id)) AS c FROM m JOIN ft ON len(m.toks) > 0 AND list_has_all(ft.ftoks, m.toks)
  GROUP BY m.request_id
),
r AS (
  SELECT m.request_id, m.mention, coalesce(ids.c, tk.c, []) AS candidates FROM m LEFT JOIN ids USING (request_id) LEFT JOIN tk USING (request_id)
)
SELECT request_id, mention, CASE WHEN len(candidates) = 1 THEN 'resolved' WHEN len(candidates) >= 2 THEN 'ambiguous' ELSE 'unknown' END AS status,
       CASE WHEN len(candidates) = 1 THEN candidates[1] END AS facility_id, candidates
FROM r
