-- Reference SQL (DuckDB) for expand_requests: every month of every readable
-- 'YYYY-MM' or 'YYYY-MM YYYY-MM' request, both ends included.
WITH c AS (
  SELECT request_id, series_id,
         trim(trim(trim(spec, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), chr(39)), chr(34)) AS s
  FROM forecast_requests
), t AS (
  SELECT *, string_split(s, ' ') AS toks FROM c
), m AS (
  SELECT *, len(toks) AS n,
    CASE WHEN regexp_full_match(toks[1], '[0-9]{4}-[0-9]{1,2}') AND CAST(split_part(toks[1], '-', 2) AS INTEGER) BETWEEN 1 AND 12
         THEN make_date(CAST(split_part(toks[1], '-', 1) AS INTEGER), CAST(split_part(toks[1], '-', 2) AS INTEGER), 1) END AS a,
    CASE WHEN len(toks) = 2 AND regexp_full_match(toks[2], '[0-9]{4}-[0-9]{1,2}') AND CAST(split_part(toks[2], '-', 2) AS INTEGER) BETWEEN 1 AND 12
         THEN make_date(CAST(split_part(toks[2], '-', 1) AS INTEGER), CAST(split_part(toks[2], '-', 2) AS INTEGER), 1) END AS b
  FROM t
), r AS (
  SELECT request_id, series_id, a AS first, CASE WHEN n = 1 THEN a ELSE b END AS last
  FROM m
  WHERE s IS NOT NULL AND s <> '' AND n IN (1, 2) AND a IS NOT NULL AND (n = 1 OR (b IS NOT NULL AND a <= b))
)
SELECT request_id, series_id, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month
FROM r
