-- Reference SQL (DuckDB) for normalize_period_dates: the date written by the
-- first ten characters of the period stamp, and its month.
SELECT DISTINCT ON (file_name, line_no)
  series_id, file_name, line_no, Periodo AS raw, d AS day, CAST(date_trunc('month', d) AS DATE) AS month
FROM (
  SELECT *, CASE WHEN regexp_full_match(substr(Periodo, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(substr(Periodo, 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM bank_feed
)
