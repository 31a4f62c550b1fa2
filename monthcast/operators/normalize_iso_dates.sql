-- Reference SQL (DuckDB) for normalize_iso_dates: strict year-month-day rain
-- dates (one- or two-digit month and day) that are real calendar dates.
WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) series_id, file_name, line_no, date,
         trim(date, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS t
  FROM rain_feed
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY_CAST(make_date(CAST(split_part(t, '-', 1) AS INTEGER), 1, 1) + INTERVAL (CAST(split_part(t, '-', 2) AS INTEGER) - 1) MONTH
                       + INTERVAL (CAST(split_part(t, '-', 3) AS INTEGER) - 1) DAY AS DATE) END AS guess
  FROM lines
)
SELECT series_id, file_name, line_no, date AS raw,
       CASE WHEN guess IS NOT NULL AND month(guess) = CAST(split_part(t, '-', 2) AS INTEGER)
                 AND day(guess) = CAST(split_part(t, '-', 3) AS INTEGER) THEN guess END AS day,
       CASE WHEN guess IS NOT NULL AND month(guess) = CAST(split_part(t, '-', 2) AS INTEGER)
                 AND day(guess) = CAST(split_part(t, '-', 3) AS INTEGER) THEN CAST(date_trunc('month', guess) AS DATE) END AS month,
       CASE WHEN date IS NULL OR t IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', '<NA>', '#NA',
                 '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'missing'
            WHEN guess IS NOT NULL AND month(guess) = CAST(split_part(t, '-', 2) AS INTEGER)
                 AND day(guess) = CAST(split_part(t, '-', 3) AS INTEGER) THEN 'ok'
            ELSE 'invalid' END AS status
FROM parsed
