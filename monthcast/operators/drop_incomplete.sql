-- Reference SQL (DuckDB) for drop_incomplete: rain lines whose date and eight
-- region cells are all present (not NULL, blank or an NA token).
WITH cells AS (
  SELECT DISTINCT ON (file_name, line_no) * FROM rain_feed
), t AS (
  SELECT *, [date, Coquimbo, Valparaiso, Metropolitana_de_Santiago, Libertador_Gral__Bernardo_O_Higgins,
             Maule, Biobio, La_Araucania, Los_Rios] AS vals
  FROM cells
)
SELECT series_id, file_name, line_no, date, Coquimbo, Valparaiso, Metropolitana_de_Santiago,
       Libertador_Gral__Bernardo_O_Higgins, Maule, Biobio, La_Araucania, Los_Rios
FROM t
WHERE NOT list_bool_or(list_transform(vals, lambda v: v IS NULL OR
        trim(v, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN
        ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', '<NA>', '#NA', '#N/A',
         '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')))
