-- Reference SQL (DuckDB) for normalize_dotted_integers: GDP cells with every dot
-- removed read as signed 64-bit integers; unreadable non-missing cells are rejected.
WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) * FROM bank_feed
), cells AS (
  SELECT series_id, file_name, line_no,
    unnest(['PIB_Agropecuario_silvicola',
         'PIB_Pesca',
         'PIB_Mineria',
         'PIB_Mineria_del_cobre',
         'PIB_Otras_actividades_mineras',
         'PIB_Industria_Manufacturera',
         'PIB_Alimentos',
         'PIB_Bebidas_y_tabaco',
         'PIB_Textil',
         'PIB_Maderas_y_muebles',
         'PIB_Celulosa',
         'PIB_Refinacion_de_petroleo',
         'PIB_Quimica',
         'PIB_Minerales_no_metalicos_y_metalica_basica',
         'PIB_Productos_metalicos',
         'PIB_Electricidad',
         'PIB_Construccion',
         'PIB_Comercio',
         'PIB_Restaurantes_y_hoteles',
         'PIB_Transporte',
         'PIB_Comunicaciones',
         'PIB_Servicios_financieros',
         'PIB_Servicios_empresariales',
         'PIB_Servicios_de_vivienda',
         'PIB_Servicios_personales',
         'PIB_Administracion_publica',
         'PIB_a_costo_de_factores',
         'PIB']) AS column_name,
    unnest([PIB_Agropecuario_silvicola,
         PIB_Pesca,
         PIB_Mineria,
         PIB_Mineria_del_cobre,
         PIB_Otras_actividades_mineras,
         PIB_Industria_Manufacturera,
         PIB_Alimentos,
         PIB_Bebidas_y_tabaco,
         PIB_Textil,
         PIB_Maderas_y_muebles,
         PIB_Celulosa,
         PIB_Refinacion_de_petroleo,
         PIB_Quimica,
         PIB_Minerales_no_metalicos_y_metalica_basica,
         PIB_Productos_metalicos,
         PIB_Electricidad,
         PIB_Construccion,
         PIB_Comercio,
         PIB_Restaurantes_y_hoteles,
         PIB_Transporte,
         PIB_Comunicaciones,
         PIB_Servicios_financieros,
         PIB_Servicios_empresariales,
         PIB_Servicios_de_vivienda,
         PIB_Servicios_personales,
         PIB_Administracion_publica,
         PIB_a_costo_de_factores,
         PIB]) AS raw
  FROM lines
), parsed AS (
  SELECT *,
    raw IS NULL OR trim(raw, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN
      ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', '<NA>', '#NA', '#N/A',
       '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AS missing,
    trim(replace(raw, '.', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS digits
  FROM cells
)
SELECT series_id, file_name, line_no, column_name, raw,
       CASE WHEN regexp_full_match(digits, '-?[0-9]+') THEN TRY_CAST(digits AS BIGINT) END AS value,
       NOT missing AND (CASE WHEN regexp_full_match(digits, '-?[0-9]+') THEN TRY_CAST(digits AS BIGINT) END) IS NULL AS rejected
FROM parsed
