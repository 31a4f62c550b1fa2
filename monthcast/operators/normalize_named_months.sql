-- Reference SQL (DuckDB) for normalize_named_months: the month named by a
-- four-digit year and a Spanish month abbreviation or name, any case or padding.
SELECT DISTINCT ON (file_name, line_no)
  series_id, file_name, line_no, Anio AS anio, Mes AS mes,
  CASE WHEN regexp_full_match(trim(Anio, ' ' || chr(9) || chr(10) || chr(13)), '[0-9]{4}') AND m IS NOT NULL
       THEN make_date(CAST(trim(Anio, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER), m, 1) END AS month
FROM (
  SELECT *, CASE lower(trim(Mes, ' ' || chr(9) || chr(10) || chr(13)))
    WHEN 'ene' THEN 1 WHEN 'enero' THEN 1 WHEN 'feb' THEN 2 WHEN 'febrero' THEN 2
    WHEN 'mar' THEN 3 WHEN 'marzo' THEN 3 WHEN 'abr' THEN 4 WHEN 'abril' THEN 4
    WHEN 'may' THEN 5 WHEN 'mayo' THEN 5 WHEN 'jun' THEN 6 WHEN 'junio' THEN 6
    WHEN 'jul' THEN 7 WHEN 'julio' THEN 7 WHEN 'ago' THEN 8 WHEN 'agosto' THEN 8
    WHEN 'sep' THEN 9 WHEN 'septiembre' THEN 9 WHEN 'oct' THEN 10 WHEN 'octubre' THEN 10
    WHEN 'nov' THEN 11 WHEN 'noviembre' THEN 11 WHEN 'dic' THEN 12 WHEN 'diciembre' THEN 12 END AS m
  FROM price_feed
)
