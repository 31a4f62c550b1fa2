-- Reference SQL (DuckDB) for prepare_target: per series and month of the initial
-- price files, the first readable price in file order.
WITH p AS (
  SELECT f.series_id, f.file_name, f.line_no, l.uploaded_at,
    CASE WHEN regexp_full_match(trim(f.Anio, ' ' || chr(9) || chr(10) || chr(13)), '[0-9]{4}') AND m IS NOT NULL
         THEN make_date(CAST(trim(f.Anio, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER), m, 1) END AS month,
    CASE WHEN regexp_full_match(trim(f.Precio_leche, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+([.][0-9]+)?')
         THEN CAST(trim(f.Precio_leche, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS price
  FROM (
    SELECT *, CASE lower(trim(Mes, ' ' || chr(9) || chr(10) || chr(13)))
      WHEN 'ene' THEN 1 WHEN 'enero' THEN 1 WHEN 'feb' THEN 2 WHEN 'febrero' THEN 2
      WHEN 'mar' THEN 3 WHEN 'marzo' THEN 3 WHEN 'abr' THEN 4 WHEN 'abril' THEN 4
      WHEN 'may' THEN 5 WHEN 'mayo' THEN 5 WHEN 'jun' THEN 6 WHEN 'junio' THEN 6
      WHEN 'jul' THEN 7 WHEN 'julio' THEN 7 WHEN 'ago' THEN 8 WHEN 'agosto' THEN 8
      WHEN 'sep' THEN 9 WHEN 'septiembre' THEN 9 WHEN 'oct' THEN 10 WHEN 'octubre' THEN 10
      WHEN 'nov' THEN 11 WHEN 'noviembre' THEN 11 WHEN 'dic' THEN 12 WHEN 'diciembre' THEN 12 END AS m
    FROM price_feed
  ) f JOIN landing_files l USING (file_name)
  WHERE l.origin = 'initial'
)
SELECT series_id, month, arg_min(price, (uploaded_at, file_name, line_no)) AS Precio_leche
FROM p WHERE month IS NOT NULL AND price IS NOT NULL
GROUP BY series_id, month
