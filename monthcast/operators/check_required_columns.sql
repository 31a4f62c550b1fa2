-- Reference SQL (DuckDB) for check_required_columns: required columns of each
-- routed file's feed that its header lacks.
WITH routed AS (
  SELECT file_name, batch_id, header,
         CASE WHEN list_contains(header, 'date') THEN 'rain'
              WHEN list_contains(header, 'Periodo') THEN 'bank'
              WHEN list_contains(header, 'Anio') AND list_contains(header, 'Mes') THEN 'price' END AS feed
  FROM landing_files
)
SELECT r.file_name, r.batch_id, r.feed, c.column_name
FROM routed r JOIN feed_columns c ON c.feed = r.feed AND c.required
WHERE NOT list_contains(r.header, c.column_name)
