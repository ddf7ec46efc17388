-- Images of no existing fileset: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
SELECT id AS image_id, fileset AS fileset_id,
       CASE WHEN fileset IS NULL THEN 'no_fileset' ELSE 'missing_fileset' END AS reason
FROM image WHERE fileset IS NULL OR fileset NOT IN (SELECT id FROM fileset)
