-- Final per-fileset image counts of the image stream: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
SELECT fileset AS fileset_id, count(DISTINCT id) AS image_count FROM image WHERE fileset IS NOT NULL GROUP BY fileset
