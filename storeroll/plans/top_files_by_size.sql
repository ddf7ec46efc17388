-- The 100 largest stored files: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
WITH top AS (
    SELECT id, name, size FROM originalfile WHERE size IS NOT NULL ORDER BY size DESC, id LIMIT 100
)
SELECT CAST(row_number() OVER (ORDER BY size DESC, id) AS INTEGER) AS rank, id AS originalfile_id, name, size,
       (SELECT count(DISTINCT e.fileset) FROM filesetentry e WHERE e.originalfile = top.id) AS fileset_count
FROM top
