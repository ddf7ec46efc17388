-- Existing files listed by two or more fileset values: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
WITH holders AS (
    SELECT originalfile AS originalfile_id, count(DISTINCT fileset) AS fileset_count,
           list(DISTINCT fileset ORDER BY fileset) AS fileset_ids
    FROM filesetentry WHERE originalfile IS NOT NULL GROUP BY originalfile HAVING count(DISTINCT fileset) >= 2
)
SELECT f.id AS originalfile_id, f.name, f.size, h.fileset_count, h.fileset_ids
FROM originalfile f JOIN holders h ON h.originalfile_id = f.id
