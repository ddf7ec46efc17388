-- (fileset, file) pairs listed more than once: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
SELECT fileset AS fileset_id, originalfile AS originalfile_id, count(*) AS entry_rows,
       count(DISTINCT clientpath) AS distinct_paths
FROM filesetentry WHERE originalfile IS NOT NULL GROUP BY fileset, originalfile HAVING count(*) >= 2
