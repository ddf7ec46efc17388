-- Entries with a null or missing file, per existing fileset: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
WITH e AS (
    SELECT fileset, originalfile,
           originalfile IS NULL AS is_null,
           originalfile IS NOT NULL AND originalfile NOT IN (SELECT id FROM originalfile) AS is_missing
    FROM filesetentry WHERE fileset IN (SELECT id FROM fileset)
)
SELECT fileset AS fileset_id, count(*) FILTER (WHERE is_null) AS null_file_rows,
       count(*) FILTER (WHERE is_missing) AS missing_file_rows, count(*) AS entry_rows
FROM e GROUP BY fileset HAVING count(*) FILTER (WHERE is_null OR is_missing) > 0
