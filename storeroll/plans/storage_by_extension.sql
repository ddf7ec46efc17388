-- Files and bytes per file-name extension: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
WITH listed AS (
    SELECT * FROM originalfile f WHERE EXISTS (
        SELECT 1 FROM filesetentry e WHERE e.originalfile = f.id AND e.fileset IN (SELECT id FROM fileset))
),
named AS (SELECT CASE WHEN name IS NULL THEN NULL
                      WHEN strpos(lower(trim(name, ' ')), '.') = 0 THEN ''
                      ELSE split_part(lower(trim(name, ' ')), '.', -1) END AS extension, size FROM listed)
SELECT extension, count(*) AS files, CAST(coalesce(sum(size), 0) AS DECIMAL(38,0)) AS total_bytes FROM named GROUP BY extension
