-- Final per-fileset file totals of the membership stream: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
WITH pairs AS (SELECT DISTINCT fileset, originalfile FROM filesetentry)
SELECT p.fileset AS fileset_id, count(f.id) AS source_file_count, CAST(coalesce(sum(f.size), 0) AS DECIMAL(38,0)) AS total_bytes
FROM pairs p LEFT JOIN originalfile f ON f.id = p.originalfile GROUP BY p.fileset
