-- Stored files no entry names: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
SELECT f.id AS originalfile_id, f.name, f.size FROM originalfile f
WHERE NOT EXISTS (SELECT 1 FROM filesetentry e WHERE e.originalfile = f.id)
