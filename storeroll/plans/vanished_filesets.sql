-- Active catalog rows of filesets that no longer exist: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
SELECT fileset_id, username, total_bytes, last_seen_at FROM fileset_catalog
WHERE deleted_at IS NULL AND fileset_id NOT IN (SELECT id FROM fileset)
