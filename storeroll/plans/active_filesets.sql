-- Catalog rows not marked deleted: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
SELECT fileset_id, total_bytes, last_seen_at FROM fileset_catalog WHERE deleted_at IS NULL
