-- Images no link names as child: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
SELECT i.id AS image_id, i.fileset AS fileset_id FROM image i
WHERE NOT EXISTS (SELECT 1 FROM datasetimagelink l WHERE l.child = i.id)
