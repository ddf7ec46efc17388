-- Datasets no project link names: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
SELECT d.id AS dataset_id, d.name,
       (SELECT count(*) FROM datasetimagelink l WHERE l.parent = d.id) AS image_links
FROM dataset d WHERE NOT EXISTS (SELECT 1 FROM projectdatasetlink p WHERE p.child = d.id)
