-- Images and source filesets per dataset: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
WITH linked AS (
    SELECT DISTINCT l.parent AS dataset_id, i.id AS image_id, i.fileset FROM datasetimagelink l JOIN image i ON i.id = l.child
)
SELECT d.id AS dataset_id, d.name,
       (SELECT count(*) FROM linked k WHERE k.dataset_id = d.id) AS images,
       (SELECT count(DISTINCT k.fileset) FROM linked k WHERE k.dataset_id = d.id) AS filesets
FROM dataset d
