-- References that point to missing rows: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
SELECT 'fileset' AS table_name, 'owner_id' AS column_name, count(*) AS dangling_rows, count(DISTINCT owner_id) AS dangling_values
FROM fileset WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM experimenter)
UNION ALL
SELECT 'fileset' AS table_name, 'group_id' AS column_name, count(*) AS dangling_rows, count(DISTINCT group_id) AS dangling_values
FROM fileset WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT id FROM experimentergroup)
UNION ALL
SELECT 'fileset' AS table_name, 'creation_id' AS column_name, count(*) AS dangling_rows, count(DISTINCT creation_id) AS dangling_values
FROM fileset WHERE creation_id IS NOT NULL AND creation_id NOT IN (SELECT id FROM event_log)
UNION ALL
SELECT 'filesetentry' AS table_name, 'fileset' AS column_name, count(*) AS dangling_rows, count(DISTINCT fileset) AS dangling_values
FROM filesetentry WHERE fileset IS NOT NULL AND fileset NOT IN (SELECT id FROM fileset)
UNION ALL
SELECT 'filesetentry' AS table_name, 'originalfile' AS column_name, count(*) AS dangling_rows, count(DISTINCT originalfile) AS dangling_values
FROM filesetentry WHERE originalfile IS NOT NULL AND originalfile NOT IN (SELECT id FROM originalfile)
UNION ALL
SELECT 'image' AS table_name, 'fileset' AS column_name, count(*) AS dangling_rows, count(DISTINCT fileset) AS dangling_values
FROM image WHERE fileset IS NOT NULL AND fileset NOT IN (SELECT id FROM fileset)
UNION ALL
SELECT 'datasetimagelink' AS table_name, 'parent' AS column_name, count(*) AS dangling_rows, count(DISTINCT parent) AS dangling_values
FROM datasetimagelink WHERE parent IS NOT NULL AND parent NOT IN (SELECT id FROM dataset)
UNION ALL
SELECT 'datasetimagelink' AS table_name, 'child' AS column_name, count(*) AS dangling_rows, count(DISTINCT child) AS dangling_values
FROM datasetimagelink WHERE child IS NOT NULL AND child NOT IN (SELECT id FROM image)
UNION ALL
SELECT 'projectdatasetlink' AS table_name, 'parent' AS column_name, count(*) AS dangling_rows, count(DISTINCT parent) AS dangling_values
FROM projectdatasetlink WHERE parent IS NOT NULL AND parent NOT IN (SELECT id FROM project)
UNION ALL
SELECT 'projectdatasetlink' AS table_name, 'child' AS column_name, count(*) AS dangling_rows, count(DISTINCT child) AS dangling_values
FROM projectdatasetlink WHERE child IS NOT NULL AND child NOT IN (SELECT id FROM dataset)
