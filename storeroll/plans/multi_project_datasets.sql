-- Datasets in two or more existing projects: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
WITH links AS (
    SELECT DISTINCT child, parent FROM projectdatasetlink WHERE parent IN (SELECT id FROM project)
),
multi AS (SELECT child AS dataset_id, count(*) AS project_count, list(parent ORDER BY parent) AS project_ids
          FROM links GROUP BY child HAVING count(*) >= 2)
SELECT m.dataset_id, d.name AS dataset_name, m.project_count, m.project_ids
FROM multi m LEFT JOIN dataset d ON d.id = m.dataset_id
