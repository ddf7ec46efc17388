-- Filesets with an unresolved owner, group or event: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
WITH marked AS (
    SELECT fs.id AS fileset_id,
           CASE WHEN fs.owner_id IS NULL THEN 'null' WHEN fs.owner_id NOT IN (SELECT id FROM experimenter) THEN 'missing' END AS owner_problem,
           CASE WHEN fs.group_id IS NULL THEN 'null' WHEN fs.group_id NOT IN (SELECT id FROM experimentergroup) THEN 'missing' END AS group_problem,
           CASE WHEN fs.creation_id IS NULL THEN 'null' WHEN fs.creation_id NOT IN (SELECT id FROM event_log) THEN 'missing' END AS event_problem
    FROM fileset fs
)
SELECT * FROM marked WHERE owner_problem IS NOT NULL OR group_problem IS NOT NULL OR event_problem IS NOT NULL
