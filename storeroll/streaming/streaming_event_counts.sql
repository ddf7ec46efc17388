-- Final events per day of the event stream: plain SQL (DuckDB dialect) over the source tables, used to check the DataFrame plan.
SELECT CAST(time AS DATE) AS day, count(*) AS events FROM event_log GROUP BY 1
