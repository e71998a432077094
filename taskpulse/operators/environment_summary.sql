-- Each environment's active file with its DAG and task counts.
-- uses: outcomes
SELECT e.environment, f.file_id AS active_file_id, f.file_name, f.landed_at, f.modified_at,
       CAST(count(DISTINCT coalesce(t.DAG_ID, '')) FILTER (WHERE t.file_id IS NOT NULL) AS BIGINT) AS n_dags,
       CAST(count(t.file_id) AS BIGINT) AS n_tasks
FROM (SELECT DISTINCT environment FROM export_files) e
LEFT JOIN (SELECT x.* FROM export_files x JOIN outcomes o USING (file_id) WHERE o.is_active) f ON f.environment = e.environment
LEFT JOIN task_export t ON t.file_id = f.file_id
GROUP BY ALL
