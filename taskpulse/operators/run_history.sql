-- Each task run that any published file reports, as told by the newest file.
-- uses: tasks outcomes
SELECT environment, dag_id, task_id, last_run, state, duration_s, rows_affected
FROM tasks JOIN (SELECT f.* FROM export_files f JOIN outcomes o USING (file_id) WHERE o.outcome = 'published') USING (file_id)
WHERE last_run IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY environment, dag_id, task_id, last_run
                           ORDER BY modified_at DESC, landed_at DESC, file_id DESC, line_no DESC) = 1
