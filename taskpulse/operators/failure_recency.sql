-- Failed tasks marked recent or old against the snapshot's reference date.
-- uses: tasks
WITH r AS (SELECT max(last_run) - INTERVAL 7 DAY AS cutoff FROM tasks)
SELECT file_id, line_no, dag_id, task_id, last_run,
       CASE WHEN last_run IS NULL THEN NULL WHEN last_run >= cutoff THEN 'recent' ELSE 'old' END AS recency
FROM tasks, r
WHERE state = 'failed'
