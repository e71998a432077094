-- Each successful run beside the medians of the task's earlier ones.
-- uses: tasks outcomes runs
SELECT r.environment, r.dag_id, r.task_id, r.last_run, count(*) AS n_earlier,
       median(e.duration_s) FILTER (WHERE e.duration_s > 0) AS typical_s,
       r.duration_s / median(e.duration_s) FILTER (WHERE e.duration_s > 0) AS duration_ratio,
       CAST(median(e.rows_affected) FILTER (WHERE e.rows_affected > 0) AS DOUBLE) AS typical_rows,
       r.rows_affected / median(e.rows_affected) FILTER (WHERE e.rows_affected > 0) AS rows_ratio
FROM runs r JOIN runs e ON e.environment = r.environment AND e.dag_id = r.dag_id AND e.task_id = r.task_id AND e.last_run < r.last_run
WHERE r.state = 'success' AND e.state = 'success'
GROUP BY r.environment, r.dag_id, r.task_id, r.last_run, r.duration_s, r.rows_affected
