-- Positive-volume tasks of the ten DAGs with the largest positive volume.
-- uses: tasks
WITH v AS (SELECT dag_id, sum(rows_affected) AS volume FROM tasks WHERE rows_affected > 0 GROUP BY dag_id),
top AS (SELECT dag_id FROM v ORDER BY volume DESC, dag_id LIMIT 10)
SELECT file_id, line_no, dag_id, task_id, rows_affected
FROM tasks WHERE rows_affected > 0 AND dag_id IN (SELECT dag_id FROM top)
