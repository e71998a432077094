-- Volume KPIs.
-- uses: tasks first_rows dags
WITH t AS (SELECT dag_id, task_id, rows_affected FROM tasks ORDER BY rows_affected DESC, file_id, line_no LIMIT 1),
d AS (SELECT dag_id, total_rows FROM dags ORDER BY total_rows DESC, dag_id LIMIT 1)
SELECT CAST(coalesce((SELECT sum(rows_affected) FROM tasks), 0) AS BIGINT) AS total_rows,
       (SELECT CAST(count_if(rows_affected > 0) AS BIGINT) FROM tasks) AS tasks_with_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM tasks) AS total_tasks,
       (SELECT dag_id FROM t) AS top_task_dag_id,
       (SELECT task_id FROM t) AS top_task_id,
       (SELECT rows_affected FROM t) AS top_task_rows,
       (SELECT dag_id FROM d) AS top_dag_id,
       (SELECT total_rows FROM d) AS top_dag_rows,
       (SELECT CAST(count_if(total_rows > 0) AS BIGINT) FROM dags) AS dags_with_rows
