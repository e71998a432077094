-- The twenty tasks that wrote the most rows.
-- uses: tasks
SELECT CAST(row_number() OVER (ORDER BY rows_affected DESC, file_id, line_no) AS BIGINT) AS position,
       file_id, line_no, dag_id || ' / ' || task_id AS node_id, dag_id, task_id, rows_affected
FROM tasks WHERE rows_affected > 0
ORDER BY rows_affected DESC, file_id, line_no
LIMIT 20
