-- Position of each positive-volume task within its DAG, largest first.
-- uses: tasks
SELECT file_id, line_no, dag_id, task_id, rows_affected,
       CAST(row_number() OVER (PARTITION BY dag_id ORDER BY rows_affected DESC, file_id, line_no) - 1 AS BIGINT) AS rank_in_dag
FROM tasks WHERE rows_affected > 0
