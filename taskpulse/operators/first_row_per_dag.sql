-- Each DAG's first line in file order.
-- uses: tasks
SELECT dag_id, file_id, line_no, task_id, schedule, schedule_category, owner
FROM tasks
QUALIFY row_number() OVER (PARTITION BY dag_id ORDER BY file_id, line_no) = 1
