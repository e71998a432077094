-- Tasks that wrote rows, largest first.
-- uses: tasks
SELECT file_id, line_no, dag_id, task_id, script_name, rows_affected,
       format('{:,}', rows_affected) AS rows_text, state_label,
       coalesce(strftime(last_run, '%Y-%m-%d  %H:%M'), '—') AS last_run_text,
       CAST(row_number() OVER (ORDER BY rows_affected DESC, file_id, line_no) AS BIGINT) AS position
FROM tasks WHERE rows_affected > 0
