-- Measured tasks of any state, longest first.
-- uses: tasks
SELECT file_id, line_no, dag_id, task_id, state_label, duration_min, duration_display,
       coalesce(strftime(last_run, '%Y-%m-%d  %H:%M'), '—') AS last_run_text,
       CAST(row_number() OVER (ORDER BY duration_min DESC, file_id, line_no) AS BIGINT) AS position
FROM tasks WHERE duration_s > 0
