-- Failed and upstream-failed tasks (schedule description left out: not fixed).
-- uses: tasks
SELECT file_id, line_no, state, dag_id, task_id, script_name,
       coalesce(strftime(last_run, '%Y-%m-%d  %H:%M'), '—') AS last_run_text,
       duration_display, schedule
FROM tasks
WHERE state IN ('failed', 'upstream_failed')
