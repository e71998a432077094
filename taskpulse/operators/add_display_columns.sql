-- Display text of every export line's duration and row count.
-- uses: tasks
SELECT file_id, line_no, duration_display, rows_display FROM tasks
