-- Duration of every export line in seconds and minutes.
-- uses: tasks
SELECT file_id, line_no, duration_s, duration_min FROM tasks
