-- One cleaned column per export line.
-- uses: tasks
SELECT file_id, line_no, schedule_category FROM tasks
