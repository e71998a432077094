-- State and its display label of every export line.
-- uses: tasks
SELECT file_id, line_no, state, state_label FROM tasks
