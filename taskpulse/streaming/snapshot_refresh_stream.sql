-- Cleaned lines of each environment's active file, with the environment.
-- uses: tasks outcomes
SELECT o.environment, t.*
FROM tasks t JOIN outcomes o ON o.file_id = t.file_id AND o.is_active
