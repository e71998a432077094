-- Full join of each published file's tasks with those of the file before it.
-- uses: tasks outcomes
WITH chain AS (
    SELECT environment, file_id, lag(file_id) OVER (PARTITION BY environment ORDER BY landed_at, file_id) AS previous_file_id
    FROM export_files SEMI JOIN (SELECT file_id FROM outcomes WHERE outcome = 'published') USING (file_id)
),
firsts AS (SELECT file_id, dag_id, task_id, arg_min(state, line_no) AS state FROM tasks GROUP BY ALL),
new AS (SELECT c.environment, c.file_id, c.previous_file_id, s.dag_id, s.task_id, s.state
        FROM chain c JOIN firsts s USING (file_id) WHERE c.previous_file_id IS NOT NULL),
old AS (SELECT c.environment, c.file_id, c.previous_file_id, s.dag_id, s.task_id, s.state AS previous_state
        FROM chain c JOIN firsts s ON s.file_id = c.previous_file_id)
SELECT environment, file_id, previous_file_id, dag_id, task_id, previous_state, state
FROM new FULL JOIN old USING (environment, file_id, previous_file_id, dag_id, task_id)
WHERE state IS DISTINCT FROM previous_state
