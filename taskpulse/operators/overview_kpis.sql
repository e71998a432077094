-- Headline figures of the overview.
-- uses: tasks
WITH k AS (
    SELECT CAST(count(DISTINCT dag_id) AS BIGINT) AS total_dags,
           CAST(count(*) AS BIGINT) AS total_tasks,
           CAST(count_if(state = 'success') AS BIGINT) AS success,
           CAST(count_if(state = 'failed') AS BIGINT) AS failed,
           CAST(count_if(state = 'upstream_failed') AS BIGINT) AS upstream_failed,
           CAST(count_if(state = 'skipped') AS BIGINT) AS skipped,
           CAST(count_if(state = 'running') AS BIGINT) AS running,
           CAST(coalesce(sum(rows_affected), 0) AS BIGINT) AS total_rows
    FROM tasks
)
SELECT total_dags, total_tasks, success, failed, upstream_failed, skipped, running,
       CASE WHEN total_tasks > 0 THEN round_even(success * 1.0 / total_tasks * 100 * 10, 0) / 10 END AS success_rate,
       total_rows,
       CASE WHEN total_rows >= 1000000000 THEN printf('%.1fB', total_rows / 1e9)
            WHEN total_rows >= 1000000 THEN printf('%.1fM', total_rows / 1e6)
            WHEN total_rows >= 1000 THEN printf('%.0fK', total_rows / 1e3)
            ELSE CAST(total_rows AS VARCHAR) END AS total_rows_text
FROM k
