-- Sorted choices of the report filters.
-- uses: tasks first_rows
WITH v AS (
    SELECT DISTINCT 'failed_dags' AS list, dag_id AS value FROM tasks WHERE state = 'failed'
    UNION SELECT DISTINCT 'upstream_failed_dags', dag_id FROM tasks WHERE state = 'upstream_failed'
    UNION SELECT DISTINCT 'volume_dags', dag_id FROM tasks WHERE rows_affected > 0
    UNION SELECT DISTINCT 'all_dags', dag_id FROM tasks
    UNION SELECT DISTINCT 'categories', schedule_category FROM first_rows
)
SELECT list, value, CAST(row_number() OVER (PARTITION BY list ORDER BY value) AS BIGINT) AS position FROM v
