-- Dated problem tasks per DAG, exact run time and state label.
-- uses: tasks
SELECT dag_id, last_run, state_label, CAST(count(*) AS BIGINT) AS n
FROM tasks
WHERE state IN ('failed', 'upstream_failed') AND last_run IS NOT NULL
GROUP BY dag_id, last_run, state_label
