-- Failure KPIs.
-- uses: tasks dags
WITH r AS (SELECT max(last_run) - INTERVAL 7 DAY AS cutoff FROM tasks)
SELECT CAST(count_if(state = 'failed') AS BIGINT) AS failed_tasks,
       CAST(count_if(state = 'upstream_failed') AS BIGINT) AS upstream_failed_tasks,
       CAST(count_if(state = 'failed' AND last_run >= (SELECT cutoff FROM r)) AS BIGINT) AS recent_failures,
       (SELECT CAST(count_if(has_failure) AS BIGINT) FROM dags) AS impacted_dags,
       (SELECT CAST(count_if(NOT has_failure) AS BIGINT) FROM dags) AS healthy_dags
FROM tasks
