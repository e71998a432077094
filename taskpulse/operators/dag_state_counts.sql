-- Rows per DAG in each of the seven known states.
-- uses: tasks
SELECT dag_id,
       CAST(count_if(state = 'success') AS BIGINT) AS success,
       CAST(count_if(state = 'failed') AS BIGINT) AS failed,
       CAST(count_if(state = 'skipped') AS BIGINT) AS skipped,
       CAST(count_if(state = 'upstream_failed') AS BIGINT) AS upstream_failed,
       CAST(count_if(state = 'running') AS BIGINT) AS running,
       CAST(count_if(state = 'never_run') AS BIGINT) AS never_run,
       CAST(count_if(state = 'unknown') AS BIGINT) AS unknown
FROM tasks GROUP BY dag_id
