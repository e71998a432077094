-- Per-DAG summary over cleaned tasks.
-- uses: tasks first_rows
SELECT
    a.dag_id,
    a.total_tasks,
    a.total_rows,
    a.last_run,
    a.avg_duration_min,
    f.schedule,
    f.schedule_category,
    f.owner,
    a.success, a.failed, a.skipped, a.upstream_failed, a.running, a.never_run, a.unknown,
    round_even(a.success * 1.0 / a.total_tasks * 100 * 10, 0) / 10 AS success_rate,
    (a.failed + a.upstream_failed) > 0 AS has_failure
FROM (
    SELECT
        dag_id,
        count(*) AS total_tasks,
        CAST(sum(rows_affected) AS BIGINT) AS total_rows,
        max(last_run) AS last_run,
        avg(duration_min) AS avg_duration_min,
        CAST(count_if(state = 'success') AS BIGINT) AS success,
        CAST(count_if(state = 'failed') AS BIGINT) AS failed,
        CAST(count_if(state = 'skipped') AS BIGINT) AS skipped,
        CAST(count_if(state = 'upstream_failed') AS BIGINT) AS upstream_failed,
        CAST(count_if(state = 'running') AS BIGINT) AS running,
        CAST(count_if(state = 'never_run') AS BIGINT) AS never_run,
        CAST(count_if(state = 'unknown') AS BIGINT) AS unknown
    FROM tasks
    GROUP BY dag_id
) a
JOIN first_rows f USING (dag_id)
