-- Duration KPIs: exact percentiles of successful run times and the longest task.
-- uses: tasks
WITH s AS (SELECT duration_min FROM tasks WHERE duration_s > 0 AND state = 'success'),
q AS (SELECT coalesce(quantile_cont(duration_min, 0.5), 0.0) AS median_min, coalesce(quantile_cont(duration_min, 0.95), 0.0) AS p95_min FROM s),
l AS (SELECT dag_id, task_id, duration_min FROM tasks WHERE duration_s > 0 ORDER BY duration_s DESC, file_id, line_no LIMIT 1),
v AS (
    SELECT q.median_min, q.p95_min,
           (SELECT CAST(count(*) AS BIGINT) FROM tasks WHERE duration_s > 0) AS measured_tasks,
           (SELECT dag_id FROM l) AS longest_dag_id, (SELECT task_id FROM l) AS longest_task_id,
           coalesce((SELECT duration_min FROM l), 0.0) AS longest_min
    FROM q
)
SELECT median_min, p95_min,
       CASE WHEN floor(median_min / 60) > 0 THEN printf('%dh %02dm', CAST(floor(median_min / 60) AS BIGINT), CAST(floor(median_min % 60) AS BIGINT))
            WHEN floor(median_min % 60) > 0 THEN printf('%dm %02ds', CAST(floor(median_min % 60) AS BIGINT), CAST(floor((median_min * 60) % 60) AS BIGINT))
            ELSE printf('%ds', CAST(floor((median_min * 60) % 60) AS BIGINT)) END AS median_text,
       CASE WHEN floor(p95_min / 60) > 0 THEN printf('%dh %02dm', CAST(floor(p95_min / 60) AS BIGINT), CAST(floor(p95_min % 60) AS BIGINT))
            WHEN floor(p95_min % 60) > 0 THEN printf('%dm %02ds', CAST(floor(p95_min % 60) AS BIGINT), CAST(floor((p95_min * 60) % 60) AS BIGINT))
            ELSE printf('%ds', CAST(floor((p95_min * 60) % 60) AS BIGINT)) END AS p95_text,
       measured_tasks, longest_dag_id, longest_task_id, longest_min,
       CASE WHEN floor(longest_min / 60) > 0 THEN printf('%dh %02dm', CAST(floor(longest_min / 60) AS BIGINT), CAST(floor(longest_min % 60) AS BIGINT))
            WHEN floor(longest_min % 60) > 0 THEN printf('%dm %02ds', CAST(floor(longest_min % 60) AS BIGINT), CAST(floor((longest_min * 60) % 60) AS BIGINT))
            ELSE printf('%ds', CAST(floor((longest_min * 60) % 60) AS BIGINT)) END AS longest_text
FROM v
