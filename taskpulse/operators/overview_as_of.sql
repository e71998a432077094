-- The overview's figures over the exports live at each saved request.
-- uses: tasks outcomes
WITH published AS (
    SELECT f.* FROM export_files f JOIN outcomes o USING (file_id) WHERE o.outcome = 'published'
),
live AS (
    SELECT r.request_id, p.file_id
    FROM report_requests r LEFT JOIN published p ON p.landed_at <= r.requested_at
    WHERE r.page = 'overview'
    QUALIFY p.file_id IS NULL OR row_number() OVER (PARTITION BY r.request_id, p.environment ORDER BY p.landed_at DESC, p.file_id DESC) = 1
),
counts AS (
    SELECT request_id, count(DISTINCT l.file_id) AS n_environments, count(DISTINCT dag_id) AS total_dags, count(t.line_no) AS total_tasks,
           count(*) FILTER (state = 'success') AS success, count(*) FILTER (state = 'failed') AS failed,
           count(*) FILTER (state = 'upstream_failed') AS upstream_failed,
           CAST(coalesce(sum(rows_affected), 0) AS BIGINT) AS total_rows, max(last_run) AS reference_date
    FROM live l LEFT JOIN tasks t ON t.file_id = l.file_id
    GROUP BY request_id
)
SELECT request_id, n_environments, total_dags, total_tasks, failed, upstream_failed,
       CASE WHEN total_tasks > 0 THEN round_even(success * 1.0 / total_tasks * 100 * 10, 0) / 10 END AS success_rate, total_rows, reference_date
FROM counts
