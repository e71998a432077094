-- Tasks with volume and their total rows kept by each saved volume-page view.
-- uses: tasks
WITH r AS (SELECT request_id, dag_ids FROM report_requests WHERE page = 'volume')
SELECT r.request_id,
       CAST((SELECT count(*) FROM tasks t WHERE t.rows_affected > 0
             AND (r.dag_ids IS NULL OR len(r.dag_ids) = 0 OR list_contains(r.dag_ids, t.dag_id))) AS BIGINT) AS n_tasks,
       CAST(coalesce((SELECT sum(t.rows_affected) FROM tasks t WHERE t.rows_affected > 0
             AND (r.dag_ids IS NULL OR len(r.dag_ids) = 0 OR list_contains(r.dag_ids, t.dag_id))), 0) AS BIGINT) AS total_rows
FROM r
