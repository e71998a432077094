-- Failed and upstream-failed tasks and DAGs kept by each saved failures-page view.
-- uses: tasks
WITH r AS (SELECT request_id, dag_ids FROM report_requests WHERE page = 'failures'),
s(state) AS (VALUES ('failed'), ('upstream_failed'))
SELECT r.request_id, s.state,
       CAST((SELECT count(*) FROM tasks t WHERE t.state = s.state
             AND (r.dag_ids IS NULL OR len(r.dag_ids) = 0 OR list_contains(r.dag_ids, t.dag_id))) AS BIGINT) AS n_tasks,
       CAST((SELECT count(DISTINCT t.dag_id) FROM tasks t WHERE t.state = s.state
             AND (r.dag_ids IS NULL OR len(r.dag_ids) = 0 OR list_contains(r.dag_ids, t.dag_id))) AS BIGINT) AS n_dags
FROM r CROSS JOIN s
