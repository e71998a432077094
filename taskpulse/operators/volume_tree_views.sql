-- One volume tree per number of DAGs that saved requests ask for.
-- uses: tasks
WITH sizes AS (SELECT DISTINCT greatest(coalesce(top_n, 0), 0) AS top_n FROM report_requests WHERE page = 'volume'),
volumes AS (SELECT dag_id, sum(rows_affected) AS volume FROM tasks WHERE rows_affected > 0 GROUP BY dag_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY volume DESC, dag_id) AS place FROM volumes),
kept AS (SELECT s.top_n, r.dag_id, r.volume FROM sizes s JOIN ranked r ON s.top_n = 0 OR r.place <= s.top_n)
SELECT CAST(s.top_n AS INTEGER) AS top_n, 'root' AS kind, '__root__' AS id, 'Tous les DAGs' AS label, '' AS parent,
       CAST(coalesce(sum(k.volume), 0) AS BIGINT) AS value, CAST(NULL AS BIGINT) AS file_id, CAST(NULL AS BIGINT) AS line_no
FROM sizes s LEFT JOIN kept k USING (top_n) GROUP BY s.top_n
UNION ALL
SELECT top_n, 'dag', dag_id, dag_id, '__root__', CAST(volume AS BIGINT), NULL, NULL FROM kept
UNION ALL
SELECT k.top_n, 'task', t.dag_id || '/' || t.task_id, t.task_id, t.dag_id, t.rows_affected, t.file_id, t.line_no
FROM kept k JOIN tasks t USING (dag_id) WHERE t.rows_affected > 0
