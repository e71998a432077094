-- Root, DAG and task nodes of the volume tree.
-- uses: tasks
WITH k AS (SELECT * FROM tasks WHERE rows_affected > 0)
SELECT 'root' AS kind, '__root__' AS id, 'Tous les DAGs' AS label, '' AS parent,
       CAST(coalesce((SELECT sum(rows_affected) FROM k), 0) AS BIGINT) AS value, CAST(NULL AS BIGINT) AS file_id, CAST(NULL AS BIGINT) AS line_no
UNION ALL
SELECT 'dag', dag_id, dag_id, '__root__', CAST(sum(rows_affected) AS BIGINT), NULL, NULL FROM k GROUP BY dag_id
UNION ALL
SELECT 'task', dag_id || '/' || task_id, task_id, dag_id, rows_affected, file_id, line_no FROM k
