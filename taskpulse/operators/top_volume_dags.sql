-- All DAGs with positive volume, ranked.
-- uses: tasks
WITH v AS (SELECT dag_id, CAST(sum(rows_affected) AS BIGINT) AS volume FROM tasks WHERE rows_affected > 0 GROUP BY dag_id)
SELECT CAST(row_number() OVER (ORDER BY volume DESC, dag_id) AS BIGINT) AS position, dag_id, volume FROM v
