-- Each DAG's positive volume over the largest DAG's.
-- uses: tasks
WITH v AS (SELECT dag_id, CAST(sum(rows_affected) AS BIGINT) AS volume FROM tasks WHERE rows_affected > 0 GROUP BY dag_id)
SELECT dag_id, volume, volume / (SELECT max(volume) FROM v) AS relative FROM v
