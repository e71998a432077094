-- Task count per state label of every DAG, largest first.
-- uses: tasks
WITH c AS (SELECT dag_id, state_label, CAST(count(*) AS BIGINT) AS n FROM tasks GROUP BY dag_id, state_label)
SELECT dag_id, state_label, n, CAST(row_number() OVER (PARTITION BY dag_id ORDER BY n DESC, state_label) AS BIGINT) AS position
FROM c
