-- DAGs with and without failures, problem tasks and the health label.
-- uses: tasks dags
WITH h AS (
    SELECT (SELECT CAST(count_if(NOT has_failure) AS BIGINT) FROM dags) AS n_ok,
           (SELECT CAST(count_if(has_failure) AS BIGINT) FROM dags) AS n_ko,
           (SELECT CAST(count_if(state IN ('failed', 'upstream_failed')) AS BIGINT) FROM tasks) AS problems
)
SELECT n_ok, n_ko, problems,
       CASE WHEN problems = 0 THEN 'Sain' WHEN problems >= 10 THEN 'Critique' ELSE 'Dégradé' END AS label
FROM h
