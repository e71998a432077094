-- Status and reliability colours per DAG.
-- uses: tasks first_rows dags
SELECT dag_id,
       CASE WHEN failed > 0 THEN 'red' WHEN upstream_failed > 0 THEN 'orange' WHEN running > 0 THEN 'blue' ELSE 'green' END AS status,
       CASE WHEN success_rate >= 80 THEN 'green' WHEN success_rate >= 50 THEN 'orange' ELSE 'red' END AS reliability
FROM dags
