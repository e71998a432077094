-- Per DAG in name order (schedule description left out: not fixed).
-- uses: tasks first_rows dags
SELECT dag_id, schedule_category, total_tasks, success_rate,
       printf('%.1f %%', success_rate) AS rate_text, schedule,
       CAST(row_number() OVER (ORDER BY dag_id) AS BIGINT) AS position
FROM dags
