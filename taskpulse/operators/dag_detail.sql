-- The detail card of every DAG (schedule description left out: not fixed).
-- uses: tasks first_rows dags
SELECT dag_id, owner, schedule, schedule_category, total_rows,
       CASE WHEN total_rows >= 1000000000 THEN printf('%.2fB', total_rows / 1e9)
            WHEN total_rows >= 1000000 THEN printf('%.1fM', total_rows / 1e6)
            WHEN total_rows >= 1000 THEN printf('%.0fK', total_rows / 1e3)
            ELSE CAST(total_rows AS VARCHAR) END AS total_rows_text,
       success_rate,
       printf('%.0f%%', success_rate) AS rate_text
FROM dags
