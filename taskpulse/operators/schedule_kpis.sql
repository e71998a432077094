-- DAGs, daily DAGs and intra-day DAGs by their first line.
-- uses: tasks first_rows
SELECT CAST(count(*) AS BIGINT) AS total_dags,
       CAST(count_if(schedule_category = 'Journalier') AS BIGINT) AS daily_dags,
       CAST(count_if(schedule_category = 'Intra-journalier') AS BIGINT) AS intraday_dags
FROM first_rows
