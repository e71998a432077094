-- DAGs per schedule category with whole-number shares.
-- uses: tasks first_rows
WITH c AS (SELECT schedule_category, CAST(count(*) AS BIGINT) AS n FROM first_rows GROUP BY schedule_category)
SELECT schedule_category, n,
       CAST(round_even(n * 1.0 / (SELECT count(*) FROM first_rows) * 100, 0) AS BIGINT) AS percent,
       CAST(row_number() OVER (ORDER BY n DESC, schedule_category) AS BIGINT) AS position
FROM c
