-- Count of measured successful tasks; the approximate percentiles are checked by rank, not by value.
-- uses: tasks
SELECT CAST(count(*) AS BIGINT) AS n_measured FROM tasks WHERE duration_s > 0 AND state = 'success'
