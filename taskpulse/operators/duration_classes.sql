-- Measured successful tasks in eight duration classes.
-- uses: tasks
WITH c(position, label, lo, hi) AS (
    VALUES (1, '< 1 min', 0.0, 1.0), (2, '1 – 5 min', 1.0, 5.0), (3, '5 – 15 min', 5.0, 15.0), (4, '15 – 30 min', 15.0, 30.0),
           (5, '30 – 60 min', 30.0, 60.0), (6, '1 – 4 h', 60.0, 240.0), (7, '4 – 24 h', 240.0, 1440.0), (8, '> 24 h', 1440.0, 'inf'::DOUBLE)
),
s AS (SELECT duration_min FROM tasks WHERE duration_s > 0 AND state = 'success')
SELECT CAST(c.position AS BIGINT) AS position, c.label,
       CAST((SELECT count(*) FROM s WHERE s.duration_min >= c.lo AND s.duration_min < c.hi) AS BIGINT) AS n
FROM c
