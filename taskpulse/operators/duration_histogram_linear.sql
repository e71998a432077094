-- Sixty equal-width bins of successful run times in minutes.
-- uses: tasks
WITH s AS (SELECT duration_min AS x FROM tasks WHERE duration_s > 0 AND state = 'success'),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM s),
k AS (
    SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(greatest(CAST(floor((s.x - b.lo) / ((b.hi - b.lo) / 60)) AS BIGINT) + 1, 1), 60) END AS bin
    FROM s, b
)
SELECT bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 60) END AS lower,
       CASE WHEN hi = lo THEN lo ELSE lo + bin * ((hi - lo) / 60) END AS upper,
       CAST(count(*) AS BIGINT) AS n
FROM k, b GROUP BY bin, lo, hi
