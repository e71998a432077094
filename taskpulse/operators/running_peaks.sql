-- Every start with the runs that it falls into; per day the start with the most.
-- uses: tasks outcomes runs
WITH timed AS (
  SELECT environment, last_run AS began, last_run + to_microseconds(CAST(round(duration_s * 1000000) AS BIGINT)) AS ended
  FROM runs WHERE round(duration_s * 1000000) > 0 AND last_run <> date_trunc('day', last_run)),
counts AS (
  SELECT s.environment, s.began, count(*) AS n
  FROM (SELECT DISTINCT environment, began FROM timed) s
  JOIN timed r ON r.environment = s.environment AND r.began <= s.began AND r.ended > s.began
  GROUP BY s.environment, s.began)
SELECT environment, CAST(began AS DATE) AS day, n AS peak, began AS peak_at
FROM counts
QUALIFY row_number() OVER (PARTITION BY environment, CAST(began AS DATE) ORDER BY n DESC, began) = 1
