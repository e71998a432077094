-- Counts and whole-number shares of the seven known states.
-- uses: tasks
WITH s(position, state, label) AS (
    VALUES (1, 'success', 'Succès'), (2, 'failed', 'Échec'), (3, 'skipped', 'Ignorée'), (4, 'upstream_failed', 'Échec amont'),
           (5, 'running', 'En cours'), (6, 'never_run', 'Jamais exécutée'), (7, 'unknown', 'Inconnu')
),
c AS (SELECT state, count(*) AS n FROM tasks GROUP BY state),
j AS (SELECT s.position, s.state, s.label, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM s LEFT JOIN c USING (state)),
d AS (SELECT CASE WHEN sum(n) = 0 THEN 1 ELSE sum(n) END AS d FROM j)
SELECT CAST(position AS BIGINT) AS position, state, label, n,
       CAST(round_even(n * 1.0 / d * 100, 0) AS BIGINT) AS percent
FROM j, d
