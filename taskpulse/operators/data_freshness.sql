-- Age of the snapshot's data at 2026-07-04 00:00.
-- uses: tasks
WITH r AS (SELECT max(last_run) AS reference_date FROM tasks),
a AS (
    SELECT reference_date,
           CASE WHEN reference_date IS NOT NULL
                THEN greatest(0, CAST(floor(epoch_us(TIMESTAMP '2026-07-04 00:00:00' - reference_date) / 86400000000.0) AS BIGINT))
           END AS age_days
    FROM r
)
SELECT reference_date, age_days,
       CASE WHEN age_days IS NULL THEN NULL WHEN age_days <= 1 THEN 'green' WHEN age_days <= 3 THEN 'amber' ELSE 'red' END AS level,
       CASE WHEN age_days IS NULL THEN 'date inconnue' WHEN age_days = 0 THEN 'aujourd''hui'
            ELSE 'il y a ' || age_days || ' j' END AS label
FROM a
