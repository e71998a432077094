-- Daily DAGs per start hour of their cron schedule.
-- uses: tasks first_rows
WITH f AS (
    SELECT CASE WHEN sc = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(sc, '[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+') END AS p
    FROM (
        SELECT regexp_replace(schedule, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS sc
        FROM first_rows WHERE schedule_category = 'Journalier'
    )
)
SELECT CAST(p[2] AS BIGINT) AS hour, CAST(count(*) AS BIGINT) AS n
FROM f WHERE len(p) = 5 AND regexp_full_match(p[2], '[0-9]+')
GROUP BY 1
