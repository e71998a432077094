-- Teams with failed or blocked tasks in the active exports.
-- uses: tasks outcomes
SELECT lower(regexp_replace(owner, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g')) AS owner,
       count(DISTINCT (environment, dag_id)) AS n_dags,
       count_if(state = 'failed')::BIGINT AS failed, count_if(state = 'upstream_failed')::BIGINT AS upstream_failed
FROM tasks JOIN outcomes USING (file_id)
WHERE is_active AND state IN ('failed', 'upstream_failed')
GROUP BY 1
