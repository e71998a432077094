-- Problem tasks per DAG in every published file.
-- uses: tasks outcomes
SELECT f.environment, f.file_id, f.landed_at, t.dag_id,
       CAST(count(*) FILTER (WHERE t.state = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE t.state = 'upstream_failed') AS BIGINT) AS upstream_failed
FROM export_files f JOIN outcomes o USING (file_id) JOIN tasks t USING (file_id)
WHERE o.outcome = 'published' GROUP BY ALL
