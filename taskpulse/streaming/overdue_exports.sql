-- Published files that no other published file of their environment replaced within two days.
-- uses: outcomes
SELECT file_id, environment, landed_at, alert_at
FROM (
    SELECT f.file_id, f.environment, f.landed_at, f.landed_at + INTERVAL 2 DAY AS alert_at,
           lead(f.landed_at) OVER (PARTITION BY f.environment ORDER BY f.landed_at, f.file_id) AS next_at
    FROM export_files f JOIN outcomes o USING (file_id)
    WHERE o.outcome = 'published'
)
WHERE alert_at <= coalesce(next_at, (SELECT max(landed_at) FROM export_files))
