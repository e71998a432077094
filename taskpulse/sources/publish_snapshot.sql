-- Outcome of every landed file in landing order per environment, and the active file of each.
WITH req(pos, name) AS (
    VALUES (1, 'DAG_ID'), (2, 'Task_ID'), (3, 'Operator_Type'), (4, 'Bash_Script_Name'), (5, 'Schedule_Cron'),
           (6, 'Task_State'), (7, 'Task_Last_Run_Date'), (8, 'Task_Duration'), (9, 'Rows_Affected_Total'), (10, 'Owner')
),
trimmed AS (
    SELECT file_id,
           list_transform(headers, lambda h: regexp_replace(h, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g')) AS hs
    FROM export_files
),
miss AS (
    SELECT t.file_id, coalesce(string_agg(r.name, ', ' ORDER BY r.pos) FILTER (WHERE NOT list_contains(t.hs, r.name)), '') AS missing
    FROM trimmed t CROSS JOIN req r
    GROUP BY t.file_id
),
ordered AS (
    SELECT f.*, m.missing,
           lag(f.file_name) OVER w AS prev_name, lag(f.size_bytes) OVER w AS prev_size, lag(f.modified_at) OVER w AS prev_modified,
           row_number() OVER w AS rn
    FROM export_files f JOIN miss m USING (file_id)
    WINDOW w AS (PARTITION BY f.environment ORDER BY f.landed_at, f.file_id)
),
judged AS (
    SELECT file_id, environment, landed_at, missing,
           CASE WHEN rn > 1 AND prev_name = file_name AND prev_size = size_bytes AND prev_modified = modified_at THEN 'skipped'
                WHEN missing <> '' THEN 'rejected'
                ELSE 'published' END AS outcome
    FROM ordered
),
active AS (
    SELECT file_id FROM judged WHERE outcome = 'published'
    QUALIFY row_number() OVER (PARTITION BY environment ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT file_id, environment, outcome,
       CASE WHEN outcome = 'rejected' THEN missing ELSE '' END AS missing_columns,
       file_id IN (SELECT file_id FROM active) AS is_active
FROM judged
