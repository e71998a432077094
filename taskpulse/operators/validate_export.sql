-- Header check and line count of every landed file.
WITH req(pos, name) AS (
    VALUES (1, 'DAG_ID'), (2, 'Task_ID'), (3, 'Operator_Type'), (4, 'Bash_Script_Name'), (5, 'Schedule_Cron'),
           (6, 'Task_State'), (7, 'Task_Last_Run_Date'), (8, 'Task_Duration'), (9, 'Rows_Affected_Total'), (10, 'Owner')
),
trimmed AS (
    SELECT file_id,
           list_transform(headers, lambda h: regexp_replace(h, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g')) AS hs
    FROM export_files
),
missing AS (
    SELECT t.file_id, coalesce(string_agg(r.name, ', ' ORDER BY r.pos) FILTER (WHERE NOT list_contains(t.hs, r.name)), '') AS missing
    FROM trimmed t CROSS JOIN req r
    GROUP BY t.file_id
),
counts AS (SELECT file_id, count(*) AS n FROM task_export GROUP BY file_id)
SELECT
    m.file_id,
    m.missing = '' AS ok,
    m.missing,
    CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows,
    CASE WHEN m.missing = '' THEN CAST(coalesce(c.n, 0) AS VARCHAR) || ' ligne(s) détectée(s), structure conforme.'
         ELSE 'Colonnes manquantes : ' || m.missing END AS message
FROM missing m LEFT JOIN counts c USING (file_id)
