-- Cleaned lines of the files whose headers carry every required column.
-- uses: tasks
WITH req(name) AS (
    VALUES ('DAG_ID'), ('Task_ID'), ('Operator_Type'), ('Bash_Script_Name'), ('Schedule_Cron'),
           ('Task_State'), ('Task_Last_Run_Date'), ('Task_Duration'), ('Rows_Affected_Total'), ('Owner')
),
accepted AS (
    SELECT f.file_id FROM export_files f
    WHERE NOT EXISTS (
        SELECT 1 FROM req r
        WHERE NOT list_contains(list_transform(f.headers, lambda h: regexp_replace(h, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g')), r.name)
    )
)
SELECT * FROM tasks WHERE file_id IN (SELECT file_id FROM accepted)
