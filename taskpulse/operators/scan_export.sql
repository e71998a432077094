-- Export lines with absent cells as empty text and their position in file order.
SELECT
    file_id,
    line_no,
    row_number() OVER (ORDER BY file_id, line_no) AS row_seq,
    coalesce(DAG_ID, '') AS DAG_ID,
    coalesce(Task_ID, '') AS Task_ID,
    coalesce(Operator_Type, '') AS Operator_Type,
    coalesce(Bash_Script_Name, '') AS Bash_Script_Name,
    coalesce(Schedule_Cron, '') AS Schedule_Cron,
    coalesce(Task_State, '') AS Task_State,
    coalesce(Task_Last_Run_Date, '') AS Task_Last_Run_Date,
    coalesce(Task_Duration, '') AS Task_Duration,
    coalesce(Rows_Affected_Total, '') AS Rows_Affected_Total,
    coalesce(Owner, '') AS Owner
FROM task_export
