-- The cleaned task table: one row per export line, every raw cell parsed
-- by the cleaning rules (DuckDB dialect, test oracle for normalize_tasks).
WITH src AS (
    SELECT
        file_id,
        line_no,
        coalesce(DAG_ID, '') AS dag_id,
        coalesce(Task_ID, '') AS task_id,
        coalesce(Operator_Type, '') AS operator_type,
        coalesce(Bash_Script_Name, '') AS script_name,
        coalesce(Schedule_Cron, '') AS schedule,
        coalesce(Owner, '') AS owner,
        regexp_replace(coalesce(Task_State, ''), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS st,
        regexp_replace(coalesce(Task_Last_Run_Date, ''), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS rd,
        regexp_replace(coalesce(Task_Duration, ''), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS du,
        regexp_replace(coalesce(Rows_Affected_Total, ''), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS rc,
        regexp_replace(coalesce(Schedule_Cron, ''), '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS sc
    FROM task_export
),
parts AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(rd, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(rd AS DOUBLE) END AS rd_num,
        regexp_extract(rd, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\.([0-9]+))?)?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?$',
                       ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS iso,
        regexp_full_match(rd, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\.([0-9]+))?)?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?') AS is_iso,
        regexp_extract(rd, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a', 'b', 'y']) AS sl,
        regexp_full_match(rd, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})') AS is_slash,
        CASE WHEN sc = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(sc, '[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\pZ]+') END AS cf,
        string_split(du, ':') AS dp
    FROM src
),
typed AS (
    SELECT
        file_id, line_no, dag_id, task_id, operator_type, script_name, schedule, owner,
        CASE WHEN st IN ('', 'nan') THEN (CASE WHEN rd = 'Never Run' THEN 'never_run' ELSE 'unknown' END) ELSE st END AS state,
        CASE
            WHEN rd_num IS NOT NULL THEN
                CASE WHEN rd_num > 1000 AND rd_num < 2958466 THEN
                    make_timestamp(CAST((floor(rd_num) * 86400000 + round_even((rd_num - floor(rd_num)) * 86400000, 0) - 2209161600000) * 1000 AS BIGINT))::TIMESTAMP
                END
            WHEN rd IN ('Never Run', 'N/A', '') THEN NULL
            WHEN is_iso AND TRY_CAST(iso.y AS INT) >= 1 THEN
                TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d.%s',
                                TRY_CAST(iso.y AS INT), TRY_CAST(iso.mo AS INT), TRY_CAST(iso.d AS INT),
                                TRY_CAST(coalesce(nullif(iso.h, ''), '0') AS INT), TRY_CAST(coalesce(nullif(iso.mi, ''), '0') AS INT),
                                TRY_CAST(coalesce(nullif(iso.s, ''), '0') AS INT),
                                rpad(substr(iso.f, 1, 6), 6, '0')) AS TIMESTAMP)
            WHEN is_slash AND TRY_CAST(sl.y AS INT) >= 1 THEN
                coalesce(
                    TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(sl.y AS INT), TRY_CAST(sl.a AS INT), TRY_CAST(sl.b AS INT)) AS TIMESTAMP),
                    TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(sl.y AS INT), TRY_CAST(sl.b AS INT), TRY_CAST(sl.a AS INT)) AS TIMESTAMP))
        END AS last_run,
        coalesce(CASE
            WHEN regexp_full_match(du, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN
                (CASE WHEN TRY_CAST(du AS DOUBLE) > 0 THEN TRY_CAST(du AS DOUBLE) * 24 * 3600 ELSE 0.0 END)
            WHEN contains(du, ':') THEN
                (CASE WHEN len(dp) >= 3
                          AND regexp_full_match(trim(dp[1]), '[+-]?[0-9]+')
                          AND regexp_full_match(trim(dp[2]), '[+-]?[0-9]+')
                          AND regexp_full_match(trim(dp[3]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN CAST(TRY_CAST(trim(dp[1]) AS BIGINT) * 3600 + TRY_CAST(trim(dp[2]) AS BIGINT) * 60 AS DOUBLE) + TRY_CAST(trim(dp[3]) AS DOUBLE)
                 END)
        END, 0.0) AS duration_s,
        coalesce(
            CASE WHEN regexp_full_match(rc, '[+-]?[0-9]+') THEN TRY_CAST(rc AS BIGINT) END,
            CASE WHEN regexp_full_match(rc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trunc(TRY_CAST(rc AS DOUBLE)) AS BIGINT) END,
            0) AS rows_affected,
        CASE
            WHEN sc IN ('None', 'nan', '') THEN 'Manuel'
            WHEN contains(sc, '1 day') THEN 'Journalier'
            WHEN len(cf) <> 5 THEN 'Personnalisé'
            WHEN contains(cf[1], '/') OR contains(cf[1], ',') OR contains(cf[1], '*') THEN 'Intra-journalier'
            WHEN contains(cf[2], '/') OR contains(cf[2], ',') THEN 'Intra-journalier'
            WHEN cf[4] <> '*' AND cf[3] <> '*' THEN 'Annuel / Ponctuel'
            WHEN cf[3] <> '*' THEN 'Mensuel'
            WHEN cf[5] <> '*' THEN 'Hebdomadaire'
            ELSE 'Journalier'
        END AS schedule_category
    FROM parts
)
SELECT
    file_id,
    line_no,
    dag_id,
    task_id,
    operator_type,
    script_name,
    schedule,
    state,
    CASE state
        WHEN 'success' THEN 'Succès'
        WHEN 'failed' THEN 'Échec'
        WHEN 'skipped' THEN 'Ignorée'
        WHEN 'upstream_failed' THEN 'Échec amont'
        WHEN 'running' THEN 'En cours'
        WHEN 'never_run' THEN 'Jamais exécutée'
        WHEN 'unknown' THEN 'Inconnu'
        ELSE state
    END AS state_label,
    last_run,
    duration_s,
    duration_s / 60 AS duration_min,
    rows_affected,
    owner,
    schedule_category,
    CASE
        WHEN duration_s <= 0 THEN '—'
        WHEN floor(duration_s / 3600) > 0 THEN printf('%02dh %02dm %02ds', CAST(floor(duration_s / 3600) AS BIGINT),
                                                     CAST(floor((duration_s % 3600) / 60) AS BIGINT), CAST(floor(duration_s % 60) AS BIGINT))
        WHEN floor((duration_s % 3600) / 60) > 0 THEN printf('%02dm %02ds', CAST(floor((duration_s % 3600) / 60) AS BIGINT),
                                                            CAST(floor(duration_s % 60) AS BIGINT))
        ELSE printf('%02ds', CAST(floor(duration_s % 60) AS BIGINT))
    END AS duration_display,
    CASE
        WHEN rows_affected >= 1000000000 THEN printf('%.1fB', rows_affected / 1e9)
        WHEN rows_affected >= 1000000 THEN printf('%.1fM', rows_affected / 1e6)
        WHEN rows_affected >= 1000 THEN printf('%.1fK', rows_affected / 1e3)
        ELSE CAST(rows_affected AS VARCHAR)
    END AS rows_display
FROM typed
