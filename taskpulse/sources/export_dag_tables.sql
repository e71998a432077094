-- Name and size of the export of every DAG picked in the explorer.
-- uses: tasks
SELECT dag_id, 'Tâches du DAG ' || dag_id || ' - Snapshot '
               || (SELECT strftime(max(last_run), '%Y-%m-%d_%Hh%M') FROM tasks) AS export_name, count(*) AS n_tasks
FROM tasks SEMI JOIN (SELECT dag_ids[1] AS dag_id FROM report_requests WHERE page = 'explorer' AND len(dag_ids) > 0) USING (dag_id)
GROUP BY dag_id
