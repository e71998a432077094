-- Each problem run with the task's next success; runs that share it form a spell.
-- uses: tasks outcomes runs
SELECT environment, dag_id, task_id, min(last_run) AS started_at, max(last_run) AS last_problem_at, count(*) AS n_runs, recovered_at
FROM (SELECT p.*, (SELECT min(s.last_run) FROM runs s WHERE s.state = 'success' AND s.environment = p.environment
                   AND s.dag_id = p.dag_id AND s.task_id = p.task_id AND s.last_run > p.last_run) AS recovered_at
      FROM runs p WHERE p.state IN ('failed', 'upstream_failed'))
GROUP BY environment, dag_id, task_id, recovered_at
