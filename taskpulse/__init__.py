"""taskpulse: Spark reports over workflow-scheduler task exports.

Exports of a workflow scheduler (one line per task with the state, time,
duration and row count of its last run) land as files. taskpulse validates
and cleans them as whole-table Spark jobs, keeps one active snapshot per
scheduler environment, and builds the monitoring reports (overview,
failures, DAG explorer, data volume, performance and schedules) as
DataFrame transformations over built-in Spark functions.

Layout:
    functions/  column expressions (parsing, labels, formats, schedules)
    sources/    reading, validating and publishing export files; report sinks
    operators/  DataFrame -> DataFrame report operators
    plans/      (spark, root) jobs that read the tables and compose operators
    streaming/  Structured Streaming refresh of active snapshots
"""

__version__ = "0.1.0"
