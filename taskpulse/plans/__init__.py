"""Jobs: functions of ``(spark, root)`` that read the stored tables under
``root`` and compose operators into one report each."""
