"""Structured Streaming versions of the jobs: new rows are processed as they arrive.

Every query keeps its progress (and its running aggregates) in a checkpoint folder,
so a stop and restart neither loses nor repeats a row.  Each ``start_*`` function
returns the running ``StreamingQuery``; the ``(spark, tables_dir)`` functions run
one query over everything available (``availableNow``) and return its output table.
"""
