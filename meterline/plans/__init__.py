"""Batch jobs.  Functions taking ``(spark, tables_dir)`` read the raw tables
``trip_records``, ``eta_requests`` and ``prediction_log`` from that folder and write
their outputs below the shared working folder (``sources.workspace``)."""
