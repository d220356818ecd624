"""meterline: taxi-trip cleaning, statistics, duration models and request scoring on Spark.

Every job is a chain of DataFrame transformations over Parquet tables, so Catalyst
prunes columns, pushes filters into the scan and plans the shuffles.  Modules:

- ``functions``: column expressions (duration, calendar fields, cleaning rules,
  missing-value tests, exact rounding, request parsing).
- ``sources``: Parquet tables, the serving table, the prediction log and the
  shared working folder.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: the batch jobs, each taking the folder that holds the raw tables.
- ``streaming``: the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
