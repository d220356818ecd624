"""Versioned tables: every write goes to a new folder; nothing is deleted.

A versioned table lives under a root folder:

- ``<root>/versions/<name>/``: one folder per write, never rewritten;
- ``<root>/commits/``: an append-only table of ``(version, path)`` rows.

A write first fills its new version folder and then appends its commit row, so a
write that fails part-way leaves an uncommitted folder that readers never see.
Readers take the committed version with the greatest name; names start with a UTC
time stamp (or a caller's sortable prefix, such as a streaming batch number), so
the newest write replaces the previous one for every reader without removing it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS_SCHEMA = "version string, path string"


def new_version(root: str, prefix: str | None = None) -> tuple[str, str]:
    """``(name, path)`` of a version folder no write has used."""
    stamp = prefix or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    name = f"{stamp}-{uuid.uuid4().hex[:12]}"
    return name, f"{root.rstrip('/')}/versions/{name}"


def commit(spark: SparkSession, root: str, name: str, path: str) -> None:
    """Make version ``name`` (already fully written at ``path``) visible to readers."""
    row = spark.createDataFrame([(name, path)], COMMITS_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/commits")


def latest(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version, or None when nothing was committed."""
    try:
        commits = spark.read.schema(COMMITS_SCHEMA).parquet(f"{root.rstrip('/')}/commits")
        row = commits.agg(F.max_by("path", "version").alias("path")).first()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return None if row is None else row["path"]


def write_version(df: DataFrame, root: str, prefix: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it; returns its path."""
    name, path = new_version(root, prefix)
    df.write.parquet(path)
    commit(df.sparkSession, root, name, path)
    return path


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the table at ``root``."""
    path = latest(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(path)
