"""The append-only prediction log, keyed by request id.

A log is a folder that has one ``append=`` folder of Parquet files for each append, never
rewritten, and in ``_commits`` one small numbered file for each append that counts.  A run writes its rows, then claims the next number; a claim fails if that file is
there already.  In that case another run has appended meanwhile: its ids are taken out, and the
next number is tried.  So runs at the same time log each id once, and a run that stops
half-way leaves no rows that ``read_log`` returns.  Other tools can read the folder as one Parquet
table; they also see the rows of an append that is under way or was stopped.

Older history may live in other tables (``prior``): ids found there count as logged too.
Rerunning a job after a stop, or replaying a streaming batch, adds nothing twice.
"""

from __future__ import annotations

import os
import time
import urllib.parse
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("pickuphour", T.IntegerType()),
        T.StructField("predicted_duration", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
    ]
)


# Seconds to wait for a claimed commit to be filled before the log is taken to be damaged.
COMMIT_WAIT = 60.0


def commits(spark: SparkSession, log_path: str) -> dict[str, str]:
    """The name and folder of each append that counts, in order."""
    try:
        lines = spark.read.text(f"{log_path}/_commits").filter("value != ''").orderBy("value").collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    return {name: f"{log_path}/append={folder}" for _, name, folder in (line["value"].split("\t") for line in lines)}


def _claim(spark: SparkSession, path: str, line: str) -> bool:
    """Create the file ``path`` with ``line``; False if it exists."""
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if system.getUri().getScheme() == "file":
        # Spark's local file system looks first and creates later; the operating system does both at once.
        local = urllib.parse.unquote(urllib.parse.urlparse(path).path) if path.startswith("file:") else path
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            with open(local, "x") as file:
                file.write(line)
            return True
        except FileExistsError:
            return False
    try:
        file = system.create(target, False)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    file.write(bytearray(line.encode()))
    file.close()
    return True


def _remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run wrote and that lost its claim."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def log_rows(scored: DataFrame, model_version: str) -> DataFrame:
    """Prediction-log rows of valid scored requests: the 7 log columns, unrounded prediction."""
    return scored.filter(F.size("errors") == 0).select(
        F.col("request_id").cast("bigint").alias("id"),
        F.current_timestamp().alias("timestamp"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("pickuphour").cast("int").alias("pickuphour"),
        F.col("prediction").cast("double").alias("predicted_duration"),
        F.lit(model_version).alias("model_version"),
    )


def append_new(
    spark: SparkSession,
    rows: DataFrame,
    log_path: str,
    staging_root: str,
    prior: tuple[str, ...] = (),
    name: str | None = None,
    remembered: str | None = None,
) -> DataFrame:
    """Append rows whose ``id`` is not yet logged; return exactly the appended rows.

    ``rows`` must hold at most one row per id (one per request).  The join shuffles the new
    rows and the log's id column only.  An append with the ``name`` of an earlier one is that
    one and adds nothing.  A caller that remembers the ids of all appends whose names start
    with ``remembered``, and leaves them out of ``rows`` itself, spares their reading here.
    """
    name = name or uuid.uuid4().hex
    staged = f"{staging_root.rstrip('/')}/append-{uuid.uuid4().hex[:12]}"
    checked: set[str] = set()
    waited = 0.0
    fresh = lost = None
    while True:
        done = commits(spark, log_path)
        if name in done:
            if lost is not None:
                _remove(spark, lost)
            return spark.read.schema(LOG_SCHEMA).parquet(done[name])
        if fresh is None:
            # Written first, so that the logging time is the same in every later step.
            rows.write.parquet(staged)
            fresh = spark.read.schema(LOG_SCHEMA).parquet(staged)
            for table in prior:
                fresh = _without(fresh, spark.read.parquet(table).select("id"))
        unseen = [other for other in done if other not in checked]
        checked.update(unseen)
        others = [done[other] for other in unseen if remembered is None or not other.startswith(remembered)]
        if others:
            fresh = _without(fresh, spark.read.parquet(*others).select("id"))
        folder = f"{len(done) + 1:012d}-{uuid.uuid4().hex[:12]}"
        written = f"{log_path}/append={folder}"
        fresh.write.parquet(written)
        fresh = spark.read.schema(LOG_SCHEMA).parquet(written)
        if lost is not None:
            _remove(spark, lost)
        number = f"{len(done) + 1:012d}"
        if _claim(spark, f"{log_path}/_commits/{number}", f"{number}\t{name}\t{folder}"):
            return fresh
        lost = written
        while len(commits(spark, log_path)) == len(done):
            if waited > COMMIT_WAIT:
                raise RuntimeError(f"{log_path}/_commits/{number} was claimed but never filled; remove it if no run is writing it")
            time.sleep(0.2)
            waited += 0.2


def _without(rows: DataFrame, logged: DataFrame) -> DataFrame:
    """``rows`` whose id is not in ``logged``, of which only the ids of ``rows`` are kept for the join."""
    already = logged.join(rows.select("id"), "id", "left_semi")
    return rows.join(already, "id", "left_anti")


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The log's rows; an empty table when nothing was ever logged at ``log_path``."""
    done = commits(spark, log_path)
    if not done:
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(*done.values())
