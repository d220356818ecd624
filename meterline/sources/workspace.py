"""The shared folder where jobs write their tables, models and checkpoints.

On a cluster every executor must see what a job writes, so outputs go below the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local-mode session
without that setting gets a fresh folder of its own (as in tests).
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, configured for ``DataFrame.checkpoint``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="meterline-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def workspace_for(spark: SparkSession, tables_dir: str) -> str:
    """Output folder of the jobs that read ``tables_dir``: silver, serving table, models.

    A URI names the same tables from anywhere, so only plain paths are made absolute.
    """
    place = tables_dir if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", tables_dir) else os.path.abspath(tables_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/meterline/{tag}"


def new_run_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A folder no earlier run used, for outputs that belong to one run only."""
    return f"{workspace_for(spark, tables_dir)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def stream_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """The lasting folder of a streaming job: its checkpoint and output, so the next run resumes."""
    return f"{workspace_for(spark, tables_dir)}/streams/{job}"
