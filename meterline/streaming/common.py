"""Stream sources and helpers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterline.sources import versions


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream, with the schema stored in the files.

    A table is normally a folder that receives new files.  A table kept as one local
    file is streamed from its folder, filtered to that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(os.path.abspath(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def with_trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def version_each_batch(root: str):
    """``foreachBatch`` writer that commits each batch's full result as a new version.

    For aggregates in complete mode, where each batch carries the whole current
    result.  Versions are named by batch number, so readers see the latest batch's
    result; a batch replayed after a restart commits an equal copy.  Nothing is
    rewritten or deleted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        versions.write_version(batch, root, prefix=f"batch{batch_id:012d}")

    return write
