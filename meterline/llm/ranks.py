"""Places of rows within their groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.tables import settle


def ranked(rows: DataFrame, group: str, order: list[str], keep: list[str]) -> DataFrame:
    """``group`` and ``keep`` of ``rows``, with ``rank``, from 0 within ``group`` by ``order``, and ``count``, the group's rows.

    The rows are sorted over all tasks at once; a group that spans several of them goes on
    where its last task stopped.  ``group`` must not be null; nulls in ``order`` come first.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # The upper bits of the number are the task's, the lower ones the row's place in it.
    placed = settle(placed.select(group, *keep, F.monotonically_increasing_id().alias("_at"))).withColumn("_task", F.shiftright("_at", 33))
    runs = placed.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        group,
        "_task",
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("count"),
    )
    return placed.join(runs, [group, "_task"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")
