"""Keeping silver current as trip files arrive, one delivery at a time.

A provider delivers trips in portions (a day, a file) and may deliver a portion again.  Each
run compares what it gets with what it remembers, cleans only new and changed deliveries, and
leaves the files of all others as they are.  A manifest names the current files of every
delivery; it is a small versioned table, so readers see a run's result at once or not at all,
and a rerun on the same deliveries stores no second copy of them.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.plans import silver
from meterline.sources import tables, versions

_SUMS = ("sum0", "sum1", "sum2", "sum3")
_MANIFEST = f"delivery string, raw_rows bigint, {', '.join(f'{s} bigint' for s in _SUMS)}, silver_rows bigint, folder string"


def _contents(columns: list[str]) -> list[Column]:
    """Aggregates that tell whether two deliveries hold the same rows equally often, in any order.

    Sums of row hashes, in halves of 32 bits so that they do not overflow.  A hash skips nulls,
    so which values are null is hashed along.
    """
    nulls = F.array(*(F.col(c).isNull() for c in columns))
    halves = []
    for seed in (1, 2):
        row = F.xxhash64(F.lit(seed), *columns, nulls)
        halves += [row.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(row, 32)]
    return [F.count(F.lit(1)).alias("raw_rows"), *(F.sum(half).alias(name) for half, name in zip(halves, _SUMS, strict=True))]


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row for each remembered delivery; none before the first run."""
    path = versions.latest(spark, f"{root}/manifest")
    return spark.createDataFrame([], _MANIFEST) if path is None else spark.read.schema(_MANIFEST).parquet(path)


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """The silver rows of all current deliveries."""
    folders = [row["folder"] for row in read_manifest(spark, root).filter("folder IS NOT NULL").select("folder").collect()]
    if not folders:
        raise FileNotFoundError(f"no silver rows under {root}")
    return spark.read.parquet(*folders)


def update_silver(spark: SparkSession, trips: DataFrame, delivery: Column, root: str) -> DataFrame:
    """Bring the silver table at ``root`` up to date with the raw ``trips``.

    ``delivery`` names the delivery of each row (none counts as an empty name); a delivery replaces
    the earlier one of its name, and those that ``trips`` does not hold stay.  Returns, for every
    delivery, its ``change`` (new, changed or unchanged), ``raw_rows`` and ``silver_rows``.  Without
    changes no silver rows are written; a delivery whose rows are all rejected has no files.
    """
    named = trips.withColumn("delivery", F.coalesce(delivery.cast("string"), F.lit("")))
    columns = [c for c in named.columns if c != "delivery"]
    run = f"{root}/runs/{uuid.uuid4().hex[:12]}"
    found = tables.write_and_reread(spark, named.groupBy("delivery").agg(*_contents(columns)), f"{run}/found")
    known = read_manifest(spark, root)
    same = reduce(and_, (F.col(f"found.{name}") == F.col(f"known.{name}") for name in ("raw_rows", *_SUMS)))
    change = F.when(F.col("known.raw_rows").isNull(), "new").when(F.col("found.raw_rows").isNull() | same, "unchanged").otherwise("changed")
    compared = found.alias("found").join(known.alias("known"), "delivery", "full").select("delivery", change.alias("change"))
    compared = tables.write_and_reread(spark, compared, f"{run}/changes")

    stale = compared.filter("change != 'unchanged'").select("delivery")
    if not stale.isEmpty():
        # A delivery's rows are brought together, so that it gets few files; a large one is split over tasks.
        cleaned = silver.standard_silver(named.join(stale, "delivery", "left_semi"))
        cleaned = cleaned.withColumn("part", F.substring(F.sha2("delivery", 256), 1, 16)).drop("delivery")
        cleaned.hint("rebalance", "part").write.partitionBy("part").parquet(f"{run}/silver")
        kept = spark.read.schema(cleaned.schema).parquet(f"{run}/silver").groupBy("part").agg(F.count(F.lit(1)).alias("silver_rows"))
        fresh = found.join(stale, "delivery").withColumn("part", F.substring(F.sha2("delivery", 256), 1, 16)).join(kept, "part", "left")
        folder = F.when(F.col("silver_rows") > 0, F.concat(F.lit(f"{run}/silver/part="), "part"))
        fresh = fresh.withColumn("folder", folder).fillna(0, ["silver_rows"]).drop("part")
        versions.write_version(known.join(stale, "delivery", "left_anti").unionByName(fresh), f"{root}/manifest")
    return compared.join(read_manifest(spark, root), "delivery").select("delivery", "change", "raw_rows", "silver_rows")
