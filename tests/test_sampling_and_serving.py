"""Samples, splits, previews and the capped serving table."""

import math

from pyspark.sql import functions as F

from meterline.operators import sampling
from meterline.sources import serving

NAN = float("nan")


def rows_frame(spark, n, parts=8):
    return spark.range(n, numPartitions=parts).select(
        F.col("id"), (F.col("id") % 24).cast("int").alias("pickuphour"), F.lit(1.0).alias("v")
    )


def test_sample_half_within_bounds(spark):
    n = 20000
    df = rows_frame(spark, n)
    kept = sampling.sample_rows(df, 0.5, 42)
    k = kept.count()
    assert abs(k - n / 2) <= 2 * math.sqrt(n) + 1
    assert kept.select("id").distinct().count() == k
    shares = kept.groupBy("pickuphour").count().collect()
    assert all(abs(r["count"] / (n / 24) - 0.5) <= 0.1 for r in shares)


def test_split_is_complete_disjoint_and_near_80_20(spark):
    n = 20000
    labelled = sampling.with_split(rows_frame(spark, n), 0.2, 42)
    counts = {r["split"]: r["count"] for r in labelled.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == n
    assert abs(counts["test"] - 0.2 * n) <= 2 * math.sqrt(n) + 1
    assert labelled.select("id").distinct().count() == n


def test_split_draws_repeated_rows_independently(spark):
    df = spark.range(4000).select(F.lit(1).alias("same"))
    counts = {r["split"]: r["count"] for r in sampling.with_split(df, 0.2, 42).groupBy("split").count().collect()}
    assert set(counts) == {"train", "test"}


def test_preview_orders_nulls_first_nan_last(spark):
    df = spark.createDataFrame(
        [(2, 1.0), (1, NAN), (1, None), (1, 5.0), (0, 9.0), (3, 0.0)], "tpep_pickup_datetime int, x double"
    )
    got = [(r[0], r[1]) for r in sampling.preview_rows(df, 5).collect()]
    assert got[:4] == [(0, 9.0), (1, None), (1, 5.0), (1, got[3][1])] and math.isnan(got[3][1])
    assert got[4] == (2, 1.0)


def test_first_rows_reads_only_the_leading_files(spark, scratch):
    rows_frame(spark, 1000, parts=7).write.parquet(f"{scratch}/t")
    df = spark.read.parquet(f"{scratch}/t").filter("id % 2 = 0").withColumn("twice", F.col("id") * 2)
    capped = serving.first_rows(df, 150)
    rows = capped.select("id", "twice").collect()
    assert len(rows) == 150 and len({r["id"] for r in rows}) == 150
    assert all(r["id"] % 2 == 0 and r["twice"] == 2 * r["id"] for r in rows)
    assert capped.select(F.input_file_name()).distinct().count() <= 3  # about 71 kept rows a file
    assert capped.columns == df.columns
    assert serving.first_rows(df, 5000).count() == 500
    assert serving.first_rows(df, 0).count() == 0


def test_publish_replaces_and_turns_nan_to_null(spark, scratch):
    target = serving.ServingTarget.parquet(f"{scratch}/serving")
    spark.createDataFrame([(1, NAN), (2, 3.0), (3, None)], "id long, v double").write.parquet(f"{scratch}/t")
    df = spark.read.parquet(f"{scratch}/t")
    serving.publish_table(df, target, 2)
    first = serving.scan_table(spark, target).collect()
    assert len(first) == 2
    serving.publish_table(df, target, 2)
    again = serving.scan_table(spark, target).collect()
    assert len(again) == 2
    serving.publish_table(df, target, None)
    full = {r["id"]: r["v"] for r in serving.scan_table(spark, target).collect()}
    assert full == {1: None, 2: 3.0, 3: None}


def test_versions_replace_without_removing(spark, scratch):
    from meterline.sources import versions

    root = f"{scratch}/table"
    assert versions.latest(spark, root) is None
    first = versions.write_version(spark.range(3), root)
    second = versions.write_version(spark.range(5), root)
    assert versions.read_latest(spark, root).count() == 5
    assert spark.read.parquet(first).count() == 3 and second != first
    name, orphan = versions.new_version(root)
    spark.range(9).write.parquet(orphan)  # written but never committed
    assert versions.latest(spark, root) == second


def test_keyed_sample_and_split_ignore_partitioning(spark):
    a = rows_frame(spark, 20000, parts=3)
    b = rows_frame(spark, 20000, parts=11)
    ka = {r["id"] for r in sampling.sample_rows(a, 0.5, 42, key="id").collect()}
    kb = {r["id"] for r in sampling.sample_rows(b, 0.5, 42, key="id").collect()}
    assert ka == kb and abs(len(ka) - 10000) <= 2 * math.sqrt(20000) + 1
    sa = {r["id"]: r["split"] for r in sampling.with_split(a, 0.2, 42, key="id").collect()}
    sb = {r["id"]: r["split"] for r in sampling.with_split(b, 0.2, 42, key="id").collect()}
    assert sa == sb
    test_ids = {i for i, s in sa.items() if s == "test"}
    assert abs(len(test_ids) - 4000) <= 2 * math.sqrt(20000) + 1
    overlap = len(test_ids & ka) / len(test_ids)
    assert 0.4 < overlap < 0.6  # different salts: the sample is not aligned with the split


def test_first_rows_is_the_same_on_every_evaluation(spark, scratch):
    # A written table, as the serving copy is taken from: re-reading it gives the same partitions,
    # so a retried task after a lost executor picks the same rows.
    rows_frame(spark, 3000, parts=5).write.parquet(f"{scratch}/t")
    table = spark.read.parquet(f"{scratch}/t")
    first = sorted(r["id"] for r in serving.first_rows(table, 1234).collect())
    again = sorted(r["id"] for r in serving.first_rows(spark.read.parquet(f"{scratch}/t"), 1234).collect())
    assert first == again and len(first) == 1234
