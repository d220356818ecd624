"""Streaming jobs equal their batch versions and survive a stop and restart."""

from pyspark.sql import functions as F

from meterline.operators import reports
from meterline.plans import profiles, scoring, training
from meterline.plans.silver import standard_silver
from meterline.sources import prediction_log, tables
from meterline.streaming import common
from meterline.streaming import requests as request_streams
from meterline.streaming import trips as trip_streams


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet writes, returning their folders."""
    labelled = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    out = []
    for p in range(parts):
        path = f"{folder}/part{p}"
        labelled.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _feed(spark, parts, source, upto):
    """Copy the first ``upto`` part files into the streamed folder."""
    for p in parts[:upto]:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(source)


def test_silver_ingest_restart_keeps_every_row_once(spark, small_dir, scratch):
    bronze = tables.read_table(spark, small_dir, tables.TRIPS)
    parts = _split_into_files(bronze, f"{scratch}/parts", 4)
    source, out, ckpt = f"{scratch}/source", f"{scratch}/silver", f"{scratch}/ckpt"
    _feed(spark, parts, source, 2)
    common.run_to_end(trip_streams.start_silver_ingest(spark, source, out, ckpt, max_files_per_trigger=1))
    common.run_to_end(trip_streams.start_silver_ingest(spark, source, out, ckpt))  # restart, nothing new
    for p in parts[2:]:
        spark.read.parquet(p).write.mode("append").parquet(source)
    common.run_to_end(trip_streams.start_silver_ingest(spark, source, out, ckpt, max_files_per_trigger=1))
    got = spark.read.parquet(out)
    expect = standard_silver(bronze)
    assert got.count() == expect.count()
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_hourly_and_audit_streams_restart(spark, small_dir, scratch):
    bronze = tables.read_table(spark, small_dir, tables.TRIPS)
    parts = _split_into_files(bronze, f"{scratch}/parts", 3)
    source = f"{scratch}/source"
    _feed(spark, parts, source, 1)
    common.run_to_end(trip_streams.start_hourly_report(spark, source, f"{scratch}/hourly", f"{scratch}/c1"))
    common.run_to_end(trip_streams.start_anomaly_audit(spark, source, f"{scratch}/audit", f"{scratch}/c2"))
    for p in parts[1:]:
        spark.read.parquet(p).write.mode("append").parquet(source)
    common.run_to_end(trip_streams.start_hourly_report(spark, source, f"{scratch}/hourly", f"{scratch}/c1", max_files_per_trigger=1))
    common.run_to_end(trip_streams.start_anomaly_audit(spark, source, f"{scratch}/audit", f"{scratch}/c2"))
    hourly = trip_streams.read_hourly_report(spark, f"{scratch}/hourly").collect()
    assert hourly == reports.avg_duration_by_hour(standard_silver(bronze)).collect()
    audit = trip_streams.read_anomaly_audit(spark, f"{scratch}/audit").first()
    assert audit == profiles.profiling.anomaly_audit(profiles.features.derive_trip_features(bronze)).first()


def test_request_streams_score_every_row_and_log_each_id_once(spark, small_dir, scratch):
    model_path = f"{scratch}/quick"
    training.run_train_quick(standard_silver(tables.read_table(spark, small_dir, tables.TRIPS)), model_path)
    requests = tables.read_table(spark, small_dir, tables.REQUESTS)
    # Resend every request once more in the second round, as retries hours later would be.
    retries = requests.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 6 HOURS"))
    first_parts = _split_into_files(requests, f"{scratch}/parts1", 2)
    source = f"{scratch}/source"
    _feed(spark, first_parts, source, 2)
    prior = (tables.table_path(small_dir, tables.PREDICTION_LOG),)
    log = f"{scratch}/log"

    def run_both():
        for query in request_streams.start_scoring(spark, source, model_path, f"{scratch}/scored", f"{scratch}/c1"):
            common.run_to_end(query)
        common.run_to_end(request_streams.start_logging(spark, source, model_path, log, f"{scratch}/stage", f"{scratch}/c2", prior))

    run_both()
    retries.coalesce(1).write.mode("append").parquet(source)
    run_both()
    scored = request_streams.read_scoring_results(spark, f"{scratch}/scored")
    assert scored.count() == 2 * requests.count()
    quarantined = spark.read.parquet(f"{scratch}/scored/quarantine")
    assert quarantined.count() == scored.filter(F.size("errors") > 0).count()
    logged = prediction_log.read_log(spark, log)
    assert logged.count() == logged.select("id").distinct().count()
    batch_rows = scoring.run_append_prediction_log(
        spark, requests, model_path, f"{scratch}/batch_log", f"{scratch}/batch_stage", prior
    )
    assert sorted(r["id"] for r in logged.collect()) == sorted(r["id"] for r in batch_rows.collect())
    estimates = scored.filter(F.size("errors") == 0).groupBy("request_id").agg(F.countDistinct("estimated_duration").alias("k"))
    assert estimates.filter(F.col("k") > 1).count() == 0


def test_a_corrected_retry_in_a_later_batch_is_not_logged(spark, small_dir, scratch):
    model_path, source = f"{scratch}/quick", f"{scratch}/source"
    training.run_train_quick(standard_silver(tables.read_table(spark, small_dir, tables.TRIPS)), model_path)
    # Made-up requests: id 1 is invalid at first, 2 is resent, 3 is in the older log, 4 comes late.
    good = '{"trip_distance": 3.5, "passenger_count": 1, "pickuphour": 9, "dayof_week": 2, "month": 3}'
    batches = [[(1, 1, "{}"), (2, 1, good), (3, 1, good)], [(1, 2, good), (2, 2, good)], [(4, 3, good), (4, 2, "{}"), (5, 3, good)]]
    spark.createDataFrame([(3,)], "id bigint").write.parquet(f"{scratch}/older")
    prior = (f"{scratch}/older",)
    for batch in batches:
        rows = spark.createDataFrame(batch, "request_id bigint, hour int, body string")
        rows.select("request_id", F.timestamp_seconds(F.col("hour") * 3600).alias("received_at"), "body").coalesce(1).write.mode("append").parquet(source)
        common.run_to_end(request_streams.start_logging(spark, source, model_path, f"{scratch}/log", f"{scratch}/stage", f"{scratch}/ckpt", prior))
    logged = [r["id"] for r in prediction_log.read_log(spark, f"{scratch}/log").collect()]
    batch_rows = scoring.run_append_prediction_log(
        spark, spark.read.parquet(source), model_path, f"{scratch}/batch_log", f"{scratch}/batch_stage", prior
    )
    assert sorted(logged) == sorted(r["id"] for r in batch_rows.collect()) == [2, 5]


def test_named_stream_jobs_resume(spark, small_dir, scratch):
    bronze = tables.read_table(spark, small_dir, tables.TRIPS)
    source = tables.table_path(scratch, tables.TRIPS)
    parts = _split_into_files(bronze, f"{scratch}/parts", 2)
    for new_part in (parts[0], parts[1], None):  # the last run finds nothing new
        if new_part:
            spark.read.parquet(new_part).write.mode("append").parquet(source)
        arrived = standard_silver(spark.read.parquet(source))
        got = trip_streams.silver_stream_ingest(spark, scratch)
        assert got.count() == arrived.count() and got.exceptAll(arrived).count() == 0
        assert trip_streams.hourly_report_stream(spark, scratch).collect() == reports.avg_duration_by_hour(arrived).collect()
