"""Silver kept up to date delivery by delivery equals silver cleaned at once."""

import pytest
from pyspark.sql import functions as F

from meterline.plans import deliveries, silver


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def folders(spark, root):
    return {r["delivery"]: r["folder"] for r in deliveries.read_manifest(spark, root).collect()}


@pytest.fixture(scope="module")
def trips(spark, small_dir):
    day = F.to_date("tpep_pickup_datetime")
    return silver.read_trips(spark, small_dir).withColumn("day", F.least(F.greatest(F.dayofmonth(day), F.lit(8)), F.lit(14)))


def test_only_new_and_changed_deliveries_are_cleaned(spark, trips, scratch):
    update = lambda rows: {r["delivery"]: tuple(r)[1:] for r in deliveries.update_silver(spark, rows, F.col("day"), scratch).collect()}
    early = trips.filter("day < 12")
    assert {change for change, *_ in update(early).values()} == {"new"}
    assert same_rows(deliveries.read_silver(spark, scratch), silver.standard_silver(early))
    before = folders(spark, scratch)

    # One row of day 9 comes twice now, day 10 loses its fares, and days 12 to 14 are new; day 8 is not delivered again.
    extra = trips.filter("day = 9").limit(1)
    no_fares = trips.filter("day = 10").withColumn("fare_amount", F.lit(None).cast("double"))
    second = trips.filter("day NOT IN (8, 10)").unionByName(extra).unionByName(no_fares).repartition(3)
    changes = update(second)
    assert {d: c[0] for d, c in changes.items()} == {"8": "unchanged", "9": "changed", "10": "changed", "11": "unchanged"} | dict.fromkeys(("12", "13", "14"), "new")
    assert changes["10"][1] == no_fares.count() and changes["10"][2] == 0
    current = second.unionByName(trips.filter("day = 8"))
    assert same_rows(deliveries.read_silver(spark, scratch), silver.standard_silver(current))
    after = folders(spark, scratch)
    assert {d for d in before if before[d] != after[d]} == {"9", "10"}

    assert {c[0] for c in update(second).values()} == {"unchanged"}
    assert folders(spark, scratch) == after


def test_nulls_that_change_places_are_a_change(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, "x", None)], "delivery int, a string, b string")
    sums = rows.groupBy("delivery").agg(*deliveries._contents(["a", "b"])).select("sum0", "sum1", "sum2", "sum3")
    assert sums.distinct().count() == 2


def test_nothing_stored_yet(spark, scratch):
    with pytest.raises(FileNotFoundError):
        deliveries.read_silver(spark, scratch)
