"""The numbers behind the exploration plots, computed on Spark over whole tables.

Histograms, the 2-D grid and the density first take single-row aggregates (count,
extremes, spread); those rows are the only things collected to the driver.  The
histogram and the density read the rows once, into value counts, and bin those; the
grid bins the rows in a second pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline import schema as S
from meterline.functions import missing
from meterline.operators import order_stats, reshape

# Pickup hours 0-23: the most groups a per-hour table can have.
HOURS = 24

# A Gaussian term exp(-z^2 / 2) is exactly 0.0 in double precision once |z| > 38.6,
# so a value only touches grid points within this many bandwidths of it.
KERNEL_REACH = 40.0


def _bin(value: Column, lo: float, width: float, bins: int) -> Column:
    """1-based equal-width bin, the maximum folded into the last bin; constant -> 1."""
    if width == 0:
        return F.lit(1)
    raw = F.floor((value - F.lit(lo)) / F.lit(width)) + F.lit(1)
    return F.least(raw, F.lit(bins)).cast("int")


def _value_counts_of(df: DataFrame, column: str) -> DataFrame:
    """``(v, cnt)`` of the column's present values; one scan, pre-aggregated before the shuffle.

    Kept in memory (spilling to disk) because the statistics and the bins both read it;
    it has one row per distinct value, not per trip.
    """
    values = df.select(missing.present_double(column).alias("v")).filter(F.col("v").isNotNull())
    return values.groupBy("v").agg(F.count(F.lit(1)).alias("cnt")).persist()


def histogram(df: DataFrame, column: str = S.DURATION, bins: int = 50) -> DataFrame:
    """``(bin, lo, hi, trips)`` over ``bins`` equal widths from minimum to maximum.

    Empty bins are included; a constant column gives one bin; no values, no rows.
    NULL and NaN values are skipped.  The rows are read once, into value counts.
    """
    vc = _value_counts_of(df, column)
    stats = vc.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("cnt").alias("n")).first()
    spark = df.sparkSession
    schema = "bin int, lo double, hi double, trips bigint"
    if not stats["n"]:
        return spark.createDataFrame([], schema)
    lo0, hi0 = stats["lo"], stats["hi"]
    if lo0 == hi0:
        return spark.createDataFrame([(1, lo0, hi0, int(stats["n"]))], schema)
    width = (hi0 - lo0) / bins
    counts = vc.groupBy(_bin(F.col("v"), lo0, width, bins).alias("bin")).agg(
        F.sum("cnt").cast("bigint").alias("trips")
    )
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo0) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        (F.lit(lo0) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
    )


def density(df: DataFrame, column: str = S.DURATION, points: int = 200) -> DataFrame:
    """``(point, x, density)``: Gaussian kernel density on an evenly spaced grid.

    Bandwidth h = s n^(-1/5) (s the sample standard deviation); the grid runs from
    min - 3h to max + 3h.  Each distinct value adds ``cnt`` kernel terms only to the
    grid points within ``KERNEL_REACH`` bandwidths, beyond which a term is exactly
    zero, so the work is a bounded fan-out per value rather than values x points.
    The rows are read once, into value counts; the spread is the two-pass sum of
    squared deviations over them.  No rows when n < 2 or s = 0.
    """
    vc = _value_counts_of(df, column)
    first = vc.agg(
        F.sum("cnt").alias("n"), (F.sum(F.col("v") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
        F.min("v").alias("lo"), F.max("v").alias("hi"),
    ).first()
    spark = df.sparkSession
    empty = spark.createDataFrame([], "point int, x double, density double")
    n = first["n"] or 0
    if n < 2 or points < 2 or first["lo"] == first["hi"]:
        return empty
    squares = vc.agg(F.sum(F.col("cnt") * (F.col("v") - F.lit(first["mean"])) ** 2)).first()[0]
    s = math.sqrt(squares / (n - 1))
    if s == 0:
        return empty
    h = s * n ** (-0.2)
    lo = first["lo"] - 3 * h
    hi = first["hi"] + 3 * h
    step = (hi - lo) / (points - 1)
    norm = n * h * math.sqrt(2 * math.pi)

    first_point = F.greatest(F.lit(1), (F.ceil((F.col("v") - F.lit(KERNEL_REACH * h) - F.lit(lo)) / F.lit(step)) + 1).cast("int"))
    last_point = F.least(F.lit(points), (F.floor((F.col("v") + F.lit(KERNEL_REACH * h) - F.lit(lo)) / F.lit(step)) + 1).cast("int"))
    near = vc.filter(first_point <= last_point).select(
        "v", "cnt", F.explode(F.sequence(first_point, last_point)).alias("point")
    )
    x = F.lit(lo) + (F.col("point") - 1) * F.lit(step)
    z = (x - F.col("v")) / F.lit(h)
    sums = near.groupBy("point").agg(F.sum(F.col("cnt") * F.exp(F.lit(-0.5) * z * z)).alias("mass"))
    grid = spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"))
    return grid.join(sums, "point", "left").select(
        "point",
        (F.lit(lo) + (F.col("point") - 1) * F.lit(step)).alias("x"),
        (F.coalesce("mass", F.lit(0.0)) / F.lit(norm)).alias("density"),
    )


def scatter_grid(df: DataFrame, x: str = S.DISTANCE, y: str = S.DURATION, bins: int = 50) -> DataFrame:
    """``(x_bin, y_bin, trips)`` for non-empty cells of a bins x bins equal-width grid.

    Rows whose ``x`` is NULL or NaN are left out; each axis spans its own extremes.
    """
    rows = df.select(missing.present_double(x).alias("x"), F.col(y).cast("double").alias("y")).filter(
        F.col("x").isNotNull()
    )
    stats = rows.agg(
        F.min("x").alias("x_lo"), F.max("x").alias("x_hi"), F.min("y").alias("y_lo"), F.max("y").alias("y_hi"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if stats["n"] == 0:
        return df.sparkSession.createDataFrame([], "x_bin int, y_bin int, trips bigint")
    x_w = (stats["x_hi"] - stats["x_lo"]) / bins
    y_w = (stats["y_hi"] - stats["y_lo"]) / bins
    return rows.groupBy(
        _bin(F.col("x"), stats["x_lo"], x_w, bins).alias("x_bin"),
        _bin(F.col("y"), stats["y_lo"], y_w, bins).alias("y_bin"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("trips"))


def correlation_matrix(df: DataFrame, columns=S.CORRELATION_COLUMNS) -> DataFrame:
    """``(col_a, col_b, r)`` for every ordered pair: Pearson r over rows where both are present.

    Rows are grouped by which of their columns are present, so that one pass gathers the
    covariance of every pair in place, with one partial result per task and pattern.  A pair's
    r then pools the patterns that hold both columns.  r is NULL with fewer than two complete
    rows or a constant column, clamped to [-1, 1] against rounding; the diagonal is 1 where defined.
    """
    cols = list(columns)
    at = range(len(cols))
    values = df.select(*[missing.present_double(c).alias(f"v{i}") for i, c in enumerate(cols)])
    patterns = values.groupBy(*[F.col(f"v{i}").isNotNull().alias(f"has{i}") for i in at]).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f"v{i}").alias(f"m{i}") for i in at],
        *[F.covar_pop(f"v{i}", f"v{j}").alias(f"c{i}_{j}") for i in at for j in at if i <= j],
    )
    pairs = []
    for i in at:
        for j in at:
            both = F.col(f"has{i}") & F.col(f"has{j}")
            facts = ("n", f"m{i}", f"m{j}", f"c{min(i, j)}_{max(i, j)}", f"c{i}_{i}", f"c{j}_{j}")
            pairs.append([F.lit(cols[i]), F.lit(cols[j]), *[F.when(both, F.col(f)) for f in facts]])
    parts = reshape.rows_from_columns(patterns, pairs, ["col_a", "col_b", "n", "mx", "my", "xy", "xx", "yy"])
    pair = Window.partitionBy("col_a", "col_b")
    n = F.col("n")
    # How far each pattern's means lie from those of all the pair's rows.
    parts = parts.withColumns(
        {f"d{c}": F.col(f"m{c}") - F.sum(n * F.col(f"m{c}")).over(pair) / F.sum(n).over(pair) for c in ("x", "y")}
    )
    sums = parts.groupBy("col_a", "col_b").agg(
        *[F.sum(n * (F.col(a + b) + F.col(f"d{a}") * F.col(f"d{b}"))).alias(a + b) for a, b in ("xy", "xx", "yy")]
    )
    spread = F.sqrt("xx") * F.sqrt("yy")
    r = F.when(F.col("col_a") == F.col("col_b"), F.when(F.col("xx") > 0, F.lit(1.0))).otherwise(
        F.when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("xy") / spread)))
    )
    return sums.select("col_a", "col_b", r.alias("r"))


SUMMARY_PROBS = (0.25, 0.5, 0.75)
SUMMARY_NAMES = ("q25", "q50", "q75")


def _moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column, in order: count, mean, stddev, min, max of present values.

    Grouped by column over the long layout, so the aggregate stays in generated code
    however many columns are summarised.
    """
    long = reshape.long_values(df, columns)
    stats = long.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "_order int, column_name string")
    return names.join(stats, "column_name", "left").select(
        "_order", "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "stddev", "min", "max",
    )


def _summary_output(moments: DataFrame, quantiles: DataFrame) -> DataFrame:
    joined = moments.join(quantiles, "column_name", "left")
    return joined.orderBy("_order").select(
        "column_name", "count", "mean", "stddev", "min", *SUMMARY_NAMES, "max"
    )


def summary_stats(df: DataFrame, columns=S.SUMMARY_COLUMNS) -> DataFrame:
    """Typed summary per column with exact lower quartiles (1, 2, 3, 4 give 1, 2, 3).

    One scan: the long layout is reduced to value counts (pre-aggregated before the
    shuffle), and one aggregate over the ranked counts gives every statistic.
    """
    cols = list(columns)
    vc = order_stats.value_counts(reshape.long_values(df, cols), F.col("value"), ["column_name"])
    stats = order_stats.lower_quantiles(
        vc, ["column_name"], SUMMARY_PROBS, SUMMARY_NAMES, len(cols), with_moments=True
    )
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "_order int, column_name string")
    return names.join(stats, "column_name", "left").orderBy("_order").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "stddev", "min", *SUMMARY_NAMES, "max",
    )


def summary_stats_approx(df: DataFrame, columns=S.SUMMARY_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """As ``summary_stats`` but quartiles from mergeable sketches (rank error about n / accuracy).

    Everything is one aggregate pass; sketches merge map-side, so no column's values
    are ever sorted together.
    """
    cols = list(columns)
    aggs = [
        F.percentile_approx(missing.present_double(c), list(SUMMARY_PROBS), accuracy).alias(f"q{i}")
        for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    rows = [[F.lit(c)] + [F.col(f"q{i}")[k] for k in range(3)] for i, c in enumerate(cols)]
    quantiles = reshape.rows_from_columns(wide, rows, ["column_name", *SUMMARY_NAMES])
    return _summary_output(_moments(df, cols), quantiles)


def box_stats_by(
    df: DataFrame, column: str = S.DURATION, by: str = S.HOUR, groups_at_most: int | None = HOURS
) -> DataFrame:
    """Box-plot numbers of ``column`` per ``by`` value, exact interpolated quartiles.

    ``groups_at_most`` bounds the number of ``by`` values (24 for pickup hours); pass
    None for a grouping column without a known bound.
    """
    vc = order_stats.value_counts(df, F.col(column), [by])
    quartiles = order_stats.interpolated_quantiles(vc, [by], groups_at_most=groups_at_most)
    return order_stats.box_stats(vc, quartiles, [by], groups_at_most)


def box_stats_by_approx(
    df: DataFrame, column: str = S.DURATION, by: str = S.HOUR, accuracy: int = 10000, groups_at_most: int | None = HOURS
) -> DataFrame:
    """As ``box_stats_by`` with sketch quartiles for very large groups; whiskers stay exact.

    Two passes over the rows, each with partial aggregates; distinct values are never shuffled.
    """
    v = missing.present_double(column)
    sketch = df.groupBy(by).agg(
        F.count(v).cast("bigint").alias("n"),
        F.percentile_approx(v, list(order_stats.BOX_PROBS), accuracy).alias("_q"),
    ).filter(F.col("n") > 0)
    quartiles = sketch.select(
        by, "n", *[F.col("_q")[k].alias(name) for k, name in enumerate(order_stats.BOX_NAMES)]
    )
    rows = df.select(by, v.alias("value"), F.lit(1).alias("cnt")).filter(F.col("value").isNotNull())
    return order_stats.box_stats(rows, quartiles, [by], groups_at_most)


def box_stats_columns(df: DataFrame, columns=(S.DURATION, S.DISTANCE)) -> DataFrame:
    """Box-plot numbers of each column over all rows, one row per column, always present."""
    cols = list(columns)
    vc = order_stats.value_counts(reshape.long_values(df, cols), F.col("value"), ["column_name"])
    quartiles = order_stats.interpolated_quantiles(vc, ["column_name"], groups_at_most=len(cols))
    stats = order_stats.box_stats(vc, quartiles, ["column_name"], len(cols))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "_order int, column_name string")
    return names.join(stats, "column_name", "left").orderBy("_order").select(
        "column_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "q1", "median", "q3", "whisker_low", "whisker_high",
        F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"),
    )


def iqr_outliers_by(
    df: DataFrame, column: str = S.DURATION, by: str = S.HOUR, groups_at_most: int | None = HOURS
) -> DataFrame:
    """``(by, column, side)`` for each row outside its group's box-plot fences."""
    vc = order_stats.value_counts(df, F.col(column), [by])
    group_fences = order_stats.fences(order_stats.interpolated_quantiles(vc, [by], groups_at_most=groups_at_most))
    out = order_stats.outside_fences(vc, group_fences, [by], groups_at_most)
    return out.select(F.col(by), F.col("value").cast(df.schema[column].dataType).alias(column), "side")


def iqr_outliers_columns(df: DataFrame, columns=(S.DURATION, S.DISTANCE)) -> DataFrame:
    """``(column_name, value, side)`` for each row and column outside that column's fences."""
    cols = list(columns)
    vc = order_stats.value_counts(reshape.long_values(df, cols), F.col("value"), ["column_name"])
    column_fences = order_stats.fences(order_stats.interpolated_quantiles(vc, ["column_name"], groups_at_most=len(cols)))
    return order_stats.outside_fences(vc, column_fences, ["column_name"], len(cols))
