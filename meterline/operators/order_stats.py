"""Exact quantiles, box-plot numbers and fences, computed on value-count tables.

A column is first reduced to ``(group, value, cnt)``: a hash aggregate with a map-side
partial step, so a hot group or a hot value is summed inside each task before the
shuffle, and the table that is sorted has one row per distinct value, not per trip.
Each group's values are cut into buckets.  Their totals tell which buckets hold the wanted
ranks, and only the values of those few buckets are sorted and counted to find them exactly:

- interpolated quantile at 0-based position (n - 1) p, between the neighbours
  (1, 2, 3, 4 give 1.75, 2.5, 3.25);
- lower quantile: the smallest value with at least p n values at or below it
  (1, 2, 3, 4 give 1, 2, 3).

Whiskers and outlier counts are again sums over the value counts.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators import joins

BOX_PROBS = (0.25, 0.5, 0.75)
BOX_NAMES = ("q1", "median", "q3")
WHISKER = 1.5


def value_counts(df: DataFrame, value: Column, group_cols: list[str]) -> DataFrame:
    """``(group..., value, cnt)`` over rows whose value is neither NULL nor NaN."""
    v = value.cast("double")
    keyed = df.select(*group_cols, v.alias("value")).filter(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    return keyed.groupBy(*group_cols, "value").agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))


# Buckets each group's values are cut into, so that no task ranks a whole group.
BUCKETS = 16


def _in_buckets(vc: DataFrame, group_cols: list[str], groups_at_most: int | None) -> DataFrame:
    """``vc`` plus ``_bucket``, which rises with the value and splits each group about evenly,
    and ``_middle``, a value about the middle of the group's distinct ones.

    The cut points are sketch quantiles of the group's distinct values.  They only steer the
    work: any cut points give the same ranks.
    """
    shares = [i / BUCKETS for i in range(1, BUCKETS)]
    # The sketch reads cnt too, so that Spark shuffles the value counts once for all their uses.
    distinct_value = F.when(F.col("cnt") > 0, F.col("value"))
    cuts = vc.groupBy(*group_cols).agg(F.percentile_approx(distinct_value, shares).alias("_cuts"))
    # Added comparisons stay in generated code, where a lambda over the array would not.
    below = reduce(add, [(F.col("_cuts")[i] < F.col("value")).cast("int") for i in range(BUCKETS - 1)])
    joined = joins.join_per_group(vc, cuts, group_cols, groups_at_most)
    middle = F.col("_cuts")[BUCKETS // 2 - 1]
    return joined.withColumns({"_bucket": below, "_middle": middle}).drop("_cuts")


def running_sums(
    vc: DataFrame, group_cols: list[str], columns: list[str], groups_at_most: int | None = None
) -> DataFrame:
    """``vc`` plus, for each column c, ``c_upto`` (its sum over values at or below) and ``c_total``.

    Bucket totals (at most ``BUCKETS`` rows a group) give each bucket its offset; a window
    inside the bucket adds the running sum.
    """
    bucketed = _in_buckets(vc, group_cols, groups_at_most)
    totals = bucketed.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(c) for c in columns])
    group = Window.partitionBy(*group_cols)
    before = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_before") for c in columns],
        *[F.sum(c).over(group).alias(f"{c}_total") for c in columns],
    )
    in_bucket = Window.partitionBy(*group_cols, "_bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    rows_at_most = None if groups_at_most is None else groups_at_most * BUCKETS
    joined = joins.join_per_group(bucketed, offsets, [*group_cols, "_bucket"], rows_at_most)
    summed = joined.withColumns({f"{c}_upto": F.col(f"_{c}_before") + F.sum(c).over(in_bucket) for c in columns})
    return summed.drop("_bucket", "_middle", *[f"_{c}_before" for c in columns])


def _near_ranks(
    vc: DataFrame, group_cols: list[str], ranks: list[Column], groups_at_most: int | None = None
) -> DataFrame:
    """The values around the wanted ranks, with what is known of their group.

    ``ranks`` are 0-based positions in the sorted values, in terms of the group size ``n``.
    Totals of each bucket (at most ``BUCKETS`` rows a group) tell which buckets hold them; only
    the values of those are ranked.  Adds ``cum_lo`` / ``cum_hi`` (values below / at or below)
    and the group's ``n``, ``mean``, ``squares`` (summed squared deviations), ``min`` and ``max``.
    """
    bucketed = _in_buckets(vc, group_cols, groups_at_most)
    # Deviations from a value amid the group, so that large values with a small spread keep their digits.
    off = F.col("value") - F.col("_middle")
    totals = bucketed.groupBy(*group_cols, "_bucket").agg(
        F.sum("cnt").alias("_held"),
        F.sum(F.col("cnt") * off).alias("_first"),
        F.sum(F.col("cnt") * off * off).alias("_second"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        F.first("_middle").alias("_middle"),
    )
    group = Window.partitionBy(*group_cols)
    upto = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    placed = totals.select(
        *group_cols,
        "_bucket",
        "_held",
        (F.sum("_held").over(upto) - F.col("_held")).alias("_before"),
        F.sum("_held").over(group).alias("n"),
        F.sum("_first").over(group).alias("_first"),
        F.sum("_second").over(group).alias("_second"),
        F.min("_min").over(group).alias("min"),
        F.max("_max").over(group).alias("max"),
        "_middle",
    )
    holds = [(F.col("_before") <= r) & (r < F.col("_before") + F.col("_held")) for r in ranks]
    wanted = placed.filter(reduce(or_, holds)).select(
        *group_cols,
        "_bucket",
        "_before",
        "n",
        (F.col("_middle") + F.col("_first") / F.col("n")).alias("mean"),
        F.greatest(F.col("_second") - F.col("_first") * F.col("_first") / F.col("n"), F.lit(0.0)).alias("squares"),
        "min",
        "max",
    )
    in_bucket = Window.partitionBy(*group_cols, "_bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    rows_at_most = None if groups_at_most is None else groups_at_most * BUCKETS
    near = joins.join_per_group(bucketed.drop("_middle"), wanted, [*group_cols, "_bucket"], rows_at_most)
    ranked = near.withColumn("cum_hi", F.col("_before") + F.sum("cnt").over(in_bucket))
    return ranked.withColumn("cum_lo", F.col("cum_hi") - F.col("cnt")).drop("_bucket", "_before")


def _value_at_rank(rank: Column) -> Column:
    """The value holding 0-based ``rank`` in this group's sorted values, else NULL."""
    return F.when((F.col("cum_lo") <= rank) & (rank < F.col("cum_hi")), F.col("value"))


def interpolated_quantiles(
    vc: DataFrame, group_cols: list[str], probs=BOX_PROBS, names=BOX_NAMES,
    groups_at_most: int | None = None,
) -> DataFrame:
    """``(group..., n, <name>...)``: linear interpolation at position (n - 1) p."""
    positions = [(F.col("n") - 1) * F.lit(p) for p in probs]
    ranks = [r for pos in positions for r in (F.floor(pos), F.ceil(pos))]
    ranked = _near_ranks(vc, group_cols, ranks, groups_at_most)
    aggs = [F.first("n").alias("n")]
    for pos, name in zip(positions, names):
        aggs.append(F.max(_value_at_rank(F.floor(pos))).alias(f"{name}__lo"))
        aggs.append(F.max(_value_at_rank(F.ceil(pos))).alias(f"{name}__hi"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"{name}__frac"))
    grouped = ranked.groupBy(*group_cols).agg(*aggs)
    return grouped.select(
        *group_cols,
        F.col("n").cast("bigint").alias("n"),
        *[
            (
                F.col(f"{name}__lo") + F.col(f"{name}__frac") * (F.col(f"{name}__hi") - F.col(f"{name}__lo"))
            ).alias(name)
            for name in names
        ],
    )


def lower_quantiles(
    vc: DataFrame, group_cols: list[str], probs, names, groups_at_most: int | None = None,
    with_moments: bool = False,
) -> DataFrame:
    """``(group..., <name>...)``: smallest value with at least p n values at or below it.

    With ``with_moments`` the same aggregate also gives ``count``, ``mean``, sample
    ``stddev``, ``min`` and ``max``.
    """
    # The smallest value with p n values at or below it holds 0-based rank ceil(p n) - 1.
    ranks = [F.greatest(F.ceil(F.col("n") * F.lit(p)) - 1, F.lit(0)) for p in probs]
    ranked = _near_ranks(vc, group_cols, ranks, groups_at_most)
    aggs = [F.max(_value_at_rank(rank)).alias(name) for rank, name in zip(ranks, names)]
    if with_moments:
        aggs += [
            F.first("n").cast("bigint").alias("count"),
            F.first("mean").alias("mean"),
            F.first(F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1)))).alias("stddev"),
            F.first("min").alias("min"),
            F.first("max").alias("max"),
        ]
    return ranked.groupBy(*group_cols).agg(*aggs)


def fences(quartiles: DataFrame, k: float = WHISKER) -> DataFrame:
    """Adds ``lower_fence`` and ``upper_fence``: q1 - k iqr and q3 + k iqr."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumn("lower_fence", F.col("q1") - F.lit(k) * iqr).withColumn(
        "upper_fence", F.col("q3") + F.lit(k) * iqr
    )


def box_stats(
    vc: DataFrame, quartiles: DataFrame, group_cols: list[str], groups_at_most: int | None = None
) -> DataFrame:
    """Quartiles plus whiskers (furthest values within the fences) and outlier counts.

    ``quartiles`` has one row per group (``n``, q1, median, q3); it is joined to the
    value counts, which is as small as the distinct values, never the raw rows.
    """
    joined = joins.join_per_group(vc, fences(quartiles), group_cols, groups_at_most)
    v = F.col("value")
    inside = (v >= F.col("lower_fence")) & (v <= F.col("upper_fence"))
    return joined.groupBy(*group_cols).agg(
        *[F.first(c).alias(c) for c in ("n", *BOX_NAMES)],
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("whisker_high"),
        F.sum(F.when(~inside, F.col("cnt")).otherwise(F.lit(0))).cast("bigint").alias("outliers"),
    )


# Copies of a value made at a time, so that a very common one never fills memory.
COPIES = 4096


def outside_fences(
    vc: DataFrame, group_fences: DataFrame, group_cols: list[str], groups_at_most: int | None = None
) -> DataFrame:
    """``(group..., value, side)`` for every row whose value lies below the lower or above the upper fence.

    Taken from the value counts, so the rows themselves are read only once.
    """
    sides = group_fences.select(*group_cols, "lower_fence", "upper_fence")
    joined = joins.join_per_group(vc, sides, group_cols, groups_at_most)
    side = F.when(F.col("value") < F.col("lower_fence"), F.lit("low")).when(
        F.col("value") > F.col("upper_fence"), F.lit("high")
    )
    outside = joined.withColumn("side", side).filter(F.col("side").isNotNull())
    last = F.floor((F.col("cnt") - 1) / COPIES)
    blocks = outside.select(*group_cols, "value", "side", "cnt", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("_block"))
    left = F.least(F.lit(COPIES), F.col("cnt") - F.col("_block") * COPIES).cast("int")
    return blocks.select(*group_cols, "value", "side", F.explode(F.array_repeat(F.lit(0), left))).drop("col")
