"""Order statistics, histograms, density and correlations on small columns."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.functions import rounding
from meterline.operators import distributions, order_stats, reports

NAN = float("nan")


def frame(spark, values, name="x", group=None):
    rows = [(v if v is None else float(v), group) for v in values]
    return spark.createDataFrame(rows, f"{name} double, g string")


def test_quartile_rules_on_one_to_four(spark):
    df = frame(spark, [1, 2, 3, 4])
    vc = order_stats.value_counts(df, F.col("x"), [])
    interp = order_stats.interpolated_quantiles(vc, []).first()
    assert (interp["q1"], interp["median"], interp["q3"]) == (1.75, 2.5, 3.25)
    lower = order_stats.lower_quantiles(vc, [], (0.25, 0.5, 0.75), ("a", "b", "c")).first()
    assert (lower["a"], lower["b"], lower["c"]) == (1.0, 2.0, 3.0)


def test_quartiles_match_numpy_with_repeats(spark):
    rng = np.random.default_rng(7)
    values = list(np.round(rng.exponential(10, 501), 1)) + [5.0] * 40
    df = frame(spark, values + [None, NAN])
    box = distributions.box_stats_columns(df, ("x",)).first()
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    assert box["n"] == len(values)
    assert math.isclose(box["q1"], q1) and math.isclose(box["median"], med) and math.isclose(box["q3"], q3)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    arr = np.array(values)
    assert box["whisker_low"] == arr[arr >= lo].min() and box["whisker_high"] == arr[arr <= hi].max()
    assert box["outliers"] == int(((arr < lo) | (arr > hi)).sum())


def test_box_of_column_without_values(spark):
    df = spark.createDataFrame([(None, 1.0), (NAN, 2.0)], "x double, y double")
    rows = {r["column_name"]: r for r in distributions.box_stats_columns(df, ("x", "y")).collect()}
    assert rows["x"]["n"] == 0 and rows["x"]["q1"] is None and rows["x"]["outliers"] == 0
    assert rows["y"]["n"] == 2


def test_outlier_rows_match_counts(spark):
    values = [1, 2, 2, 3, 3, 3, 4, 50, -40]
    df = spark.createDataFrame([(float(v), h) for v in values for h in (1, 2)], "duration_minutes double, pickuphour int")
    box = {r["pickuphour"]: r["outliers"] for r in distributions.box_stats_by(df).collect()}
    out = distributions.iqr_outliers_by(df).collect()
    assert box == {1: 2, 2: 2}
    assert sorted((r["pickuphour"], r["side"]) for r in out) == [(1, "high"), (1, "low"), (2, "high"), (2, "low")]


def test_approx_box_within_rank_bounds(spark):
    values = [float(v) for v in range(1000)]
    df = spark.createDataFrame([(v, 0) for v in values], "duration_minutes double, pickuphour int")
    row = distributions.box_stats_by_approx(df).first()
    n = len(values)
    for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        lo = values[max(0, math.floor((n - 1) * p - 0.001 * n - 1))]
        hi = values[min(n - 1, math.ceil((n - 1) * p + 0.001 * n + 1))]
        assert lo <= row[name] <= hi


def test_histogram_counts_sum_and_max_in_last_bin(spark):
    df = frame(spark, list(range(101)) + [None], "duration_minutes")
    hist = distributions.histogram(df, "duration_minutes", 50).orderBy("bin").collect()
    assert len(hist) == 50 and sum(r["trips"] for r in hist) == 101
    assert hist[-1]["trips"] == 3 and hist[0]["lo"] == 0.0 and hist[-1]["hi"] == 100.0


def test_histogram_constant_and_empty(spark):
    const = distributions.histogram(frame(spark, [7, 7, 7], "d"), "d", 50).collect()
    assert [(r["bin"], r["lo"], r["hi"], r["trips"]) for r in const] == [(1, 7.0, 7.0, 3)]
    assert distributions.histogram(frame(spark, [None], "d"), "d", 50).count() == 0


def test_density_matches_brute_force_and_integrates_to_one(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.gamma(3, 5, 400), 2)
    dens = distributions.density(frame(spark, list(values), "d"), "d", 200).orderBy("point").collect()
    n, s = len(values), values.std(ddof=1)
    h = s * n ** -0.2
    grid = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 200)
    expect = np.exp(-0.5 * ((grid[:, None] - values[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    got = np.array([r["density"] for r in dens])
    assert np.allclose(got, expect, rtol=1e-9, atol=1e-15)
    assert abs(got.sum() * (grid[1] - grid[0]) - 1) < 0.01


def test_density_needs_spread(spark):
    assert distributions.density(frame(spark, [4, 4, 4], "d"), "d").count() == 0
    assert distributions.density(frame(spark, [4], "d"), "d").count() == 0
    assert distributions.density(frame(spark, [1.21] * 7, "d"), "d").count() == 0


def test_correlation_laws(spark):
    rows = [(float(i), 2.0 * i + (i % 3), 5.0, None if i == 3 else float(-i)) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in distributions.correlation_matrix(df, ("a", "b", "c", "d")).collect()}
    assert len(r) == 16
    assert r[("a", "a")] == 1.0 and r[("c", "c")] is None and r[("a", "c")] is None
    assert r[("a", "b")] == r[("b", "a")] and -1 <= r[("a", "b")] <= 1
    assert math.isclose(r[("a", "d")], -1.0)
    a = np.arange(20.0)
    assert math.isclose(r[("a", "b")], np.corrcoef(a, 2 * a + a % 3)[0, 1])


def test_grid_cells_sum_to_rows(spark):
    rows = [(float(i % 17), float(i % 23)) for i in range(300)] + [(None, 3.0), (NAN, 4.0)]
    df = spark.createDataFrame(rows, "trip_distance double, duration_minutes double")
    cells = distributions.scatter_grid(df).collect()
    assert sum(c["trips"] for c in cells) == 300
    assert all(1 <= c["x_bin"] <= 50 and 1 <= c["y_bin"] <= 50 for c in cells)


def test_summary_exact_and_empty(spark):
    df = spark.createDataFrame([(float(v), None) for v in (1, 2, 3, 4)], "a double, b double")
    rows = {r["column_name"]: r for r in distributions.summary_stats(df, ("a", "b")).collect()}
    a = rows["a"]
    assert (a["count"], a["mean"], a["min"], a["q25"], a["q50"], a["q75"], a["max"]) == (4, 2.5, 1.0, 1.0, 2.0, 3.0, 4.0)
    assert math.isclose(a["stddev"], np.std([1, 2, 3, 4], ddof=1))
    assert rows["b"]["count"] == 0 and rows["b"]["mean"] is None and rows["b"]["q50"] is None


@pytest.mark.parametrize(
    "values,expected",
    [([0.25], 0.3), ([0.35], 0.4), ([1.0, 1.1], 1.1), ([2.04, 2.05], 2.0), ([-0.25], -0.3), ([10.04, 10.06], 10.1)],
)
def test_exact_mean_rounding(spark, values, expected):
    df = spark.createDataFrame([(v, 0) for v in values], "duration_minutes double, pickuphour int")
    assert reports.avg_duration_by_hour(df).first()["avgduration"] == expected


def test_rounding_of_large_counts_is_exact(spark):
    # 30001 values of 1.00 and one 0.50 plus one 4.50: mean is exactly 1.000099..., never 1.05.
    df = spark.createDataFrame([(30001, 30001 * 100 + 50 + 450)], "n long, h long")
    got = df.select(rounding.rounded_mean_from_hundredths(F.col("h").cast("decimal(38,0)"), F.col("n"), 1)).first()[0]
    assert got == 1.0


def test_empty_reports(spark):
    df = spark.createDataFrame([], "duration_minutes double, pickuphour int, payment_type bigint")
    assert reports.avg_duration_by_hour(df).count() == 0
    assert reports.payment_analysis(df).count() == 0


def test_quantiles_of_groups_larger_than_the_buckets(spark):
    rng = np.random.default_rng(11)
    groups = {"a": np.round(rng.exponential(5, 3000), 2), None: np.round(rng.normal(0, 50, 2000), 2), "one": [7.25] * 40}
    df = spark.createDataFrame([(float(v), g) for g, values in groups.items() for v in values], "x double, g string")
    vc = order_stats.value_counts(df, F.col("x"), ["g"])
    lower = {
        r["g"]: r for r in order_stats.lower_quantiles(vc, ["g"], (0.25, 0.5, 0.75), ("q1", "median", "q3")).collect()
    }
    for groups_at_most in (None, 3):
        found = {
            r["g"]: r for r in order_stats.interpolated_quantiles(vc, ["g"], groups_at_most=groups_at_most).collect()
        }
        assert set(found) == set(groups)
        for g, values in groups.items():
            assert found[g]["n"] == len(values)
            for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
                assert math.isclose(found[g][name], np.quantile(values, p), rel_tol=1e-12, abs_tol=1e-12)
                assert lower[g][name] == np.quantile(values, p, method="inverted_cdf")


def test_approx_summary_quartiles_within_rank_bounds(spark, medium_dir):
    from meterline.plans.silver import silver_trips

    silver = silver_trips(spark, medium_dir)
    approx = {r["column_name"]: r for r in distributions.summary_stats_approx(silver).collect()}
    exact = {r["column_name"]: r for r in distributions.summary_stats(silver).collect()}
    for name, row in approx.items():
        values = np.sort(np.array([r[0] for r in silver.select(name).collect() if r[0] is not None and not math.isnan(r[0])], dtype=float))
        n = len(values)
        assert row["count"] == exact[name]["count"] == n
        assert row["min"] == exact[name]["min"] and row["max"] == exact[name]["max"]
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            lo_rank = np.searchsorted(values, row[col], side="left") + 1
            hi_rank = np.searchsorted(values, row[col], side="right")
            target = p * n
            slack = 0.001 * n + 1
            assert lo_rank <= target + slack and hi_rank >= target - slack, (name, col)


def test_exact_rounding_against_decimal_arithmetic(spark):
    from decimal import ROUND_HALF_UP, Decimal

    rng = np.random.default_rng(5)
    cases = []
    for _ in range(2000):
        n = int(rng.choice([1, 2, 3, 7, 20, 1000, 123457, 10**9]))
        mean_hundredths = int(rng.integers(-30000, 30000))
        total = mean_hundredths * n + int(rng.integers(-n, n + 1))
        cases.append((total, n))
    cases += [(25, 1), (-25, 1), (35, 1), (15, 2), (-15, 2), (5 * 20001, 20001 * 10)]
    df = spark.createDataFrame(cases, "h long, n long")
    got = df.select(
        "h", "n", rounding.rounded_mean_from_hundredths(F.col("h").cast("decimal(38,0)"), F.col("n"), 1).alias("r")
    ).collect()
    for row in got:
        exact = (Decimal(row["h"]) / Decimal(100) / Decimal(row["n"])).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert row["r"] == float(exact), (row["h"], row["n"], row["r"], exact)


def test_outliers_of_a_very_common_value_are_all_listed(spark):
    """A value repeated more often than copies are made at a time, in a group without a key too."""
    rows = [(None, float(v % 10)) for v in range(20000)] + [(None, 500.0)] * 4100 + [(7, 3.0)] * 5 + [(7, None), (7, float("nan"))]
    df = spark.createDataFrame(rows, "pickuphour int, duration_minutes double")
    found = distributions.iqr_outliers_by(df, groups_at_most=None).collect()
    assert len(found) == 4100 and set(map(tuple, found)) == {(None, 500.0, "high")}
    boxes = {r["pickuphour"]: r.asDict() for r in distributions.box_stats_by(df).collect()}
    values = np.array([v for h, v in rows if h is None])
    assert [boxes[None][q] for q in ("q1", "median", "q3")] == list(np.percentile(values, [25, 50, 75]))
    assert boxes[None]["outliers"] == 4100 and boxes[None]["whisker_high"] == 9.0
    assert boxes[7]["n"] == 5 and boxes[7]["q1"] == boxes[7]["whisker_low"] == 3.0


def test_correlations_pool_rows_with_different_gaps(spark):
    """Each pair uses the rows that hold both its columns, whatever else they lack."""
    rng = np.random.default_rng(3)
    data = rng.normal(1e6, 1.0, (400, 3)) + rng.normal(0, 1, (400, 1))
    data[rng.random((400, 3)) < 0.3] = np.nan
    rows = [tuple(None if np.isnan(v) and i % 2 else float(v) for v in r) for i, r in enumerate(data)]
    df = spark.createDataFrame([(*r, 1.0) for r in rows], "a double, b double, c double, same double")
    found = {(r["col_a"], r["col_b"]): r["r"] for r in distributions.correlation_matrix(df, ("a", "b", "c", "same")).collect()}
    assert len(found) == 16
    for i, x in enumerate("abc"):
        for j, y in enumerate("abc"):
            both = ~np.isnan(data[:, i]) & ~np.isnan(data[:, j])
            assert abs(found[x, y] - np.corrcoef(data[both, i], data[both, j])[0, 1]) < 1e-9
        assert found[x, "same"] is None
    assert found["same", "same"] is None
