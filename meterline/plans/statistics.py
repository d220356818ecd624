"""Reports and distribution statistics over the standard silver trips of ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline import schema as S
from meterline.operators import distributions, modeling, profiling, reports, sampling
from meterline.plans import reference_sql
from meterline.plans.silver import silver_trips
from meterline.sources import tables


def avg_duration_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trip duration per pickup hour, to 1 decimal, hours ascending."""
    return reports.avg_duration_by_hour(silver_trips(spark, tables_dir))


def payment_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration per payment type."""
    return reports.payment_analysis(silver_trips(spark, tables_dir))


def zone_duration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean duration and share of all trips per pickup zone."""
    return reports.zone_duration_report(silver_trips(spark, tables_dir))


def prediction_log_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, mean prediction and time range per model version of the prediction log."""
    return reports.prediction_log_by_version(tables.read_table(spark, tables_dir, tables.PREDICTION_LOG))


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver columns: position, name, type and present values."""
    return profiling.schema_profile(silver_trips(spark, tables_dir))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed summary of six silver columns with exact quartiles."""
    return distributions.summary_stats(silver_trips(spark, tables_dir))


def summary_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed summary of six silver columns with sketch quartiles."""
    return distributions.summary_stats_approx(silver_trips(spark, tables_dir))


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-bin histogram of silver durations."""
    return distributions.histogram(silver_trips(spark, tables_dir), S.DURATION, 50)


def duration_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of silver durations on 200 points."""
    return distributions.density(silver_trips(spark, tables_dir), S.DURATION, 200)


def distance_duration_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50 x 50 counts of silver trips by distance and duration."""
    return distributions.scatter_grid(silver_trips(spark, tables_dir), S.DISTANCE, S.DURATION, 50)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of five silver columns."""
    return distributions.correlation_matrix(silver_trips(spark, tables_dir))


def box_stats_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of duration per pickup hour, exact quartiles."""
    return distributions.box_stats_by(silver_trips(spark, tables_dir), S.DURATION, S.HOUR)


def box_stats_by_hour_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of duration per pickup hour, sketch quartiles."""
    return distributions.box_stats_by_approx(silver_trips(spark, tables_dir), S.DURATION, S.HOUR)


def box_stats_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of duration and distance over all silver trips."""
    return distributions.box_stats_columns(silver_trips(spark, tables_dir))


def iqr_outliers_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trips whose duration is outside their hour's fences."""
    return distributions.iqr_outliers_by(silver_trips(spark, tables_dir), S.DURATION, S.HOUR)


def iqr_outliers_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trips whose duration or distance is outside that column's fences."""
    return distributions.iqr_outliers_columns(silver_trips(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five silver trips in a reproducible order."""
    return sampling.preview_rows(silver_trips(spark, tables_dir), 5)


def sample_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half the silver trips, Bernoulli, seed 42."""
    return sampling.sample_rows(silver_trips(spark, tables_dir), 0.5, 42)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver trip labelled train or test, about 80 to 20, seed 42."""
    return sampling.with_split(silver_trips(spark, tables_dir), 0.2, 42)


def _scaler_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.complete_features(silver_trips(spark, tables_dir), S.SCALED_FEATURES)


def feature_scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample stddev of the five scaled-model features."""
    return modeling.feature_stats(_scaler_input(spark, tables_dir), S.SCALED_FEATURES)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five scaled-model features standardised, with the duration label."""
    return modeling.standardize(_scaler_input(spark, tables_dir), S.SCALED_FEATURES, (S.DURATION,))


# DuckDB SQL stating the results above, over the views trip_records and prediction_log.
_R = reference_sql

HOURLY_MEAN_DURATION_SQL = _R.with_silver(f"""
SELECT pickuphour, {_R.rounded_mean_sql('h', 'n')} AS avgduration
FROM (SELECT pickuphour, sum({_R.HUNDREDTHS_SQL}) AS h, count(duration_minutes) AS n
      FROM silver GROUP BY pickuphour)
ORDER BY pickuphour
""")

PAYMENT_TYPE_TRIPS_SQL = _R.with_silver(f"""
SELECT payment_type, total_trips, {_R.rounded_mean_sql('h', 'n')} AS avg_duration
FROM (SELECT payment_type, count(*) AS total_trips, sum({_R.HUNDREDTHS_SQL}) AS h,
             count(duration_minutes) AS n
      FROM silver GROUP BY payment_type)
""")

ZONE_TRIPS_SQL = _R.with_silver(f"""
SELECT pu_location_id, trips, {_R.rounded_mean_sql('h', 'n')} AS avg_duration,
       trips / sum(trips) OVER () AS trip_share
FROM (SELECT pu_location_id, count(*) AS trips, sum({_R.HUNDREDTHS_SQL}) AS h, count(duration_minutes) AS n
      FROM silver GROUP BY pu_location_id)
""")

LOG_VOLUME_BY_VERSION_SQL = f"""
SELECT model_version, count(*) AS predictions,
       avg(CASE WHEN NOT {_R.is_nan('predicted_duration')} THEN predicted_duration END) AS avg_predicted,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM prediction_log GROUP BY model_version
"""

SILVER_COLUMN_PROFILE_SQL = _R.with_silver(
    " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{name}' AS column_name, '{kind}' AS data_type, "
        f"count_if({_R.present(name, kind)}) AS non_null FROM silver"
        for i, (name, kind) in enumerate(S.SILVER_COLUMNS)
    )
)


def _long_values(columns) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value, {i} AS ord FROM silver "
        f"WHERE {_R.present(c)}"
        for i, c in enumerate(columns)
    )


SILVER_SUMMARY_EXACT_SQL = _R.with_silver(f"""
, long AS ({_long_values(S.SUMMARY_COLUMNS)}),
ranked AS (
  SELECT column_name, value,
         count(*) OVER (PARTITION BY column_name ORDER BY value
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM long),
quant AS (
  SELECT column_name,
         min(CASE WHEN cum >= 0.25 * n THEN value END) AS q25,
         min(CASE WHEN cum >= 0.5 * n THEN value END) AS q50,
         min(CASE WHEN cum >= 0.75 * n THEN value END) AS q75
  FROM ranked GROUP BY column_name),
names AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(S.SUMMARY_COLUMNS))}) t(column_name, ord)),
mom AS (
  SELECT names.column_name, names.ord, count(long.value) AS count, avg(long.value) AS mean,
         stddev_samp(long.value) AS stddev, min(long.value) AS min, max(long.value) AS max
  FROM names LEFT JOIN long ON long.column_name = names.column_name
  GROUP BY names.column_name, names.ord)
SELECT mom.column_name, count, mean, stddev, min, q25, q50, q75, max
FROM mom LEFT JOIN quant ON mom.column_name = quant.column_name
ORDER BY mom.ord
""")


def _box_sql(values: str) -> str:
    """Exact box-plot numbers of ``vals(g, value)``, interpolated at (n - 1) p."""
    names = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
    positions = ", ".join(f"CAST((n - 1) * {p} AS DOUBLE) AS pos_{name}" for name, p in names)
    picks = ", ".join(
        f"max(CASE WHEN r = floor(pos_{name}) THEN value END) AS lo_{name}, "
        f"max(CASE WHEN r = ceil(pos_{name}) THEN value END) AS hi_{name}, "
        f"any_value(pos_{name} - floor(pos_{name})) AS frac_{name}"
        for name, _ in names
    )
    quartiles = ", ".join(f"lo_{name} + frac_{name} * (hi_{name} - lo_{name}) AS {name}" for name, _ in names)
    return f"""
, vals AS ({values}),
ranked AS (SELECT g, value, r, n, {positions}
           FROM (SELECT g, value, row_number() OVER (PARTITION BY g ORDER BY value) - 1 AS r,
                        count(*) OVER (PARTITION BY g) AS n FROM vals)),
picked AS (SELECT g, any_value(n) AS n, {picks} FROM ranked GROUP BY g),
quart AS (SELECT g, n, {quartiles} FROM picked),
fenced AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM quart),
box AS (
  SELECT f.g, f.n, f.q1, f.median, f.q3,
         min(CASE WHEN v.value >= f.lf THEN v.value END) AS whisker_low,
         max(CASE WHEN v.value <= f.uf THEN v.value END) AS whisker_high,
         count(CASE WHEN v.value < f.lf OR v.value > f.uf THEN 1 END) AS outliers
  FROM fenced f JOIN vals v ON v.g = f.g
  GROUP BY f.g, f.n, f.q1, f.median, f.q3)
"""


HOURLY_DURATION_BOX_SQL = _R.with_silver(
    _box_sql(f"SELECT pickuphour AS g, duration_minutes AS value FROM silver WHERE {_R.present('duration_minutes')}")
    + "SELECT g AS pickuphour, n, q1, median, q3, whisker_low, whisker_high, outliers FROM box"
)

OVERALL_DURATION_DISTANCE_BOX_SQL = _R.with_silver(
    _box_sql(
        f"SELECT 'duration_minutes' AS g, duration_minutes AS value FROM silver WHERE {_R.present('duration_minutes')} "
        f"UNION ALL SELECT 'trip_distance', trip_distance FROM silver WHERE {_R.present('trip_distance')}",
    )
    + """
SELECT names.column_name, coalesce(box.n, 0) AS n, q1, median, q3, whisker_low, whisker_high,
       coalesce(outliers, 0) AS outliers
FROM (VALUES ('duration_minutes', 0), ('trip_distance', 1)) names(column_name, ord)
LEFT JOIN box ON box.g = names.column_name
ORDER BY names.ord
"""
)

HOURLY_DURATION_OUTLIERS_SQL = _R.with_silver(
    _box_sql(f"SELECT pickuphour AS g, duration_minutes AS value FROM silver WHERE {_R.present('duration_minutes')}")
    + """
SELECT s.pickuphour, s.duration_minutes,
       CASE WHEN s.duration_minutes < f.lf THEN 'low' ELSE 'high' END AS side
FROM silver s JOIN fenced f ON f.g = s.pickuphour
WHERE s.duration_minutes < f.lf OR s.duration_minutes > f.uf
"""
)

OVERALL_OUTLIERS_SQL = _R.with_silver(
    _box_sql(
        f"SELECT 'duration_minutes' AS g, duration_minutes AS value FROM silver WHERE {_R.present('duration_minutes')} "
        f"UNION ALL SELECT 'trip_distance', trip_distance FROM silver WHERE {_R.present('trip_distance')}",
    )
    + """
SELECT v.g AS column_name, v.value, CASE WHEN v.value < f.lf THEN 'low' ELSE 'high' END AS side
FROM vals v JOIN fenced f ON f.g = v.g
WHERE v.value < f.lf OR v.value > f.uf
"""
)

DURATION_HISTOGRAM_SQL = _R.with_silver(f"""
, v AS (SELECT duration_minutes AS x FROM silver WHERE {_R.present('duration_minutes')}),
st AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
binned AS (SELECT CAST(least(floor((x - lo) / ((hi - lo) / 50)) + 1, 50) AS INTEGER) AS bin
           FROM v, st WHERE hi > lo),
counts AS (SELECT bin, count(*) AS trips FROM binned GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / 50) AS lo,
       lo + g.bin * ((hi - lo) / 50) AS hi, coalesce(counts.trips, 0) AS trips
FROM range(1, 51) g(bin) CROSS JOIN st LEFT JOIN counts ON counts.bin = g.bin
WHERE st.hi > st.lo
UNION ALL
SELECT 1, lo, hi, n FROM st WHERE n > 0 AND hi = lo
""")

DURATION_DENSITY_SQL = _R.with_silver(f"""
, v AS (SELECT duration_minutes AS x FROM silver WHERE {_R.present('duration_minutes')}),
st AS (SELECT count(*) AS n, stddev_samp(x) AS s, min(x) AS mn, max(x) AS mx FROM v),
bw AS (SELECT n, s * pow(n, -0.2) AS h, mn, mx FROM st WHERE n >= 2 AND s > 0),
grid AS (SELECT CAST(i AS INTEGER) AS point,
                (mn - 3 * h) + (i - 1) * (((mx + 3 * h) - (mn - 3 * h)) / 199) AS gx, n, h
         FROM range(1, 201) r(i) CROSS JOIN bw)
SELECT point, gx AS x, sum(exp(-0.5 * ((gx - v.x) / h) * ((gx - v.x) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM grid CROSS JOIN v GROUP BY point, gx, n, h
""")

DISTANCE_DURATION_CELLS_SQL = _R.with_silver(f"""
, v AS (SELECT trip_distance AS x, duration_minutes AS y FROM silver WHERE {_R.present('trip_distance')}),
st AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM v)
SELECT CAST(CASE WHEN xh = xl THEN 1 ELSE least(floor((x - xl) / ((xh - xl) / 50)) + 1, 50) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN yh = yl THEN 1 ELSE least(floor((y - yl) / ((yh - yl) / 50)) + 1, 50) END AS INTEGER) AS y_bin,
       count(*) AS trips
FROM v CROSS JOIN st GROUP BY 1, 2
""")


def _pair_r(a: str, b: str) -> str:
    both = f"{_R.present(a)} AND {_R.present(b)}"
    va = f"CASE WHEN {both} THEN CAST({a} AS DOUBLE) END"
    vb = f"CASE WHEN {both} THEN CAST({b} AS DOUBLE) END"
    if a == b:
        return f"CASE WHEN stddev_samp({va}) > 0 THEN 1.0 END"
    r = (
        f"CASE WHEN stddev_samp({va}) > 0 AND stddev_samp({vb}) > 0 "
        f"THEN covar_samp({va}, {vb}) / (stddev_samp({va}) * stddev_samp({vb})) END"
    )
    return f"CASE WHEN {r} > 1.0 THEN 1.0 WHEN {r} < -1.0 THEN -1.0 ELSE {r} END"


PAIRWISE_PEARSON_SQL = _R.with_silver(
    " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_pair_r(a, b)} AS r FROM silver"
        for a in S.CORRELATION_COLUMNS
        for b in S.CORRELATION_COLUMNS
    )
)

_PREVIEW_ORDER = (S.PICKUP,) + tuple(c for c in _R.SILVER_COLUMN_NAMES if c != S.PICKUP)

FIRST_FIVE_SILVER_SQL = _R.with_silver(
    "SELECT * FROM silver ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in _PREVIEW_ORDER)
    + " LIMIT 5"
)

_SCALED = S.SCALED_FEATURES
_COMPLETE = " AND ".join(_R.present(c) for c in _SCALED)

SCALER_STATISTICS_SQL = _R.with_silver(
    f", rows_in AS (SELECT * FROM silver WHERE {_COMPLETE}) "
    + " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{c}' AS feature, count(*) AS rows, avg(CAST({c} AS DOUBLE)) AS mean, "
        f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev FROM rows_in"
        for i, c in enumerate(_SCALED)
    )
)

STANDARDISED_FEATURES_SQL = _R.with_silver(
    f", rows_in AS (SELECT * FROM silver WHERE {_COMPLETE}), "
    + "st AS (SELECT "
    + ", ".join(
        f"avg(CAST({c} AS DOUBLE)) AS m{i}, stddev_samp(CAST({c} AS DOUBLE)) AS s{i}" for i, c in enumerate(_SCALED)
    )
    + " FROM rows_in) SELECT "
    + ", ".join(
        f"CASE WHEN s{i} IS NULL OR s{i} = 0 THEN 0.0 ELSE (CAST({c} AS DOUBLE) - m{i}) / s{i} END AS {c}_scaled"
        for i, c in enumerate(_SCALED)
    )
    + ", duration_minutes FROM rows_in CROSS JOIN st"
)
