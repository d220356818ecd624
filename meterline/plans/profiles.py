"""Profiles and audits of the raw trips, each reading ``trip_records`` from ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import schema as S
from meterline.functions import missing, rules
from meterline.operators import cleaning, features, profiling
from meterline.plans import reference_sql
from meterline.plans import silver as silver_plans
from meterline.sources import tables, workspace


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_plans.read_trips(spark, tables_dir)


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per raw column (NULL, or NaN in floating columns)."""
    return profiling.missing_profile(_bronze(spark, tables_dir))


def float_fill_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per floating raw column: present and missing counts and the mean used to fill gaps."""
    return profiling.float_fill_means(_bronze(spark, tables_dir))


def bronze_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required raw columns: type found, whether usable, non-NULL count."""
    return profiling.bronze_schema_check(_bronze(spark, tables_dir))


def impute_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with gaps filled by type (mean, -1, 'Unknown'); timestamps untouched."""
    return cleaning.impute_by_type(_bronze(spark, tables_dir))


def deduplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with exact repeats removed."""
    return cleaning.deduplicate(_bronze(spark, tables_dir))


def duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw rows repeat, and how often."""
    return profiling.duplicate_audit(_bronze(spark, tables_dir))


def derive_trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw trip with duration and calendar fields, unfiltered."""
    return silver_plans.derived_trips(spark, tables_dir)


def anomaly_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after the standard rule."""
    return profiling.anomaly_audit(silver_plans.derived_trips(spark, tables_dir))


def filter_plausible_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived raw trips kept by the plausibility rule."""
    return cleaning.filter_plausible(silver_plans.derived_trips(spark, tables_dir))


def cleaning_rule_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept by each cleaning rule, alone and together."""
    return profiling.cleaning_rule_overlap(silver_plans.derived_trips(spark, tables_dir))


REJECTED_COLUMNS_TAIL = (S.DURATION, "reasons")


def rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips the standard rule rejects, with reasons; written to a quarantine table."""
    bronze = _bronze(spark, tables_dir)
    derived = features.with_duration(bronze)
    rejected = cleaning.rejected_by_standard_rule(derived).select(*bronze.columns, *REJECTED_COLUMNS_TAIL)
    out = f"{workspace.workspace_for(spark, tables_dir)}/quarantine/rejected_trips"
    return tables.write_version_and_reread(spark, rejected, out)


def eligible_for_quick_model(silver: DataFrame) -> DataFrame:
    """Silver rows the scheduled trainer uses: positive duration, nothing missing anywhere."""
    return cleaning.drop_incomplete(cleaning.filter_positive_duration(silver))


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in raw trips, both silver recipes and the scheduled trainer's eligible rows.

    Raw, silver and eligible rows are counted in one pass over the derived trips
    (silver is raw filtered by the standard rule, eligible is silver with a positive
    duration and nothing missing); the imputed recipe needs its own fill and
    deduplication.
    """
    bronze = _bronze(spark, tables_dir)
    derived = features.derive_trip_features(profiling.require_bronze_columns(bronze))
    kept = rules.flag(rules.standard_rule())
    complete = F.lit(True)
    for field in derived.schema.fields:
        complete = complete & missing.is_present(field)
    eligible = kept & rules.flag(rules.positive_duration_rule()) & complete
    one_pass = derived.agg(
        F.count(F.lit(1)).cast("bigint").alias("bronze"),
        F.count_if(kept).cast("bigint").alias("silver"),
        F.count_if(eligible).cast("bigint").alias("eligible"),
    )
    names = ("bronze", "silver", "eligible")
    layers = one_pass.select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("layer"), F.col(name).alias("rows")) for name in names]))
    )
    return layers.unionByName(profiling.row_count(silver_plans.imputed_silver(bronze), "silver_imputed"))


# DuckDB SQL stating the results above, over the view trip_records.
_R = reference_sql
_TYPES = dict(S.TRIP_RECORD_COLUMNS)

RAW_MISSING_COUNTS_SQL = "SELECT " + ", ".join(
    f"count_if(NOT {_R.present(c, t)}) AS {c}" for c, t in S.TRIP_RECORD_COLUMNS
) + " FROM trip_records"

FLOAT_FILL_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({_R.present(c)}) AS present, "
    f"count_if(NOT {_R.present(c)}) AS missing, avg(CASE WHEN {_R.present(c)} THEN {c} END) AS fill_mean "
    f"FROM trip_records"
    for c in _R.FLOAT_COLUMNS
)

_REQUIRED_FAMILY = dict(S.REQUIRED_BRONZE_COLUMNS)

REQUIRED_COLUMN_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_TYPES[c]}' AS data_type, true AS ok, count({c}) AS non_null FROM trip_records"
    for c, _ in S.REQUIRED_BRONZE_COLUMNS
)


def _filled_columns(means: str) -> str:
    out = []
    for c, t in S.TRIP_RECORD_COLUMNS:
        if t == "double":
            out.append(f"CASE WHEN NOT {_R.present('t.' + c)} THEN coalesce({means}.{c}, t.{c}) ELSE t.{c} END AS {c}")
        elif t == "bigint":
            out.append(f"coalesce(t.{c}, -1) AS {c}")
        elif t == "string":
            out.append(f"coalesce(t.{c}, 'Unknown') AS {c}")
        else:
            out.append(f"t.{c}")
    return ", ".join(out)


_MEANS = "SELECT " + ", ".join(f"avg(CASE WHEN {_R.present(c)} THEN {c} END) AS {c}" for c in _R.FLOAT_COLUMNS) + " FROM trip_records"

TYPE_FILLED_TRIPS_SQL = f"SELECT {_filled_columns('m')} FROM trip_records t CROSS JOIN ({_MEANS}) m"

DISTINCT_TRIPS_SQL = "SELECT DISTINCT * FROM trip_records"

REPEATED_ROWS_SQL = f"""
SELECT coalesce(sum(copies), 0) AS input_rows, count(*) AS distinct_rows,
       coalesce(sum(copies), 0) - count(*) AS removed_rows,
       count_if(copies > 1) AS repeated_groups, coalesce(max(copies), 0) AS max_copies
FROM (SELECT {", ".join(_R.RAW_COLUMNS)}, count(*) AS copies FROM trip_records GROUP BY ALL)
"""

DERIVED_TRIPS_SQL = _R.DERIVED_TRIPS_SQL

STANDARD_RULE_AUDIT_SQL = f"""
SELECT count(*) AS rows_before, count_if({_R.STANDARD_RULE_SQL}) AS rows_after,
       count(*) - count_if({_R.STANDARD_RULE_SQL}) AS rows_removed
FROM ({_R.DERIVED_TRIPS_SQL})
"""

PLAUSIBLE_TRIPS_SQL = f"SELECT * FROM ({_R.DERIVED_TRIPS_SQL}) d WHERE {_R.PLAUSIBLE_RULE_SQL}"

RULE_OVERLAP_SQL = f"""
SELECT coalesce({_R.STANDARD_RULE_SQL}, false) AS kept_standard,
       coalesce({_R.PLAUSIBLE_RULE_SQL}, false) AS kept_plausible, count(*) AS rows
FROM ({_R.DERIVED_TRIPS_SQL}) GROUP BY 1, 2
"""

STANDARD_RULE_REJECTS_SQL = f"""
SELECT {", ".join(_R.RAW_COLUMNS)}, duration_minutes,
       list_filter([CASE WHEN duration_minutes IS NULL OR duration_minutes < 1 OR duration_minutes > 240
                         THEN 'duration' END,
                    CASE WHEN fare_amount IS NULL OR fare_amount <= 0 THEN 'fare' END,
                    CASE WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'distance' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM ({_R.DERIVED_TRIPS_SQL}) WHERE NOT coalesce({_R.STANDARD_RULE_SQL}, false)
"""

_ALL_PRESENT = " AND ".join(_R.present(c, t) for c, t in S.SILVER_COLUMNS)

IMPUTED_SILVER_SQL = f"""
SELECT {", ".join(_R.RAW_COLUMNS)}, duration_minutes, pickuphour, dayof_week, month
FROM ({_R.derived_from(f"(SELECT DISTINCT * FROM ({TYPE_FILLED_TRIPS_SQL}))")})
WHERE {_R.PLAUSIBLE_RULE_SQL}
"""

LAYER_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, count(*) AS rows FROM trip_records
UNION ALL SELECT 'silver', count(*) FROM ({_R.STANDARD_SILVER_SQL})
UNION ALL SELECT 'silver_imputed', count(*) FROM ({IMPUTED_SILVER_SQL})
UNION ALL SELECT 'eligible', count(*) FROM ({_R.STANDARD_SILVER_SQL}) s
          WHERE duration_minutes > 0 AND {_ALL_PRESENT}
"""
