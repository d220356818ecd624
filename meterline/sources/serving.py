"""The serving table: a capped copy of silver that reports and dashboards read.

Publishing replaces the previous table: a Parquet target gets a new committed version
(``sources.versions``), which readers then see instead of the old one; a JDBC table
is dropped and recreated.  NaN becomes NULL first, since SQL databases
reject or mangle it.  The target is a Parquet folder or a JDBC table; either way the
executors write, nothing passes through the driver.

The cap reads little: rows are counted per file (a columnar scan of only the columns that
decide which rows exist), the leading files that together reach the cap are chosen, and only
those files are read in full.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import schema as S
from meterline.sources import versions

DEFAULT_MAX_ROWS = S.SERVING_MAX_ROWS


@dataclass(frozen=True)
class ServingTarget:
    """Where the serving table lives: ``kind`` is 'parquet' or 'jdbc'."""

    kind: str
    location: str
    table: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def parquet(path: str) -> "ServingTarget":
        return ServingTarget("parquet", path)

    @staticmethod
    def jdbc(url: str, table: str, **options: str) -> "ServingTarget":
        return ServingTarget("jdbc", url, table, dict(options))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating NaN values become NULL; other columns are untouched."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def first_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows of ``df`` from the leading files that hold them.

    ``df`` must read files, with any columns added and rows filtered out.  At most
    ``max_rows`` file names reach the Spark driver, as each chosen file holds a row.
    """
    if max_rows <= 0:
        return df.limit(0)
    file = F.col("_metadata.file_path")
    sizes = df.groupBy(file.alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    leading = sizes.select("file", F.coalesce(before, F.lit(0)).alias("before")).filter(F.col("before") < max_rows)
    return df.filter(file.isin([r["file"] for r in leading.collect()])).limit(max_rows)


def publish_table(df: DataFrame, target: ServingTarget, max_rows: int | None = DEFAULT_MAX_ROWS) -> None:
    """Replace the serving table with at most ``max_rows`` rows of ``df``, NaN as NULL."""
    rows = df if max_rows is None else first_rows(df, max_rows)
    rows = nan_to_null(rows)
    if target.kind == "parquet":
        versions.write_version(rows, target.location)
    elif target.kind == "jdbc":
        # The database table is dropped and recreated, so a rerun never adds to it.
        (
            rows.write.mode("overwrite")
            .option("truncate", "false")
            .options(**target.options)
            .jdbc(target.location, target.table)
        )
    else:
        raise ValueError(f"unknown serving target kind {target.kind!r}")


def scan_table(spark: SparkSession, target: ServingTarget, **jdbc_options: str) -> DataFrame:
    """Read the serving table back; JDBC reads can pass partition bounds in the options."""
    if target.kind == "parquet":
        return versions.read_latest(spark, target.location)
    opts = {**target.options, **jdbc_options}
    return spark.read.options(**opts).jdbc(target.location, target.table)
