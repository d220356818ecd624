"""Previews, Bernoulli samples and random train/test labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline import schema as S


def preview_rows(df: DataFrame, n: int = 5, first: str = S.PICKUP) -> DataFrame:
    """The first ``n`` rows ordered by ``first`` and then every other column, NULLs first.

    NaN sorts after every number.  A top-n sort: each task keeps its own n best rows,
    so only n rows per task are shuffled.
    """
    keys = [first] + [c for c in df.columns if c != first]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)


BUCKETS = 10000


def key_bucket(key: str, seed: int, salt: str) -> Column:
    """0 to 9999 from the first 8 hex digits of md5("seed:salt:key").

    Depends only on the key, not on partitioning, so a keyed sample or split is the
    same on any layout and in any engine that has md5.  Sample and split use
    different salts, so a sample does not fall wholly inside one half of a split.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), F.col(key).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(BUCKETS))


def sample_rows(df: DataFrame, fraction: float = 0.5, seed: int = 42, key: str | None = None) -> DataFrame:
    """Bernoulli sample without replacement: each row kept independently with ``fraction``.

    With ``key``, rows are kept by a hash of the key instead (all rows of a key
    together), reproducible on any partitioning.
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.filter(key_bucket(key, seed, "sample") < F.lit(int(round(fraction * BUCKETS))))


def with_split(
    df: DataFrame, test_fraction: float = 0.2, seed: int = 42, column: str = "split", key: str | None = None
) -> DataFrame:
    """Label each row 'test' with probability ``test_fraction``, else 'train'.

    Each row, repeats included, draws independently.  The draw depends on the row's
    position in its partition, so the labels are reproducible for a given input
    layout; jobs that use both halves write the labelled rows once and split that.
    With ``key``, the label comes from a hash of the key, the same on any layout.
    """
    if key is None:
        draw = F.rand(seed) < F.lit(test_fraction)
    else:
        draw = key_bucket(key, seed, "split") < F.lit(int(round(test_fraction * BUCKETS)))
    return df.withColumn(column, F.when(draw, F.lit("test")).otherwise(F.lit("train")))
