"""Mix sources to target weights, cutting each source at its exact word budget.

Every document gets a pseudo-random key from its id.  Within a source, documents stand in
the order of their keys; a prefix sum of their word counts says where the budget ends.
Keys are uniform, so fixed key ranges hold equal shares of any source, and the prefix sum
needs no task that sees a whole source: totals per range, their running sums, then a
running sum inside each range.  A budget above the source's size repeats whole epochs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.tables import read, settle

# Weight of the first, second, third, ... source in code-point order, repeating.
WEIGHTS = (5, 2, 1)
# Words of the mix for each word of the input, and most words taken per word of a source.
SHARE, MOST_EPOCHS = 1.5, 2
# Ranges of the random key in each source; one range is what one task sorts at a time.
KEY_RANGES = 4096

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; none in a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The first ``n`` words of ``text`` with the white space around them."""
    pieces = F.split(text, _WORD_START)
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(pieces, F.lit(1), (n + lead).cast("int")), "")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS
) -> DataFrame:
    """Words to take from each source, from one row per ``source`` with its ``source_size``.

    The budget is ``share`` times all words, split by weight.  No source gives more than
    ``most`` times its size; what exceeds that goes to the others by weight.  With sources
    sorted by how soon they fill up, the full ones are a prefix, and the rest share what
    is left: ``target`` is the least of the cap and weight times that common level.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    ranked = sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(order) - 1) % len(weights) + 1))
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        ranked.withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", level)
        .withColumn("common", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))))
        .select(*sizes.columns, "target")
    )


def plan_mix(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS
) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``size``, any others) with ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words the mix takes from the document, repeats included: its size
    for every whole epoch, and in the last epoch all, none or, for the one document at the
    budget's end, the words up to it.  Documents without words take nothing.  Missing ids
    and repeated rows are mixed like any other row.  Other columns are carried along, but
    columns already named like the three new ones are replaced.
    """
    docs = docs.drop("source_size", "target", "taken")
    keyed = docs.withColumns(
        {
            "_key": F.xxhash64(F.lit("mix"), "doc_id"),
            "_group": F.concat(F.when(F.col("source").isNull(), "0").otherwise("1"), F.coalesce("source", F.lit(""))),
        }
    ).withColumn("_range", F.pmod("_key", F.lit(KEY_RANGES)).cast("int"))
    ranges = settle(keyed.groupBy("_group", "source", "_range").agg(F.sum("size").alias("_words")))
    sizes = ranges.groupBy("_group", "source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.select("_group", "_range", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
        .join(targets.select("_group", "source_size", "target"), "_group")
    )
    inside = Window.partitionBy("_group", "_range").orderBy("_key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = F.coalesce(F.sum("size").over(inside), F.lit(0))
    placed = keyed.withColumn("_before", before).join(starts, ["_group", "_range"])
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor(F.col("target")) - epochs * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_start") - F.col("_before")))
    return placed.withColumn("taken", (epochs * F.col("size") + last).cast("long")).select(
        *docs.columns, "source_size", "target", "taken"
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, a row for each epoch of a document.

    The document at a source's budget end gives its first words only.  ``n_chars``, where
    present, is set to the length of the text given.
    """
    held = docs.select(F.struct(*docs.columns).alias("_doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    planned = plan_mix(held).filter("taken > 0")
    copies = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))
    words = F.least(F.col("size"), F.col("taken") - (F.col("_copy") - 1) * F.col("size"))
    text = F.when(words == F.col("size"), F.col("_doc.text")).otherwise(first_words(F.col("_doc.text"), words))
    mixed = planned.withColumn("_copy", F.explode(copies)).withColumn("_text", text)
    given = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return mixed.select(*(given.get(c, F.col("_doc").getField(c)).alias(c) for c in docs.columns))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document of the corpus."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken")
