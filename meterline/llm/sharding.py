"""Balanced label propagation: documents into shards of equal row counts, links kept together.

Documents of equal text are linked.  Linked documents start in the shard their id hashes
to and move, round by round, to the shard where most of their group already is, as far as
that shard has room.  Documents without links then fill every shard to its exact quota.

The rounds work on a small table: one row per linked group, part and shard, where a hash of
the id deals each group into at most ``PARTS`` parts.  A group that holds a third of
all documents thus weighs no more in any join than a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.tables import read, settle

SHARDS = 16
# Parts that the documents of one group move in, and most rounds of moves.
PARTS = 1024
ROUNDS = 12
# Least free share of a shard that counts as room; into a smaller gap hardly any part would move.
LEAST_ROOM = 1 / 64
# Hash ranges in which documents are numbered; one range is what one task sorts at a time.
NUMBER_RANGES = 4096


def propagate(parts: DataFrame, quota: int, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Move ``parts`` (``group``, ``part``, ``n`` documents, ``shard``) next to their group.

    Every round joins each part with its group's best shard, the one that holds most of the
    group; a hash breaks ties, so that shards gain about as much as they lose.  Between two
    shards as many documents may move one way as the other, and beyond that as many as
    ``quota`` leaves room for; a hash picks the share that fits.  Shards with room come first
    until a round keeps no more pairs of neighbours together than the one before; from then on
    groups also gather in full shards by exchange, until that gains nothing either.
    """
    moved, most_together, exchange = parts, 0.0, False
    for step in range(2 * rounds):
        held = settle(moved.groupBy("group", "shard").agg(F.sum("n").alias("held")))
        load = {r["shard"]: r["n"] for r in held.groupBy("shard").agg(F.sum("held").alias("n")).collect()}
        together = held.agg(F.sum(F.col("held").cast("double") * F.col("held"))).first()[0] or 0.0
        if together <= most_together or step == rounds:
            if exchange:
                break
            exchange = True
        most_together = max(most_together, together)
        free = {s: room if (room := quota - load.get(s, 0)) > quota * LEAST_ROOM else 0 for s in range(shards)}
        roomy = F.element_at(F.array(*(F.lit(int(exchange or free[s] > 0)) for s in range(shards))), F.col("shard") + 1)
        rank = F.struct(roomy.alias("roomy"), "held", F.xxhash64("group", "shard").alias("tie"))
        best = held.groupBy("group").agg(F.max_by("shard", rank).alias("best"), F.max(rank)["held"].alias("best_held"))
        wishes = (
            moved.join(best, "group")
            .join(held, ["group", "shard"])
            .withColumn("wants", (F.col("best") != F.col("shard")) & (F.col("best_held") >= F.col("held")))
        )
        wishes = settle(wishes)
        flows = wishes.filter("wants").groupBy("shard", "best").agg(F.sum("n").alias("n")).collect()
        if not flows:
            if exchange:
                break
            continue
        fits = F.coalesce(F.element_at(_shares({(r["shard"], r["best"]): r["n"] for r in flows}, free), F.col("shard") * shards + F.col("best")), F.lit(0.0))
        # A small group draws one number and moves whole; a large one may fill a shard in part.
        whole = F.col("best_held") * shards < quota
        draw = F.pmod(F.xxhash64(F.lit(step), "group", F.when(whole, 0).otherwise(F.col("part"))), F.lit(1_000_003)) / 1_000_003
        goes = F.col("wants") & (draw < fits)
        moved = settle(
            wishes.select("group", "part", "n", F.when(goes, F.col("best")).otherwise(F.col("shard")).alias("shard"))
        )
    return moved


def _shares(flows: dict[tuple[int, int], int], free: dict[int, int]) -> Column:
    """A map from each pair of shards (numbered) to the share of its wishes that can come true."""
    returned = {(s, t): min(n, flows.get((t, s), 0)) for (s, t), n in flows.items()}
    beyond = dict.fromkeys(free, 0)
    for (s, t), n in flows.items():
        beyond[t] += n - returned[s, t]
    entries = []
    for (s, t), n in flows.items():
        into_room = (n - returned[s, t]) * min(1.0, free[t] / max(1, beyond[t]))
        entries += [F.lit(s * len(free) + t), F.lit((returned[s, t] + into_room) / n)]
    return F.create_map(*entries)


def number_rows(rows: DataFrame, within: str, name: str) -> DataFrame:
    """``rows`` numbered from 0 without gaps inside each value of ``within``.

    Rows are numbered inside ranges of a hash of ``doc_id``, and each range starts where the
    counts of the earlier ones end, so no task sees all rows of one value.
    """
    ranged = rows.withColumn("_range", F.pmod(F.xxhash64(F.lit(name), "doc_id"), F.lit(NUMBER_RANGES)).cast("int"))
    earlier = Window.partitionBy(within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(within, "_range").agg(F.count("*").alias("_n")).select(
        within, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    inside = F.row_number().over(Window.partitionBy(within, "_range").orderBy("doc_id", "text_crc32", "size"))
    return (
        ranged.withColumn("_at", inside - 1)
        .join(starts, [within, "_range"])
        .withColumn(name, (F.col("_start") + F.col("_at")).cast("long"))
        .drop("_range", "_at", "_start")
    )


def balance(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with the columns ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there).

    ``docs`` has ``doc_id``, ``size``, ``text_crc32`` and ``group``, which is equal in linked
    documents and null where there is no text.  Shards differ by one row at most.  Missing
    ids and repeated rows get places of their own; an empty table stays empty.
    """
    spot = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(PARTS)).cast("int")
    docs = docs.withColumn("part", spot)
    start = F.pmod(F.xxhash64(F.lit("shard"), "part", "group"), F.lit(shards)).cast("int")
    nodes = docs.filter("group IS NOT NULL").groupBy("group", "part").agg(F.count("*").alias("n"))
    total = docs.count()
    linked = nodes.groupBy("group").agg(F.sum("n").alias("members")).filter("members > 1").select("group")
    parts = settle(nodes.join(linked, "group").withColumn("shard", start))
    moved = propagate(parts, total // shards, shards).select("group", "part", F.col("shard").alias("wish"))

    # Whoever finds a place below the quota in the shard wished for stays there.  All others
    # are numbered in one line and fill the free places, shard after shard.
    wished = docs.join(moved, ["group", "part"], "left").drop("part").withColumn("wish", F.coalesce("wish", F.lit(-1)))
    first = settle(number_rows(wished, "wish", "place"))
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    kept = {r["wish"]: r["n"] for r in first.groupBy("wish").agg(F.count("*").alias("n")).collect()}
    taken = [min(kept.get(s, 0), quota[s]) for s in range(shards)]
    limits = F.element_at(F.array(*(F.lit(q) for q in quota)), F.greatest("wish", F.lit(0)) + 1)
    stays = (F.col("wish") >= 0) & (F.col("place") < limits)
    line = number_rows(first.filter(~stays).withColumn("line", F.lit(0)).drop("place"), "line", "place")
    shard, slot, filled = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for s in range(shards):
        here = (F.col("place") >= filled) & (F.col("place") < filled + quota[s] - taken[s])
        shard = F.when(here, s).otherwise(shard)
        slot = F.when(here, F.col("place") - filled + taken[s]).otherwise(slot)
        filled += quota[s] - taken[s]
    drop = ("wish", "place", "line", "group")
    return (
        first.filter(stays)
        .withColumns({"shard": F.col("wish"), "slot": F.col("place")})
        .drop(*drop)
        .unionByName(line.withColumns({"shard": shard, "slot": slot}).drop(*drop))
    )


def describe_texts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32`` and ``group``.

    Equal texts share a ``group``; a missing text has none, and its checksum is null.
    """
    crc = F.crc32(F.encode("text", "UTF-8"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    group = F.when(F.col("text").isNotNull(), F.concat_ws("-", F.xxhash64("text"), crc, size))
    return docs.select("doc_id", size.alias("size"), crc.alias("text_crc32"), group.alias("group"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document of the corpus, row counts at most one apart."""
    docs = settle(describe_texts(read(spark, tables_dir, "documents")))
    return balance(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
