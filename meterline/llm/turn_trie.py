"""Prefix trie of conversations that start with turns of another one, without writing them out.

A conversation may reuse the first turns (the head) of a base conversation and go on with its
own.  Prefixes are told apart by fingerprints: each turn is a number, and the fingerprint of a
sequence is the polynomial of its turns' numbers.  Fingerprints of two sequences give that of
both in a row, so those of rebuilt conversations follow from running sums over the original
ones.  Rows carry fingerprints, lengths and a reference to the turn they end with, never texts.

A trie node is a group of equal fingerprints.  It is checked that all its members end with the
same turn, and that equal numbers stand for equal turns; with that, by induction over depth,
equal fingerprints mean equal sequences.  Should a check fail, other numbers are drawn.

Nothing is computed level by level.  Seen from one member, its nodes down to some depth have a
smaller member too, and below that it is the smallest itself.  This depth tells what the member
adds to each of its nodes: children, leaves and saved text are sums over members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import count, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.ranks import ranked
from meterline.llm.tables import read, settle

# Fingerprints consist of so many numbers modulo this prime; products stay below 2^62.
LANES, PRIME = 3, (1 << 31) - 1
# Longest head, and consecutive conversation ids whose list is put together in one row.
MOST_HEAD, CHUNK = 5, 4096

_PRINT = [f"f{k}" for k in range(LANES)]
_TURN = [f"t{k}" for k in range(LANES)]
_NODE = ["depth", *_PRINT]


def bases(seed: int) -> list[int]:
    """The numbers whose powers weigh the turns of a sequence, one for each lane: powers of a primitive root."""
    return [pow(7, 1_000_003 * (seed * LANES + k + 1), PRIME) for k in range(LANES)]


def _power(base: int, exponent: Column) -> Column:
    """``base`` to the ``exponent`` modulo the prime, by repeated squaring."""
    squares = [base]
    while len(squares) < 40:
        squares.append(squares[-1] ** 2 % PRIME)
    table = F.array(*(F.lit(s) for s in squares))
    bits = F.reverse(F.bin(exponent))
    step = lambda power, k: F.when(F.substring(bits, k + 1, F.lit(1)) == "1", power * F.element_at(table, k + 1) % PRIME).otherwise(power)
    return F.aggregate(F.sequence(F.lit(0), F.length(bits) - 1), F.lit(1).cast("long"), step)


def number_turns(turns: DataFrame, seed: int) -> DataFrame:
    """``turns`` with a number for role and text in each lane."""
    return turns.withColumns({t: F.pmod(F.xxhash64(F.lit(seed * LANES + k), "role", "text"), F.lit(PRIME)) for k, t in enumerate(_TURN)})


def _prefixes(numbered: DataFrame, weights: list[int]) -> DataFrame:
    """For every original turn: its ``place`` from 1, and fingerprint and ``chars`` of all turns up to it."""
    sized = numbered.withColumn("n", F.length("text").cast("long"))
    placed = ranked(sized, "conv_id", ["turn", "role", "text"], ["n", *_TURN]).withColumn("place", F.col("rank") + 1)
    terms = {f: F.col(t) * _power(w, F.col("place")) % PRIME for f, t, w in zip(_PRINT, _TURN, weights, strict=True)}
    # Stretches of bounded length are summed first, so that no task sees the whole of a very long conversation.
    placed = settle(placed.select("conv_id", "place", "n", *_TURN, F.col("n").alias("chars"), *(x.alias(f) for f, x in terms.items()), F.floor(F.col("place") / CHUNK).alias("part")))
    sums = ["chars", *_PRINT]
    parts = placed.groupBy("conv_id", "part").agg(F.sum("chars").alias("chars"), *((F.sum(f) % PRIME).alias(f) for f in _PRINT))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in sums))
    inside = Window.partitionBy("conv_id", "part").orderBy("place")
    placed = placed.withColumns({c: F.sum(c).over(inside) for c in sums}).join(parts, ["conv_id", "part"])
    whole = {c: F.col(c) + F.col(f"_{c}") for c in sums}
    return settle(placed.select("conv_id", "place", "n", *_TURN, whole["chars"].alias("chars"), *((whole[f] % PRIME).alias(f) for f in _PRINT)))


def _rebuilt(prefixes: DataFrame, base: Column, head: Column, weights: list[int]) -> DataFrame:
    """A row for every prefix of every rebuilt conversation, the empty one included.

    ``length`` is the whole conversation's; ``turn_conv_id`` and ``turn_place`` say where the
    prefix's last turn stands.
    """
    element = F.struct("place", "chars", *_PRINT, "n", *_TURN)
    starts = prefixes.groupBy("conv_id").agg(
        F.max("place").alias("own"), F.sort_array(F.collect_list(F.when(F.col("place") <= MOST_HEAD, element))).alias("turns")
    )
    starts = settle(starts.withColumns({"base": base, "head": head}))
    given = starts.select(F.col("conv_id").alias("base"), F.col("turns").alias("lead"))
    joint = starts.join(given, "base", "left").withColumn("lead", F.slice(F.coalesce("lead", F.array()), F.lit(1), F.col("head")))
    none = F.struct(*(F.lit(0).cast("long").alias(c) for c in ("place", "chars", *_PRINT, "n", *_TURN)))
    last = lambda turns, n: F.coalesce(F.try_element_at(turns, F.when(n > 0, n)), none)
    joint = joint.withColumns({"given": last(F.col("lead"), F.size("lead")), "skipped": last(F.col("turns"), F.least("head", F.size("turns")))})
    joint = settle(joint.withColumn("length", F.col("given.place") + F.greatest(F.col("own") - F.col("head"), F.lit(0))))

    before = lambda x: (x["chars"] - x["n"]).alias("before")
    heads = joint.select("conv_id", "length", "base", F.explode(F.concat(F.array(none), "lead")).alias("at"))
    heads = heads.select(
        "conv_id", "length", F.col("at.place").alias("depth"), *(f"at.{f}" for f in _PRINT), "at.chars", before(F.col("at")),
        *(f"at.{t}" for t in _TURN), F.col("base").alias("turn_conv_id"), F.col("at.place").alias("turn_place"),
    )
    # What follows the head keeps its sum, moved to the powers of its new places.
    shift = F.col("head") - F.col("given.place")
    back = [pow(w, -1, PRIME) for w in weights]
    moved = {
        f: (F.col(f"given.{f}") + F.pmod(F.col(f) - F.col(f"skipped.{f}"), F.lit(PRIME)) * _power(b, shift)) % PRIME
        for f, b in zip(_PRINT, back, strict=True)
    }
    ends = F.col("given.chars") + F.col("chars") - F.col("skipped.chars")
    tails = prefixes.join(joint.select("conv_id", "length", "head", "given", "skipped"), "conv_id").filter("place > head")
    tails = tails.select(
        "conv_id", "length", (F.col("place") - shift).alias("depth"), *(moved[f].alias(f) for f in _PRINT), ends.alias("chars"),
        (ends - F.col("n")).alias("before"), *_TURN, F.col("conv_id").alias("turn_conv_id"), F.col("place").alias("turn_place"),
    )
    return heads.unionByName(tails)


def _digests(rows: Iterator[tuple[int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """The SHA-256 of the comma-joined texts of each node and depth."""
    for (node, depth), group in groupby(rows, lambda row: row[:2]):
        joined = hashlib.sha256(next(group)[2].encode())
        for _, _, ids in group:
            joined.update(f",{ids}".encode())
        yield node, depth, joined.hexdigest()


def _joined_hashes(members: DataFrame) -> DataFrame:
    """``ends_sha256`` for each ``node`` and ``depth``: SHA-256 of its ascending, comma-joined ``conv_id``.

    Tasks put together the text of neighbouring ids; one then reads a node's texts in order
    and holds one at a time, however many members the node has.
    """
    chunks = members.groupBy("node", "depth", F.expr(f"conv_id div {CHUNK}").alias("chunk")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    chunks = chunks.select("node", "depth", "chunk", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((row["node"], row["depth"], row["ids"]) for batch in batches for row in batch.to_pylist())
        digests = _digests(rows)
        while done := list(islice(digests, 10_000)):
            yield pa.record_batch([pa.array(column) for column in zip(*done, strict=True)], ["node", "depth", "ends_sha256"])

    in_order = chunks.repartition("node", "depth").sortWithinPartitions("node", "depth", "chunk")
    return in_order.mapInArrow(digest, "node long, depth long, ends_sha256 string")


def _grouped(
    turns: DataFrame, base: Column, head: Column, numbers: Callable[[DataFrame, int], DataFrame], seed: int
) -> tuple[DataFrame, DataFrame] | None:
    """Members and nodes of the trie; none if the numbers drawn with ``seed`` confuse turns or sequences."""
    numbered, weights = numbers(turns, seed), bases(seed)
    contents = numbered.select(*_TURN, "role", "text").distinct().groupBy(*_TURN).count()
    if not contents.filter("count > 1").isEmpty():
        return None
    members = settle(_rebuilt(_prefixes(numbered, weights), base, head, weights))
    last = [f(t).alias(f"{f.__name__}_{t}") for t in _TURN for f in (F.min, F.max)]
    nodes = settle(members.groupBy(*_NODE).agg(F.min("conv_id").alias("least"), F.max("length").alias("deepest"), *last))
    if not nodes.filter(" OR ".join(f"min_{t} != max_{t}" for t in _TURN)).isEmpty():
        return None
    return members, nodes.select(*_NODE, "least", "deepest")


def build_trie(turns: DataFrame, base: Column, head: Column, numbers: Callable[[DataFrame, int], DataFrame] = number_turns) -> DataFrame:
    """The nodes of the prefix trie of all rebuilt conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``base`` and ``head`` are columns
    over ``conv_id``: the conversation whose first ``head`` turns (5 at most) replace as many of
    its own.  A node is named by its smallest member ``conv_id`` and its ``depth``; the root has
    depth 0.  ``n_leaves`` counts the childless nodes below it, itself included;
    ``saved_tokens`` the characters that storing each node once saves there; ``ends_sha256``
    covers the ids of the members that end there.  ``turn_conv_id`` and ``turn_place`` name an
    original turn with the node's last role and text.

    Turns stand by ``turn`` (null first), then role and text; repeated rows are turns of their
    own.  A null role or text is an empty one.  Rows without ``conv_id`` belong to no
    conversation and are left out.  An empty table has no nodes, not even a root.
    """
    turns = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    members, nodes = next(x for x in (_grouped(turns, base, head, numbers, seed) for seed in count()) if x)
    # Deeper nodes have fewer members, so of what is asked here the greatest value is that of the deepest node.
    larger = lambda c: F.max(F.when(F.col("conv_id") != F.col("least"), F.col(c)))
    ends = (F.col("depth") == F.col("length")) & (F.col("depth") == F.col("deepest")) & (F.col("conv_id") == F.col("least"))
    about = settle(
        members.join(nodes, _NODE).groupBy("conv_id").agg(
            F.coalesce(larger("depth"), F.lit(-1)).alias("shared"),
            F.coalesce(larger("chars"), F.lit(0)).alias("shared_chars"),
            larger("least").alias("upper"),
            F.max(F.when(ends, 1).otherwise(0)).alias("leaf"),
            F.max("least").alias("end"),
            F.max("length").alias("depth"),
        )
    )
    depth, shared = F.col("depth"), F.col("shared")
    least = lambda c: F.max(F.when(shared < depth, c))
    trie = members.join(about.drop("depth", "end"), "conv_id").groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"),
        least(F.when(shared == depth - 1, F.col("upper")).otherwise(F.col("conv_id"))).alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.sum(F.when((F.col("length") > depth) & (shared <= depth), 1).otherwise(0)).alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("shared_chars") - F.col("before"), F.lit(0))).alias("saved_tokens"),
        least(F.col("turn_conv_id")).alias("turn_conv_id"),
        least(F.col("turn_place")).alias("turn_place"),
    )
    ending = _joined_hashes(about.select("conv_id", F.col("end").alias("node"), "depth"))
    return trie.drop(*_PRINT).join(ending.withColumnRenamed("node", "conv_id"), ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    )


def shared_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of conversations that start with up to five turns of the first of their hundred."""
    conv_id = F.col("conv_id")
    head = (F.crc32(conv_id.cast("string")) % (MOST_HEAD + 1)).cast("int")
    trie = build_trie(read(spark, tables_dir, "conversations"), conv_id - conv_id % 100, head)
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return trie.select(*(F.col(c).cast("long") for c in names), "ends_sha256", "turn_conv_id", "turn_place")
