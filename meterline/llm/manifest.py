"""Merkle manifest of a corpus: one root digest, and for every document the proof that leads to it.

Documents of a source are leaves in the order of their ids; every sixteen neighbours become
their parent, up to the source's own root, and the sources' roots become the corpus' root in
the same way.  A leaf's rank, written in base sixteen, is its path.  Leaves are grouped in
blocks of bounded size, where one digit after the other is grouped away and the child
structs are nested into their parent.  Blocks are nodes of the tree above.  On the way back,
each nested node is exploded into its children, which take the digests beside them along.
Only blocks are joined with what lies above them, never documents.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.ranks import ranked
from meterline.llm.tables import read, settle

# Children of a node, and levels nested in one block (4096 documents).
FANOUT, LEVELS = 16, 3
BLOCK = FANOUT**LEVELS

# The fields of a document that its leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 over the fields, each with its length in bytes, so that no two lists of fields look alike."""
    values = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _digest_of(children: Column) -> Column:
    return F.sha2(F.array_join(F.transform(children, lambda c: c["digest"]), ""), 256)


def _nested(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``rank``, ``count``, ``digest``, ``item``) as one row for each block of ``BLOCK`` ranks.

    ``digest`` is the block's node, ``inner`` its children within children.  A level above a
    tree's root adds nothing, so its digest is that of its only child.
    """
    digits = [f"digit{k}" for k in range(LEVELS)]
    place = {d: F.floor(F.col("rank") / FANOUT**k) % FANOUT for k, d in enumerate(digits)}
    nodes = nodes.withColumns(place | {"block": F.floor(F.col("rank") / BLOCK), "inner": F.col("item")}).repartition("tree", "block")
    for k, digit in enumerate(digits):
        children = F.sort_array(F.collect_list(F.struct(digit, "digest", "inner"))).alias("inner")
        nodes = nodes.groupBy("tree", "count", "block", *digits[k + 1 :]).agg(children)
        digest = F.when(F.col("count") > FANOUT**k, _digest_of(F.col("inner"))).otherwise(F.col("inner")[0]["digest"])
        nodes = nodes.withColumn("digest", digest)
    return nodes


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of ``nodes``, the blocks of these blocks, and so on to one block for each tree."""
    layers = [settle(_nested(nodes))]
    most = layers[0].agg(F.max("count")).first()[0] or 0
    while most > BLOCK:
        most = -(-most // BLOCK)
        above = F.ceil(F.col("count") / BLOCK)
        layers.append(settle(_nested(layers[-1].select("tree", F.col("block").alias("rank"), above.alias("count"), "digest", F.lit(0).alias("item")))))
    return layers


def _unnested(blocks: DataFrame) -> DataFrame:
    """The nodes in ``blocks``, each with the ``path`` from it to the root: the digests left and right of it by level."""
    for k in reversed(range(LEVELS)):
        digests = F.transform("inner", lambda c: c["digest"])
        beside = lambda c, i: F.struct(
            c.alias("node"),
            F.struct(
                F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"),
                F.array_join(F.slice(digests, i + 2, F.lit(FANOUT)), "").alias("right"),
            ).alias("step"),
        )
        kept = [c for c in blocks.columns if c not in ("inner", "digest", "path")]
        blocks = blocks.select(*kept, "path", F.explode(F.transform("inner", beside)).alias("at"))
        path = F.when(F.col("count") > FANOUT**k, F.concat(F.array("at.step"), "path")).otherwise(F.col("path"))
        rank = {"rank": F.col("rank") * FANOUT + F.col(f"at.node.digit{k}")}
        blocks = blocks.withColumns(rank | {"path": path, "digest": F.col("at.node.digest"), "inner": F.col("at.node.inner")}).drop("at")
    return blocks.withColumnRenamed("inner", "item")


def _proven(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes below ``layers``, with the columns of ``tops`` (``tree``, ``path`` and others, one row for each tree)."""
    carried = [c for c in tops.columns if c != "tree"]
    nodes = _unnested(layers[-1].join(tops, "tree").withColumn("rank", F.col("block")))
    for blocks in reversed(layers[:-1]):
        above = nodes.select("tree", F.col("rank").alias("block"), *carried)
        nodes = _unnested(blocks.join(above, ["tree", "block"]).withColumn("rank", F.col("block")))
    return nodes


def build_manifest(docs: DataFrame, claimed: Column | None = None) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``path`` of every row of ``docs`` (the columns in ``FIELDS``).

    ``path`` holds, from the leaf up, the digests to the left and right of the node on each
    level; ``folded`` leads from a leaf along it to the root.  Null fields count as such.
    Documents without an id come first in their source, those without a source form the
    first source; repeated ids are ordered by their leaves, and repeated rows are leaves of
    their own.  An empty table has no rows and no root.  ``claimed`` is an optional column over
    ``docs``, carried along as ``claimed``: the leaf of a copy to be checked, say.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    claimed = (F.lit(None) if claimed is None else claimed).cast("string")
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf_digest([F.col(c) for c in FIELDS]).alias("digest"), claimed.alias("claimed"))
    leaves = ranked(leaves, "tree", ["doc_id", "digest", "claimed"], ["doc_id", "digest", "claimed"])
    layers = _layers(leaves.select("tree", "rank", "count", "digest", F.struct("doc_id", "claimed").alias("item")))

    sources = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = ranked(sources, "tree", ["source"], ["source", "digest"]).withColumnRenamed("source", "item")
    crown = _layers(sources)
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    roots = _proven(crown, crown[-1].select("tree", F.col("digest").alias("root"), no_steps.alias("path")))
    tops = settle(roots.select(F.col("item").alias("tree"), F.col("digest").alias("subroot"), "root", "path"))
    return _proven(layers, tops).select("item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", "item.claimed")


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the digests beside its ``path`` give."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest for all those beside a path, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def tampering_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document's proof still leads to the corpus' root after some texts were changed.

    The copy under test has the texts of about a fifth of all documents, chosen by a checksum
    of their id, in lower case.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    changed = F.when(chosen, leaf_digest([lower if c == "text" else F.col(c) for c in FIELDS]))
    proofs = build_manifest(read(spark, tables_dir, "documents").select(*FIELDS), changed)
    root = folded(F.coalesce("claimed", "leaf"), F.col("path"))
    report = proofs.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), root.alias("folded_root"))
    return report.withColumn("verified", F.col("folded_root") == F.col("root"))
