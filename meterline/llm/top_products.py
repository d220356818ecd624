"""Exact search for the largest inner products, with candidates in buckets by length.

Candidates are sorted by length and packed into buckets.  The longest bucket gives every
query a first list and with it a score to beat.  In any other bucket, that score divided by
the query's length and the bucket's greatest length is the cosine a candidate needs.  Above 1 the
bucket is skipped; a high one lets the query's largest coordinate rule out candidates; a
low one leaves the candidates' own lengths to do so.  What remains is multiplied exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from meterline.llm.near_vectors import matrix
from meterline.llm.tables import read, settle

# Results per query, candidates in a bucket, and queries that meet a bucket together.
RESULTS, BUCKET, QUERIES = 5, 8192, 2048
# Needed cosine from which single coordinates are tested instead of lengths.
COORDINATE_COSINE = 0.6
SCALE = 256


def quantize(rows: np.ndarray) -> np.ndarray:
    """Whole numbers: the floor of ``SCALE`` times each part."""
    return np.floor(rows * SCALE)


def exact_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; doubles are exact while no sum can reach 2^53."""
    bound = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(1, rows.shape[1])
    if bound < 2**53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def search_bucket(
    query_ids: np.ndarray, queries: np.ndarray, beat: np.ndarray, ids: np.ndarray, rows: np.ndarray, results: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best candidates in one bucket that reach ``beat``: query ids, ids and scores.

    ``rows`` are sorted from long to short.  Bounds leave room for rounding.
    """
    lengths, sizes = np.sqrt((rows * rows).sum(1)), np.sqrt((queries * queries).sum(1))
    needed = beat / np.maximum(sizes, 1e-300)  # length a candidate needs even in the query's direction
    slack = 1e-9 * (np.abs(needed) + 1)
    found: list[tuple[int, np.ndarray, np.ndarray]] = []

    def best(q: int, at: np.ndarray, scores: np.ndarray) -> None:
        use = (scores >= beat[q]) & (ids[at] != query_ids[q])
        at, scores = at[use], scores[use]
        if len(at) > results:
            least = np.partition(scores, len(scores) - results)[len(scores) - results]
            at, scores = at[scores >= least], scores[scores >= least]
        order = np.lexsort((ids[at], -scores))[:results]
        found.append((q, ids[at[order]], scores[order]))

    cosine = needed / max(lengths[0], 1e-300)
    for q in np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1 + 1e-9)):
        # A unit vector at this cosine or nearer has its coordinate f between these bounds.
        f = int(np.argmax(np.abs(queries[q])))
        own, least = queries[q, f] / sizes[q], min(1.0, cosine[q]) - 1e-9
        spread = np.sqrt(max(0.0, (1 - least * least) * (1 - own * own))) + 1e-9
        low = own * least - spread if own > 0 else -1.0
        high = own * least + spread if own < 0 else 1.0
        at = np.flatnonzero((rows[:, f] >= low * lengths - 1e-6) & (rows[:, f] <= high * lengths + 1e-6) & (lengths >= needed[q] - slack[q]))
        best(q, at, exact_products(queries[q : q + 1], rows[at])[0])
    others = np.flatnonzero(cosine < COORDINATE_COSINE)
    for start in range(0, len(others), 256):
        part = others[start : start + 256]
        long_enough = np.arange(int((lengths >= (needed - slack)[part].min()).sum()))
        for q, scores in zip(part, exact_products(queries[part], rows[: len(long_enough)])):
            best(q, long_enough, scores)
    if not found:
        return (np.empty(0, np.int64),) * 3
    owners = np.repeat(query_ids[[q for q, _, _ in found]], [len(x) for _, x, _ in found])
    return owners, np.concatenate([x for _, x, _ in found]), np.concatenate([x for _, _, x in found])


def _pack(rows: DataFrame, most: int) -> DataFrame:
    """Rows (``vec_id``, ``embedding``, ``beat``) of each partition in packs of up to ``most``, in order."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def out() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            whole = quantize(matrix(table.column("embedding").combine_chunks()))
            longest = float(np.sqrt((whole * whole).sum(1)).max())
            ids, beat = table.column("vec_id").to_numpy(), table.column("beat").to_numpy()
            values = [[longest], [int(ids[0])], [ids.tobytes()], [beat.tobytes()], [whole.tobytes()]]
            return pa.record_batch([pa.array(v) for v in values], ["longest", "pack", "ids", "beat", "rows"])

        for batch in batches:
            while batch.num_rows:
                room = most - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in held) == most:
                    yield out()
                    held = []
        if held:
            yield out()

    return rows.mapInArrow(pack, "longest double, pack long, ids binary, beat binary, rows binary")


def _search(pairs: DataFrame, results: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                got = {c: batch.column(c)[row].as_buffer() for c in ("ids", "rows", "query_ids", "queries", "beat")}
                ids, asked = np.frombuffer(got["ids"], np.int64), np.frombuffer(got["query_ids"], np.int64)
                rows = np.frombuffer(got["rows"]).reshape(len(ids), -1)
                queries = np.frombuffer(got["queries"]).reshape(len(asked), -1)
                order = np.argsort(-(rows * rows).sum(1), kind="stable")
                found = search_bucket(asked, queries, np.frombuffer(got["beat"]), ids[order], rows[order], results)
                yield pa.record_batch([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    return pairs.select("ids", "rows", "query_ids", "queries", "beat").mapInArrow(search, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """The ``results`` largest inner products of each query with the other rows of ``vectors``.

    Both tables have ``vec_id`` and ``embedding``; products are of the parts times ``SCALE``,
    rounded down.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the
    smaller id.  A query is never its own result.  Rows without an id or vector, or with a
    missing or infinite part or NaN, take no part, nor do vectors of another length than most.
    Exact repeats of a row count once.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def sound(rows: DataFrame) -> DataFrame:
        rows = rows.selectExpr("cast(vec_id as long) vec_id", "embedding")
        return rows.filter(F.col("vec_id").isNotNull() & F.coalesce(whole, F.lit(False)) & (F.size("embedding") > 0)).distinct()

    vectors, queries = settle(sound(vectors)), sound(queries)
    common = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return _ranked(vectors.selectExpr("vec_id query_id", "vec_id", "vec_id score"), results)
    alike = F.size("embedding") == common["size"]
    vectors, queries = vectors.filter(alike), settle(queries.filter(alike))
    length = F.aggregate("embedding", F.lit(0.0), lambda sum_, x: sum_ + F.pow(F.floor(x.cast("double") * SCALE), F.lit(2.0)))
    buckets = -(-common["count"] // BUCKET)
    in_order = vectors.withColumns({"length": length, "beat": F.lit(0.0)}).repartitionByRange(buckets, F.desc("length"), "vec_id")
    packed = settle(_pack(in_order.sortWithinPartitions(F.desc("length"), "vec_id").drop("length"), BUCKET))

    def asked(rows: DataFrame) -> DataFrame:
        groups = -(-rows.count() // QUERIES)
        dealt = rows.select("vec_id", "embedding", "beat").repartition(max(1, groups), "vec_id")
        return _pack(dealt, QUERIES).selectExpr("longest most", "ids query_ids", "beat", "rows queries")

    longest = [(r["longest"], r["pack"]) for r in packed.select("longest", "pack").collect()]
    first = max(longest)[1]
    lowest = F.lit(float(np.finfo(np.float64).min))

    def meet(packs: DataFrame, chosen: list[int]) -> DataFrame:
        placed = packs.withColumn("pack", F.explode(F.array(*(F.lit(p) for p in chosen))))
        # Spark judges the packs by their size before they are repeated, and would broadcast them all.
        return placed.join(packed.select("pack", "ids", "rows").hint("merge"), "pack")

    start = settle(_search(meet(asked(queries.withColumn("beat", lowest)), [first]), results))
    enough = start.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).filter(F.col("n") >= results)
    known = queries.join(enough, F.col("vec_id") == F.col("query_id"), "left").withColumn("beat", F.coalesce(F.col("least").cast("double"), lowest))
    rest = [p for _, p in longest if p != first]
    found = start.unionByName(_search(meet(asked(settle(known)), rest), results)) if rest else start
    return _ranked(found, results)


def _ranked(found: DataFrame, results: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= results).select("query_id", "rank", "vec_id", "score")


def searched_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for each one whose id 50 divides."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_products(vectors, vectors.filter("vec_id % 50 = 0"))
