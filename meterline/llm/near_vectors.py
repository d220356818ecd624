"""Near-duplicate vectors through a pivot-permutation index.

Every vector is described by its nearest pivots, in order.  Vectors close to each other have
pivots in common, so the inverted lists hold, for each pair of pivots, the vectors that have
both among their nearest.  Vectors that meet in a list share at least two pivots; their
cosine is then computed in double precision.  Pairs are counted in the list of their two
lowest shared pivots only.

Equal vectors are one entry with a count.  Long lists are cut into blocks, compared block
against block by different tasks, which return link counts and a spanning forest, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.components import components
from meterline.llm.tables import read, settle

# Least cosine of a link.
SIMILARITY = 0.95
# Pivots, taken from a sample of this many vectors, and how many of them describe a vector.
PIVOTS, PIVOT_SAMPLE, NEAREST = 128, 4096, 6
# Vectors compared with as many others at a time.
BLOCK = 2048


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column as rows of doubles; all must have the same length."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """``rows`` scaled to length one; scaled by their largest part first, so that no square overflows."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` rows of ``sample``, each the one least like those chosen before."""
    chosen, closest = [0], sample @ sample[0]
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(np.argmin(closest)))
        closest = np.maximum(closest, sample @ sample[chosen[-1]])
    return sample[chosen]


def _forest(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the ids ``a`` (rows) and ``b`` (columns) just as the matrix ``linked`` does."""
    rows, columns = linked.any(1), linked.any(0)
    linked, a, b = linked[np.ix_(rows, columns)], a[rows], b[columns]
    far, x, y = np.iinfo(np.int64).max, a.copy(), b.copy()
    while len(a):
        least_y = np.minimum(y, np.where(linked, x[:, None], far).min(0))
        least_x = np.minimum(x, np.where(linked, least_y[None, :], far).min(1))
        if (least_x == x).all() and (least_y == y).all():
            break
        x, y = least_x, least_y
    return np.concatenate((a, b)), np.concatenate((x, y))


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of at least ``similarity`` found through
    the index; ``component_id`` is the smallest id reachable by links, and ``kept`` marks it.
    Vectors that are missing, empty or all zero, or hold a missing or infinite part or NaN,
    link with nothing, nor do vectors of another length than the pivots.  Rows that repeat
    an id link like any others.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(whole & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(sound, F.col("embedding")).alias("embedding"))
    distinct = rows.filter("embedding IS NOT NULL").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = settle(distinct.filter("id IS NOT NULL"))
    sample = distinct.orderBy(F.xxhash64("embedding")).limit(PIVOT_SAMPLE).toArrow().column("embedding").combine_chunks()
    empty = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    if not len(sample):
        return empty
    length = int(np.bincount([len(x) for x in sample]).argmax())
    pivots = choose_pivots(unit(matrix(sample.filter(pa.array([len(x) == length for x in sample])))))
    distinct = distinct.filter(F.size("embedding") == length)
    near = min(NEAREST, len(pivots))
    left, right = np.triu_indices(near, 1) if near > 1 else (np.array([0]), np.array([0]))

    def nearest(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The nearest pivots of each vector, by number, and its lists."""
        closeness = unit(matrix(part.column("embedding"))) @ pivots.T
        best = np.sort(np.argpartition(-closeness, near - 1, 1)[:, :near], 1)
        return best, best[:, left] * len(pivots) + best[:, right]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pivots) ** 2, np.int64)
        for part in batches:
            if part.num_rows:
                total += np.bincount(nearest(part)[1].ravel(), minlength=len(total))
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["list", "n"])

    sizes = distinct.mapInArrow(count, "list long, n long").groupBy("list").agg(F.sum("n").alias("n")).toArrow()
    blocks = np.zeros(len(pivots) ** 2, np.int64)
    held = sizes.column("n").to_numpy()
    blocks[sizes.column("list").to_numpy()] = np.where(held > 1, -(-held // BLOCK), 0)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for every pair of blocks, in each of its lists, that its block is in."""
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                best, lists = nearest(part)
                row = np.repeat(np.arange(part.num_rows), lists.shape[1])
                cell = lists.ravel()
                ids = part.column("id").to_numpy().astype(np.uint64)
                mine = ((ids * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64)[row] % np.maximum(blocks[cell], 1)
                times = blocks[cell]
                other = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
                row, cell, mine = (np.repeat(x, times) for x in (row, cell, mine))
                taken = part.take(pa.array(row))
                pivot_rows = pa.FixedSizeListArray.from_arrays(pa.array(best[row].ravel().astype(np.int32)), near).cast(pa.list_(pa.int32()))
                columns = [cell, np.minimum(mine, other), np.maximum(mine, other), mine]
                yield pa.record_batch(
                    [*map(pa.array, columns), taken.column("id"), taken.column("copies"), pivot_rows, taken.column("embedding")],
                    ["list", "low", "high", "own", "id", "copies", "near", "embedding"],
                )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        cell, low, high = (table.column(c)[0].as_py() for c in ("list", "low", "high"))
        own, ids, copies = (table.column(c).to_numpy() for c in ("own", "id", "copies"))
        vectors = unit(matrix(table.column("embedding").combine_chunks()))
        near_by = np.zeros((len(ids), len(pivots)), np.float32)
        np.put_along_axis(near_by, matrix(table.column("near").combine_chunks()).astype(np.int64), 1, 1)
        earlier = near_by[:, : cell % len(pivots)].copy()
        earlier[:, cell // len(pivots) : cell // len(pivots) + 1] = 0
        a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
        counts, found = np.zeros(len(ids), np.int64), []
        for start in range(0, len(a), BLOCK):
            x = a[start : start + BLOCK]
            linked = (vectors[x] @ vectors[b].T >= similarity) & (earlier[x] @ earlier[b].T == 0)
            linked &= ids[x][:, None] != ids[b][None, :]
            counts[x] += linked @ copies[b]
            if low != high:
                counts[b] += linked.T @ copies[x]
            found.append(_forest(linked, ids[x], ids[b]))
        tied = np.concatenate([x for x, _ in found] or [np.empty(0, np.int64)])
        to = np.concatenate([x for _, x in found] or [np.empty(0, np.int64)])
        some, apart = counts > 0, tied != to
        none = np.zeros(int(apart.sum()), np.int64)
        return pa.table(
            {
                "a": np.concatenate((ids[some], tied[apart])),
                "b": np.concatenate((ids[some], to[apart])),
                "n": np.concatenate((counts[some], none)),
            }
        )

    kind = vectors.schema["embedding"].dataType.simpleString()
    dealt = distinct.selectExpr("cast(id as long) id", "copies", "embedding").mapInArrow(
        deal, f"list long, low long, high long, own long, id long, copies long, near array<int>, embedding {kind}"
    )
    found = settle(dealt.groupBy("list", "low", "high").applyInArrow(compare, "a long, b long, n long"))
    counts = found.filter("n > 0").groupBy("a").agg(F.sum("n").alias("others"))
    tied = components(found.filter("a != b").select("a", "b"))
    entries = distinct.join(counts, F.col("id") == F.col("a"), "left").join(tied, F.col("id") == F.col("node"), "left")
    entries = entries.select(
        "embedding",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").cast("long").alias("component_id"),
    )
    component = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return rows.join(entries, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(read(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
