"""Exact Jaccard join of word-shingle sets by partitioning the universe of shingles.

Two sets that differ in at most H shingles must agree on one of H + 1 parts of the universe.
A hash deals shingles into parts, whose number depends on the set's size band; each part of
each set becomes a signature, and only sets with a signature in common are compared.  Where
sets are so small that a part holds too little to tell them apart, half as many parts do if
they may differ by one shingle: then every part with any one shingle left out is a signature
too.  The cheaper allocation is chosen for each size band from the number of sets in it.

Links are found exactly without listing all pairs of a group of copies: equal sets count
once; every set is compared with one centre of each signature, the set that shares most with
others; after that only pairs that are still unconnected remain to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.components import components
from meterline.llm.tables import read, settle
from meterline.llm.words import mix, text_batches, word_hashes

# Words in a shingle, and least similarity in percent.
WIDTH, SIMILARITY = 5, 80
# Sets taken to share half of a set's shingles without being similar, to weigh false matches.
RELATED = 4
# Bits of the filters that spare most signatures and most texts a shuffle; the same for any corpus.
SIGNATURE_BITS, TEXT_BITS = 1 << 26, 1 << 23
# 64-bit words of the sketch whose bits bound how much two sets differ.
SKETCH = 16


def shingle_sets(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of the texts, sorted within each, and how many each has."""
    words, _, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    weights = mix(np.arange(1, width + 1, dtype=np.uint64))
    full = max(0, len(words) - width + 1)
    hashes = sum((words[i : i + full] * weights[i] for i in range(width)), np.zeros(full, np.uint64))
    whole = owner[:full] == owner[width - 1 :] if full else np.empty(0, bool)
    hashes, owners = hashes[whole], owner[:full][whole]
    few = np.flatnonzero((counts > 0) & (counts < width))
    ends = np.cumsum(counts)
    short = [np.sum(words[ends[i] - counts[i] : ends[i]] * weights[: counts[i]]) + np.uint64(counts[i]) for i in few]
    hashes, owners = mix(np.append(hashes, np.array(short, np.uint64))), np.append(owners, few)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))[: len(hashes)]
    return hashes[new], np.bincount(owners[new], minlength=len(texts))


class Partition:
    """How sets of each size band are cut into signatures, for a least similarity in percent.

    Bands are such that similar sets lie in the same or in neighbouring ones; a set therefore
    has signatures for its own band and for the next.
    """

    def __init__(self, similarity: int):
        self.similarity = similarity
        starts = [1]
        while starts[-1] < 1 << 40:
            starts.append(starts[-1] * 100 // similarity + 1)
        self.starts = np.array(starts)
        self.most = (100 - similarity) * 2 * (self.starts[1:] - 1) // (100 + similarity)
        self.parts, self.loose = self.most + 1, np.zeros(len(self.most), bool)

    def band(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, sizes, "right") - 1

    def allocate(self, sets: dict[int, int]) -> None:
        """Choose for each band between exact parts and parts with one shingle left out."""
        for k, most in enumerate(self.most):
            size = self.starts[k]
            # Enough parts that even after empty ones, which tell nothing, H + 1 are left.
            exact = most + 1
            while exact < 3 * most and exact * (1 - np.exp(-size / exact)) - 3 * np.sqrt(exact * np.exp(-size / exact)) < most + 1:
                exact += max(1, exact // 50)
            loose = most // 2 + 1
            related = min(RELATED, sets.get(k, 0) + sets.get(k - 1, 0))
            cost = exact + related * exact * 0.5 ** (size / exact)
            self.loose[k] = loose + size + related * loose * 0.5 ** (size / loose - 1) < cost
            self.parts[k] = loose if self.loose[k] else exact

    def signatures(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signatures of the sets in ``hashes`` (``counts`` of them in a row), and their sets."""
        found, sets = [], []
        present = np.flatnonzero(counts)
        for step in (0, 1):
            band = self.band(counts[present]) + step
            parts, loose = self.parts[band], self.loose[band]
            first = np.cumsum(parts) - parts
            size = counts[present]
            part = np.repeat(first, size) + (hashes % np.repeat(parts, size).astype(np.uint64)).astype(np.int64)
            sums, held = np.zeros(int(parts.sum()), np.uint64), np.bincount(part, minlength=int(parts.sum()))
            scrambled = mix(hashes + np.uint64(1))
            np.add.at(sums, part, scrambled)
            owner = np.repeat(np.arange(len(present)), parts)
            # An empty part counts only where the set lacks H + 1 others, or one shingle may go.
            lacking = np.bincount(owner, held > 0, len(present)) <= self.most[band]
            label = mix((np.arange(len(owner)) - first[owner]).astype(np.uint64) * np.uint64(512) + band[owner].astype(np.uint64))
            use = (held > 0) | (lacking | loose)[owner]
            found.append(mix(sums[use] ^ label[use]))
            sets.append(present[owner[use]])
            fewer = np.repeat(loose, size)
            found.append(mix((sums[part[fewer]] - scrambled[fewer]) ^ label[part[fewer]]))
            sets.append(present[owner[part[fewer]]])
        return np.concatenate(found), np.concatenate(sets)


def _set_keys(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One hash for each whole set; 0 for an empty one."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0xA5A5)), dtype=np.uint64)))
    ends = np.cumsum(counts)
    return np.where(counts > 0, mix(total[ends] - total[ends - counts]) | np.uint64(1), np.uint64(0))


def _sketches(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Parities of the shingles in each of 64 * ``SKETCH`` classes: one differing shingle flips one bit."""
    bits = SKETCH * 64
    cell = np.repeat(np.arange(len(counts)), counts) * bits + (mix(hashes ^ np.uint64(77)) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(cell, minlength=len(counts) * bits) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(len(counts), bits), axis=1).view(np.int64)


def _fine_sketches(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Parities as in ``_sketches``, in two to four classes a shingle: as many words as the next power of two."""
    words = 1 << np.ceil(np.log2(np.maximum(counts, 32) / 32)).astype(np.int64)
    ends = np.concatenate((np.zeros(1, np.int64), np.cumsum(words)))
    within = (mix(hashes ^ np.uint64(99)) % np.repeat(words * 64, counts).astype(np.uint64)).astype(np.int64)
    flips = np.bincount(np.repeat(ends[:-1] * 64, counts) + within, minlength=int(ends[-1]) * 64)
    packed = np.packbits((flips & 1).astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(packed))


class Filter:
    """A fixed-size bitmap of the values of a column: tells for sure only which values are absent."""

    def __init__(self, values: DataFrame, name: str, size: int):
        self.size = size
        at = F.pmod(F.col(name), F.lit(size))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))
        words = values.groupBy(F.floor(at / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.words = np.zeros(size // 64, np.int64)
        self.words[words.column("word").to_numpy()] = words.column("bits").to_numpy()

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        at = values % self.size
        return (self.words[at >> 6] >> (at & 63)) & 1 == 1


def _differ(similarity: int) -> Column:
    """Whether sizes or sketches rule out that the sets of rows ``x`` and ``y`` are similar."""
    flips = sum((F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(SKETCH)), F.lit(0))
    small, large = F.least("x.n", "y.n"), F.greatest("x.n", "y.n")
    return (small * 100 < large * similarity) | (flips * (100 + similarity) > (F.col("x.n") + F.col("y.n")) * (100 - similarity))


def _finely_differ(similarity: int) -> Column:
    """Whether the fine sketches rule out that the sets of rows ``x`` and ``y`` are similar.

    Sizes of similar sets are within a factor of two, so at most one sketch is twice as long as
    the other; its halves are then laid over each other.
    """
    length = F.least(F.size("x.fine"), F.size("y.fine"))

    def folded(sketch: Column) -> Column:
        halves = F.zip_with(F.slice(sketch, 1, length), F.slice(sketch, length + 1, length), lambda a, b: a.bitwiseXOR(b))
        return F.when(F.size(sketch) > length, halves).otherwise(sketch)

    flips = F.zip_with(folded(F.col("x.fine")), folded(F.col("y.fine")), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    total = F.aggregate(flips, F.lit(0), lambda s, v: s + v)
    return total * (100 + similarity) > (F.col("x.n") + F.col("y.n")) * (100 - similarity)


def open_signatures(placed: DataFrame) -> DataFrame:
    """The signatures in which sets of different parts still meet, one for all that hold the same sets.

    ``placed`` has one row for each ``signature`` and ``set``, with the ``part`` the set belongs to.
    A passage that texts share gives them many signatures in common, which would all meet the same pairs.
    """
    held = placed.groupBy("signature").agg(
        F.min("part").alias("lo"), F.max("part").alias("hi"), F.count("*").alias("sets"),
        F.bit_xor("set").alias("sum"), F.bit_xor(F.xxhash64("set")).alias("check"),
    )
    return held.filter("lo < hi").groupBy("sets", "sum", "check").agg(F.min("signature").alias("signature")).select("signature")


def link_texts(docs: DataFrame, width: int = WIDTH, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``key`` is a hash of the row's id and text; ``group`` tells components apart even where ids
    are missing or shared.  Texts link when their shingle sets reach ``similarity`` percent; a
    component's id is its smallest ``doc_id``.  A text with fewer words than ``width`` is one shingle.
    Missing texts and texts without words have no shingles and no links.  Repeated rows and ids
    link like any others; a missing id counts only if its component has no other.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    partition = Partition(similarity)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_batches(batches):
            hashes, counts = shingle_sets(part.column("text").to_pylist(), width)
            keys, sketch = _set_keys(hashes, counts), _sketches(hashes, counts)
            band = partition.band(np.maximum(counts, 1))
            fine = _fine_sketches(hashes, counts)
            columns = [part.column("doc_id"), part.column("key"), keys.view(np.int64), counts, band, *sketch.T, fine]
            yield pa.record_batch([pa.array(np.ascontiguousarray(c)) if isinstance(c, np.ndarray) else c for c in columns], names)

    sketch = [f"s{i}" for i in range(SKETCH)]
    names = ["doc_id", "key", "set", "n", "band", *sketch, "fine"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = settle(keyed.mapInArrow(describe, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in names[1:-1]) + ", fine array<long>"))
    sets = described.filter("n > 0").groupBy("set").agg(F.min("key").alias("key"), *(F.first(c).alias(c) for c in ("n", "band", *sketch, "fine")))
    partition.allocate({r["band"]: r["count"] for r in sets.groupBy("band").count().collect()})

    def signed(known: Filter | None = None) -> DataFrame:
        def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_batches(batches, 1 << 19):
                hashes, counts = shingle_sets(part.column("text").to_pylist(), width)
                signatures, owners = partition.signatures(hashes, counts)
                signatures = signatures.view(np.int64)
                if known is not None:
                    use = known.may_hold(signatures)
                    signatures, owners = signatures[use], owners[use]
                keys, weights = _set_keys(hashes, counts)[owners].view(np.int64), np.bincount(owners, minlength=len(counts))[owners]
                yield pa.record_batch([pa.array(signatures), pa.array(keys), pa.array(weights)], ["signature", "set", "weight"])

        return docs.select("text").mapInArrow(sign, "signature long, set long, weight long")

    shared = signed().groupBy("signature").agg(F.min("set").alias("least"), F.max("set").alias("most"))
    # Settled first, so that the join can split the rows of a very common signature over tasks.
    shared = settle(shared.filter("least < most").select("signature"))
    met = settle(signed(Filter(shared, "signature", SIGNATURE_BITS)).join(shared, "signature").distinct())
    # What variants of a text have in common is mostly the text itself, so it shares the most
    # signatures, and with it as the centre they link at once instead of being compared in pairs.
    centres = met.groupBy("signature").agg(F.max(F.struct("weight", "set"))["set"].alias("centre"))
    facts = settle(met.select("set").distinct().join(sets.drop("band"), "set"))
    met = met.drop("weight").join(settle(centres), "signature")
    # Fine sketches are looked at where the pair is met, so that the pairs they rule out are never stored.
    alike = ~_differ(similarity) & ~_finely_differ(similarity)

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs of similar sets, by their shingles; ``x`` and ``y`` hold the key of a text of each."""
        likely = settle(pairs)
        if likely.isEmpty():
            return likely
        ends = F.array(F.struct(F.col("a").alias("set"), F.col("x").alias("key")), F.struct(F.col("b").alias("set"), F.col("y").alias("key")))
        wanted = settle(likely.select(F.inline(ends)).distinct())
        compared = Filter(wanted, "key", TEXT_BITS)

        def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_batches(batches):
                part = part.filter(pa.array(compared.may_hold(part.column("key").to_numpy())))
                hashes, counts = shingle_sets(part.column("text").to_pylist(), width)
                ends = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
                yield pa.record_batch([part.column("key"), pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))], ["key", "shingles"])

        spelled = keyed.select("key", "text").mapInArrow(spell, "key long, shingles array<long>")
        spelled = settle(spelled.join(wanted, "key").dropDuplicates(["key", "set"]).select("set", "shingles"))
        both = likely.join(spelled.withColumnsRenamed({"set": "a", "shingles": "_a"}), "a").join(
            spelled.withColumnsRenamed({"set": "b", "shingles": "_b"}), "b"
        )
        common = F.size(F.array_intersect("_a", "_b"))
        return both.filter(common * (100 + similarity) >= (F.size("_a") + F.size("_b")) * similarity).select("a", "b")

    first = met.filter("set != centre").select(F.col("centre").alias("a"), F.col("set").alias("b")).distinct()
    first = first.join(facts.alias("x"), F.col("a") == F.col("x.set")).join(facts.alias("y"), F.col("b") == F.col("y.set"))
    tied = components(verified(first.filter(alike).select("a", "b", F.col("x.key").alias("x"), F.col("y.key").alias("y"))))

    placed = met.filter("set != centre").join(tied, F.col("set") == F.col("node"), "left")
    placed = settle(placed.select("signature", "set", F.coalesce("component", "set").alias("part")))
    rest = settle(placed.join(settle(open_signatures(placed)), "signature").join(facts, "set"))
    second = rest.alias("x").join(
        rest.alias("y"),
        (F.col("x.signature") == F.col("y.signature"))
        & (F.col("x.set") < F.col("y.set"))
        & (F.col("x.part") != F.col("y.part"))
        & alike,
    )
    second = second.select(*(F.col(c).alias(n) for c, n in (("x.set", "a"), ("y.set", "b"), ("x.key", "x"), ("y.key", "y")))).distinct()
    late = settle(verified(second))
    if not late.isEmpty():
        tied = components(tied.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(late))

    grouped = described.join(tied, F.col("set") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set"))
    smallest = settle(grouped.filter("n > 0").groupBy("group").agg(F.min("doc_id").alias("smallest")))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "key", "group", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )


def keep_one_each(docs: DataFrame, width: int = WIDTH, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each component: the one with the component's smallest id.

    Of a component's rows that share that id, or that all lack one, one stays.  Documents without
    words are not linked and stay; rows equal in id and text count once.
    """
    linked = link_texts(docs.select("doc_id", "text"), width, similarity)
    keep = linked.filter("n_shingles = 0 OR doc_id <=> component_id")
    alone = keep.groupBy("group", F.when(F.col("n_shingles") == 0, F.col("key")).alias("_own")).agg(F.min("key").alias("_key"))
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    kept = keyed.join(alone.select("_key"), "_key", "left_semi")
    return kept.dropDuplicates(["_key"]).drop("_key")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus: three-word shingles, 90 percent alike."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return link_texts(docs, 3, 90).drop("key", "group")
