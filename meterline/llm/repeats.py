"""Remove every byte inside a passage that occurs more than once, by bucket refinement.

A repeat is a string of ``WINDOW`` bytes that starts in two places.  As when a suffix array is
built by bucket pointers, strings are first put into buckets by a short prefix, here the
least of their inner strings of ``GRAM`` bytes, and only buckets with several members are refined,
by identifiers that were computed at later offsets: the identifier of a long string comes
from those of its halves.  Neighbouring strings with the same inner string form a run, which is
kept or removed as a whole if the bucket allows it, so that few positions are ever sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.tables import read, settle
from meterline.llm.words import BLOCK_BYTES

# Bytes of a repeated string, of the inner strings that sort them first, and strings in a step.
WINDOW, GRAM, STEP = 200, 64, 16


def identifiers(codes: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Identifiers of the strings of each length (8 or more, ascending) that start at every position.

    Eight bytes identify themselves.  Twice the length is identified by the buckets at a position
    and at the offset where its second half starts; other lengths by two overlapping parts.
    """
    held, size, out = np.lib.stride_tricks.sliding_window_view(codes, 8).copy().view("<u8").ravel(), 8, []
    for length in lengths:
        while size * 2 <= length:
            held, size = _pair(held, size), size * 2
        out.append(held if size == length else _pair(held, length - size))
    return out


def _pair(held: np.ndarray, offset: int) -> np.ndarray:
    first, second = held[: len(held) - offset], held[offset:]
    x = first * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x += second
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each position on."""
    count = len(values) - width + 1
    filled = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(filled, 1).ravel()
    back = np.minimum.accumulate(filled[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def _whole(strings: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Identifiers of stretches of ``count`` neighbouring strings, which overlap, from their ends."""
    ends = np.stack((strings[first], strings[first + count - 1] + count.astype(np.uint64)), 1)
    return _pair(ends.ravel(), 1)[::2]


def find_runs(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of strings with the same least inner string: that one, the run, its start and length."""
    for start in range(0, len(text) - WINDOW + 1, BLOCK_BYTES):
        codes = np.frombuffer(text, np.uint8, min(BLOCK_BYTES + WINDOW - 1, len(text) - start), start)
        inner, strings = identifiers(codes, GRAM, WINDOW)
        least = _least(inner, WINDOW - GRAM + 1)
        # A run ends where the inner string changes or, in text that repeats itself, comes again.
        first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (inner[: len(least) - 1] == least[:-1])))
        count = np.diff(np.append(first, len(least)))
        yield least[first], _whole(strings, first, count), first + start, count


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` whole numbers up from each of ``starts``, one after the other."""
    return np.arange(int(counts.sum())) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _joined(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all ``runs``, where each starts, and how many strings each has."""
    data = [x.as_buffer() for x in runs]
    sizes = np.array([x.size for x in data])
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum(sizes) - sizes, sizes - WINDOW + 1


def _steps(runs: pa.Array) -> tuple[np.ndarray, ...]:
    """The strings of ``runs`` in steps: what all strings of a step have in common, the step, its run, start and length."""
    codes, starts, counts = _joined(runs)
    inner, common, strings = identifiers(codes, GRAM, WINDOW - STEP + 1, WINDOW)
    anchor = inner[starts[:, None] + np.arange(WINDOW - GRAM + 1)].argmin(1)
    # Steps are counted from the inner string, so that equal text is cut alike in every run.
    run, at = np.repeat(np.arange(len(starts)), counts), _spread(np.zeros_like(starts), counts)
    number = (anchor[run] - at) // STEP
    first = np.flatnonzero(np.append(True, (number[1:] != number[:-1]) | (run[1:] != run[:-1])))
    size, run, at, number = np.diff(np.append(first, len(at))), run[first], at[first], number[first]
    return common[starts[run] + anchor[run] - number * STEP], _whole(strings, starts[run] + at, size), run, at, size


def _buckets(items: DataFrame) -> DataFrame:
    """``bucket`` values with several ``items``, and whether these differ (``open``)."""
    sizes = items.groupBy("bucket").agg(F.count("*").alias("_n"), F.min("whole").alias("_lo"), F.max("whole").alias("_hi"))
    # Settled, so that a join with it can split the rows of one very large bucket over tasks.
    return settle(sizes.filter("_n > 1").select("bucket", (F.col("_lo") < F.col("_hi")).alias("open")))


def repeated_spans(keyed: DataFrame) -> DataFrame:
    """Byte ranges (``first`` to before ``last``) of repeats, by ``key``, in ``keyed`` (``key``, ``text``)."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, keys = [], []
            for key, text in zip(batch.column("key").to_numpy(), batch.column("text").to_pylist()):
                for run in find_runs((text or "").encode("utf-8", "surrogatepass")):
                    found.append(run)
                    keys.append(np.full(len(run[0]), key))
            if found:
                bucket, whole, start, count = (np.concatenate(x) for x in zip(*found))
                columns = [bucket.view(np.int64), whole.view(np.int64), np.concatenate(keys), start, count.astype(np.int32)]
                yield pa.record_batch([pa.array(x) for x in columns], ["bucket", "whole", "key", "start", "strings"])

    every = keyed.mapInArrow(runs, "bucket long, whole long, key long, start long, strings int")
    found = settle(every.join(_buckets(every), "bucket").drop("bucket"))
    span = [F.col("start").alias("first"), (F.col("start") + F.col("strings") + WINDOW - 1).alias("last")]
    alike = found.filter("NOT open").select("key", *span)

    # Buckets whose runs differ: one text for each different run, cut into steps.
    kinds = found.filter("open").groupBy("whole").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "strings")).alias("one")
    )
    kinds = settle(kinds)
    places = kinds.groupBy("one.key").agg(F.collect_list(F.struct("one.start", "one.strings", "whole")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, parts = [], []
            for text, wanted in zip(batch.column("text"), batch.column("runs").to_pylist()):
                data = text.as_buffer()
                names += [r["whole"] for r in wanted]
                parts += [data[r["start"] : r["start"] + r["strings"] + WINDOW - 1].to_pybytes() for r in wanted]
            yield pa.record_batch([pa.array(names, pa.int64()), pa.array(parts, pa.binary())], ["run", "bytes"])

    texts = settle(keyed.join(places, "key").select("text", "runs").mapInArrow(cut, "run long, bytes binary").dropDuplicates(["run"]))

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                bucket, whole, run, first, count = _steps(part.column("bytes"))
                columns = [bucket.view(np.int64), whole.view(np.int64), part.column("run").to_numpy()[run]]
                columns += [first.astype(np.int32), count.astype(np.int32)]
                yield pa.record_batch([pa.array(x) for x in columns], ["bucket", "whole", "run", "at", "strings"])

    stepped = texts.mapInArrow(steps, "bucket long, whole long, run long, at int, strings int")
    met = settle(stepped.join(_buckets(stepped), "bucket").select("run", "at", "strings", "open"))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                codes, starts, _ = _joined(part.column("bytes"))
                steps = part.column("steps").flatten()
                run = np.repeat(np.arange(part.num_rows), [len(x) for x in part.column("steps")])
                first, count = (steps.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                at, run = _spread(first, count), np.repeat(run, count)
                strings = identifiers(codes, WINDOW)[0][starts[run] + at]
                columns = [strings.view(np.int64), part.column("run").to_numpy()[run], at.astype(np.int32)]
                yield pa.record_batch([pa.array(x) for x in columns], ["bucket", "run", "at"])

    left = met.filter("open").groupBy("run").agg(F.collect_list(F.struct("at", "strings")).alias("steps"))
    strings = texts.join(left, "run").mapInArrow(single, "bucket long, run long, at int")
    twice = settle(strings.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket"))
    inside = (
        met.filter("NOT open").select("run", "at", "strings")
        .unionByName(strings.join(twice, "bucket").select("run", "at", F.lit(1).alias("strings")))
        .groupBy("run").agg(F.collect_list(F.struct("at", "strings")).alias("parts"))
    )
    # A run that occurs twice is a repeat from end to end; in others, what was found inside.
    # Settled, so that the join can split the copies of a very common run over tasks.
    known = kinds.select("whole", "n").join(inside, F.col("whole") == F.col("run"), "left")
    known = settle(known.filter("n > 1 OR parts IS NOT NULL").drop("run"))
    everything = F.array(F.struct(F.lit(0).alias("at"), F.col("strings").alias("strings")))
    parts = F.when(F.col("n") > 1, everything).otherwise(F.col("parts"))
    differ = found.filter("open").join(known, "whole").select("key", "start", F.explode(parts).alias("part"))
    first = F.col("start") + F.col("part.at")
    return alike.unionByName(differ.select("key", first.alias("first"), (first + F.col("part.strings") + WINDOW - 1).alias("last")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeat cut out of ``text``, and what was cut.

    Adds ``n_bytes`` (before), ``n_removed``, ``n_spans`` (removed stretches) and ``kept_sha256``
    (of the bytes left), in place of columns of those names.  Bytes of characters that a
    cut splits are dropped from ``text``, not from the checksum.  A missing text counts as
    empty and stays missing.  Repeated rows are repeats of each other.
    """
    added = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string"}
    docs = docs.drop(*added)
    key = F.xxhash64("doc_id", "text").alias("key")
    spans = repeated_spans(docs.select(key, "text"))
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    held = docs.select(key, "text", F.struct(*(c for c in docs.columns if c != "text")).alias("doc")).join(spans, "key", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans")):
                data, removed, stretches = (text or "").encode("utf-8", "surrogatepass"), 0, 0
                size = len(data)
                if spans.is_valid:
                    first, last = (spans.values.field(i).to_numpy() for i in (0, 1))
                    order = np.argsort(first, kind="stable")
                    first, reach = first[order], np.maximum.accumulate(last[order])
                    new = np.flatnonzero(np.append(True, first[1:] > reach[:-1]))
                    first, last = first[new], reach[np.append(new[1:], len(reach)) - 1]
                    removed, stretches = int((last - first).sum()), len(first)
                    data = b"".join(data[a:b] for a, b in zip([0, *last], [*first, size]))
                    text = data.decode("utf-8", "ignore")
                out.append((text, size, removed, stretches, hashlib.sha256(data).hexdigest()))
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            columns = [pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)]
            yield pa.record_batch([batch.column("doc"), *columns], ["doc", "text", *added])

    inner = held.select("doc").schema["doc"].dataType.simpleString()
    cut = held.drop("key").mapInArrow(remove, f"doc {inner}, text string, " + ", ".join(f"{c} {t}" for c, t in added.items()))
    return cut.select(*(F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns), *added)


def cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeats takes from every document of the corpus."""
    return remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
