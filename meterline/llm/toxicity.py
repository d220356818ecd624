"""Toxicity of texts: a support vector machine on words, with a kernel that counts shared subsequences.

Two words are alike as far as they share subsequences of three letters; letters between them
weigh a match down but do not undo it.  So a word still matches when letters were inserted,
when signs or blanks stand between its letters, or when it is inflected.

Landmark words span the space in which the machine is trained (the Nyström method): a word's
features are its kernel values with the landmarks, made orthonormal.  As the kernel is a sum
over subsequences, the finished machine is one too: a table with a weight for each hashed
subsequence, which scores a text in one pass.

Labels belong to whole texts, the machine to words.  A toxic text only has to hold one toxic
word, its witness; no word of a clean text may be toxic.  Training starts from words that are
much more frequent in toxic texts and then takes the witnesses that the last machine finds:
in toxic texts as what to catch, in clean ones as what to spare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.tables import read, settle
from meterline.llm.words import mix, text_batches

# Most labelled texts to learn from; every fifth of them sets the scale of the scores instead.
LABELLED, SCALE_PART = 20_000, 5
# Landmarks of either kind, words of either kind taken from one look at the texts, and trainings.
LANDMARKS, WORDS, TRAININGS = 300, 8000, 4
# Distances from letter to letter within a subsequence, and what each letter passed over leaves of its weight.
STEPS, DECAY = ((1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1)), 0.6
# Hashed subsequences, characters handled at a time, and the cost of errors against a wide margin.
BUCKETS, BLOCK_CHARS, COST = 1 << 18, 1 << 19, 1000.0

_BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(1 << 16)])


def spell(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of ``texts`` in lower case, the number of each one's word, and each text's first word.

    A word starts with a blank.  Signs and digits are left out, and so are blanks between single
    letters, so that words written with gaps are words again.
    """
    lower = [text.lower() for text in texts]
    codes = np.frombuffer((" " + " ".join(lower) + "  ").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0] + [len(text) + 1 for text in lower])
    blank = np.isin(codes, _BLANKS)
    kept = blank | _letters()[np.minimum(codes, (1 << 16) - 1)]
    fixed = np.zeros(len(codes), bool)
    fixed[starts] = True
    codes, blank, fixed = codes[kept], blank[kept], fixed[kept]
    lone = np.zeros(len(codes), bool)
    lone[2:-2] = blank[2:-2] & blank[:-4] & ~blank[1:-3] & ~blank[3:-1] & blank[4:] & ~fixed[2:-2]
    codes, blank, fixed = codes[~lone], blank[~lone], fixed[~lone]
    word = np.cumsum(blank) - 1
    return np.where(blank, 32, codes), word, word[fixed]


def subsequences(codes: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, float, np.ndarray]]:
    """Subsequences of three letters, by distance: their buckets, their weight and their words.

    The blanks before and after a word count as letters at its ends.
    """
    letters, blank = mix(codes), codes == 32
    for first, second in STEPS:
        n = max(0, len(codes) - first - second)
        middle, last = slice(first, first + n), slice(first + second, None)
        inside = (word[last] == word[:n]) | ((word[last] == word[:n] + 1) & blank[last])
        at = np.flatnonzero(inside & ~blank[middle])
        hashed = letters[at] * np.uint64(3) + letters[at + first] * np.uint64(5) + letters[at + first + second] * np.uint64(7)
        yield (mix(hashed) % np.uint64(BUCKETS)).astype(np.int64), DECAY ** (first + second - 2), word[at + first]


@dataclass
class Machine:
    """Weights of subsequences, the offset of a word's value, and how values become scores."""

    weights: np.ndarray
    offset: float
    slope: float = 1.0
    level: float = 0.0

    def values(self, codes: np.ndarray, word: np.ndarray) -> np.ndarray:
        """How toxic each word is: 1 or more for sure, -1 or less for sure not."""
        total, square = np.zeros(int(word[-1]) + 1), np.zeros(int(word[-1]) + 1)
        for buckets, weight, owner in subsequences(codes, word):
            total += np.bincount(owner, self.weights[buckets] * weight, len(total))
            square += np.bincount(owner, minlength=len(total)) * weight**2
        return np.where(square > 0, total / np.sqrt(np.maximum(square, 1e-9)) + self.offset, -1.0)

    def witness(self, text: str) -> tuple[float, str]:
        """The most toxic word of ``text`` and its value; -1 for a text without words."""
        best = (-1.0, "")
        for part in _parts(text):
            codes, word, _ = spell([part])
            values = self.values(codes, word)
            found = int(values.argmax())
            if values[found] > best[0] or not best[1]:
                letters = codes[(word == found) & (codes != 32)]
                best = (float(values[found]), letters.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass"))
        return best

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * values + self.level, -500, 500)))


def _parts(text: str) -> Iterator[str]:
    """``text`` in parts of about ``BLOCK_CHARS``, cut at blanks."""
    start = 0
    while len(text) - start > BLOCK_CHARS:
        end = start + BLOCK_CHARS
        while end < len(text) and ord(text[end]) not in _BLANKS:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def _features(words: list[str], column: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of unit length with the weight of each subsequence that has a ``column``, for some words at a time."""
    for start in range(0, len(words), 500):
        some = words[start : start + 500]
        codes, word, first = spell(some)
        rows, square = np.zeros((len(some), int(column.max()) + 1), np.float32), np.zeros(len(some))
        for buckets, weight, owner in subsequences(codes, word):
            row = np.searchsorted(first, owner, "right") - 1
            square += np.bincount(row, minlength=len(some))[: len(some)] * weight**2
            known = column[buckets] >= 0
            np.add.at(rows, (row[known], column[buckets[known]]), weight)
        yield rows / np.sqrt(np.maximum(square, 1e-9))[:, None]


def train(toxic: dict[str, float], clean: dict[str, float]) -> Machine:
    """The machine that tells ``toxic`` from ``clean`` words, each with the number of texts it stands for."""
    ranked = sorted(toxic, key=lambda w: (-toxic[w], w)), sorted(clean, key=lambda w: (-clean[w], w))
    # Half of the clean landmarks are the most frequent words, the rest spread over all others.
    rest = ranked[1][LANDMARKS // 2 :]
    landmarks = ranked[0][:LANDMARKS] + ranked[1][: LANDMARKS // 2] + rest[:: max(1, 2 * len(rest) // LANDMARKS)]
    codes, word, _ = spell(landmarks)
    used = np.unique(np.concatenate([buckets for buckets, _, _ in subsequences(codes, word)]))
    column = np.full(BUCKETS, -1)
    column[used] = np.arange(len(used))
    known = np.concatenate(list(_features(landmarks, column)))
    sizes, axes = np.linalg.eigh((known @ known.T).astype(np.float64))
    strong = sizes > 1e-6 * sizes[-1]
    basis = known.T @ (axes[:, strong] / np.sqrt(sizes[strong]))

    words = ranked[0] + ranked[1]
    rows = np.concatenate([np.c_[f @ basis, np.ones(len(f))] for f in _features(words, column)])
    sign = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    cost = np.sqrt([*(toxic[w] for w in ranked[0]), *(clean[w] for w in ranked[1])])
    for side in (sign > 0, sign < 0):
        cost[side] *= COST / cost[side].sum()
    weights, ridge = np.zeros(rows.shape[1]), np.r_[np.ones(rows.shape[1] - 1), 0.01]
    for _ in range(50):
        short = 1 - sign * (rows @ weights)
        wrong = short > 0
        slope = ridge * weights - 2 * rows[wrong].T @ (cost * sign * short)[wrong]
        step = np.linalg.solve(np.diag(ridge) + 2 * (rows[wrong] * cost[wrong, None]).T @ rows[wrong], slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    table = np.zeros(BUCKETS, np.float32)
    table[used] = basis @ weights[:-1]
    return Machine(table, float(weights[-1]))


def _scale(machine: Machine, values: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> None:
    """Fit the slope and level that turn values of texts into the chance of a toxic label."""
    total = np.array([(counts * (toxic == 0)).sum(), (counts * (toxic == 1)).sum()])
    # Targets a little inside 0 and 1 keep the slope finite where values separate the labels.
    target = np.where(toxic == 1, (total[1] + 1) / (total[1] + 2), 1 / (total[0] + 2))
    x, fit = np.c_[values, np.ones(len(values))], np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        bend = (x * (counts * chance * (1 - chance))[:, None]).T @ x + np.eye(2) * 1e-3
        step = np.linalg.solve(bend, x.T @ (counts * (chance - target)) + fit * 1e-3)
        fit -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    machine.slope, machine.level = float(max(fit[0], 1e-3)), float(fit[1])


def learn(docs: DataFrame, labels: DataFrame) -> Machine | float:
    """The machine for the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks.

    Learns from at most ``LABELLED`` labelled texts, drawn by a hash of their id.  Rows without
    id, text or label do not count; of several labels for an id the toxic one does.  Where all
    labels are alike, or no word sets toxic texts apart, the share of toxic texts stands in for a machine.
    """
    marks = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    draw = F.pmod(F.xxhash64(F.lit("toxic"), "doc_id"), F.lit(1 << 30))
    share = min(1.0, LABELLED / max(1, marks.count()))
    drawn = marks.filter(draw < int(share * (1 << 30))).withColumn("scales", draw % SCALE_PART == 0)
    texts = settle(docs.select("doc_id", "text").filter("text IS NOT NULL").join(drawn, "doc_id").select("text", "toxic", "scales").repartition(F.xxhash64("text")))
    taught = texts.filter("NOT scales").select("text", "toxic")
    total = {row["toxic"]: row["count"] for row in taught.groupBy("toxic").count().collect()}
    if not total.get(1) or not total.get(0):
        return float(bool(total.get(1)))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BLOCK_CHARS):
            found = []
            for text in batch.column("text").to_pylist():
                letters = np.concatenate([spell([part])[0] for part in _parts(text)])
                found.append(sorted(set(letters.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").split())))
            marks = np.repeat(batch.column("toxic").to_numpy(), [len(own) for own in found]).astype(np.int64)
            yield pa.record_batch([pa.array([word for own in found for word in own], pa.string()), pa.array(marks)], ["word", "toxic"])

    held = taught.mapInArrow(words, "word string, toxic long").groupBy("word")
    held = settle(held.agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")))
    rate = total[1] / (total[0] + total[1])
    excess = (F.col("bad") - F.col("all") * rate) / F.sqrt(F.col("all") * rate * (1 - rate) + 1)
    suspects = held.filter((excess > 4) & (F.col("bad") * 2 > F.col("all"))).orderBy(excess.desc(), "word").limit(WORDS // 8)
    toxic = {row["word"]: row["bad"] for row in suspects.collect()}
    if not toxic:
        return rate
    spared = held.filter("bad < all").withColumn("clean", F.col("all") - F.col("bad"))
    usual = spared.orderBy(F.desc("clean"), "word").limit(WORDS // 8).collect()
    spread = spared.orderBy(F.xxhash64("word"), "word").limit(WORDS).collect()
    clean = {row["word"]: 1.0 for row in spread} | {row["word"]: float(row["clean"]) for row in usual}

    machine = train(toxic, {w: n for w, n in clean.items() if w not in toxic})
    for _ in range(TRAININGS - 1):
        found = witnesses(taught, machine).groupBy("word", "toxic").count().join(held, "word")
        caught = found.filter("toxic = 1 AND bad * 2 > all").orderBy(F.desc("count"), "word").limit(WORDS).collect()
        wronged = found.filter("toxic = 0").orderBy(F.desc("count"), "word").limit(WORDS).collect()
        toxic = {row["word"]: row["count"] for row in caught} or toxic
        for row in wronged:
            clean[row["word"]] = clean.get(row["word"], 0.0) + row["count"]
        machine = train(toxic, {w: n for w, n in clean.items() if w not in toxic})
    seen = witnesses(texts.filter("scales").select("text", "toxic"), machine).groupBy(F.round("value", 2).alias("value"), "toxic").count().toPandas()
    if len(seen):
        _scale(machine, seen["value"].to_numpy(), seen["toxic"].to_numpy(), seen["count"].to_numpy())
    return machine


def witnesses(texts: DataFrame, machine: Machine) -> DataFrame:
    """The most toxic word of every text, its value, and the text's label."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BLOCK_CHARS):
            values, words = zip(*(machine.witness(text) for text in batch.column("text").to_pylist()), strict=True)
            yield pa.record_batch([pa.array(words), pa.array(values), batch.column("toxic").cast(pa.int64())], ["word", "value", "toxic"])

    return texts.mapInArrow(find, "word string, value double, toxic long")


def score_texts(docs: DataFrame, machine: Machine | float) -> DataFrame:
    """``docs`` with ``score``, the chance of a toxic label, and ``predicted``, whether it is even or better.

    A text without letters, or a missing one, scores as one whose words are all surely clean.
    Columns already named like the new ones are replaced.
    """
    docs = docs.drop("score", "predicted")
    if isinstance(machine, float):
        return docs.withColumn("score", F.lit(machine)).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BLOCK_CHARS):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            if len(texts) == 1:
                values = np.array([machine.witness(texts[0])[0]])
            else:
                codes, word, first = spell(texts)
                values = np.maximum.reduceat(machine.values(codes, word), first[:-1])
            scores = machine.score(values)
            yield pa.record_batch([*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], [*batch.schema.names, "score", "predicted"])

    added = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return docs.mapInArrow(score, T.StructType([*docs.schema, *added]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four in five."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    scored = score_texts(docs, learn(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
