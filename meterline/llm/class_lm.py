"""Brown class-based bigram model: words in classes, found by exchange clustering.

The probability of a word is that of its class after the previous word's class, times that
of the word in its class.  The most frequent words are clustered first, one by one, together
with groups of words that share their last two bytes, which carry the language and the word
form.  Then every other training word leaves its group for the class that its own neighbours
ask for; only words that training lacks take the class of their group.  Words, counts and classes
stay in a distributed table; only class counts and the most frequent words reach every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.tables import read, settle
from meterline.llm.words import text_batches, word_hashes

# Words clustered first, groups of word endings, and classes they are put into.
CLUSTERED, ENDINGS, CLASSES = 500, 251, 32
# Passes of the exchange over all types, at most.
EXCHANGES = 8
# Most frequent words whose counts every task holds; the rest are joined.
KNOWN_BY_HEART = 65_536
# Words counted in a task before it hands on their counts.
COUNTED_AT_ONCE = 2_000_000
# Weight of the class frequencies that smooth the transitions.
PRIOR = 5.0
# Words moved to their classes at a time; bounds the memory of their neighbours' counts.
MOVED_AT_ONCE = 2048

# Stands for the end of a text; no hash of a word is reserved, so a fixed one is used.
END = np.uint64(0x5E6D_0F7E_87A1_1235)


def _with_ends(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of ``texts`` (words, then one end each), the ends' type -1 among word endings, and their texts."""
    hashes, endings, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(texts)), counts + 1)
    return np.insert(hashes, ends, END), np.insert(endings % ENDINGS, ends, -1), owner


def count_words(docs: DataFrame) -> DataFrame:
    """Tokens of all texts: ``word`` (hash), ``ending`` (-1 for the end of a text) and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            words, endings, n = (np.concatenate(x) for x in zip(*held))
            found, at, back = np.unique(words, return_index=True, return_inverse=True)
            return found, endings[at], np.bincount(back, n, len(found)).astype(np.int64)

        def out(words, endings, n):
            return pa.record_batch([pa.array(words.view(np.int64)), pa.array(endings), pa.array(n)], ["word", "ending", "n"])

        for part in text_batches(batches):
            words, endings, _ = _with_ends(part.column("text").to_pylist())
            held.append((words, endings, np.ones(len(words), np.int64)))
            if sum(len(x[0]) for x in held) > COUNTED_AT_ONCE:
                held = [merged()]
                if len(held[0][0]) > COUNTED_AT_ONCE // 2:
                    yield out(*held.pop())
        if held:
            yield out(*merged())

    counted = docs.select("text").mapInArrow(count, "word long, ending long, n long")
    return counted.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


def _type_finder(clustered: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Types of tokens: 0 for an end, then the word endings, then the ``clustered`` (sorted) words."""

    def types(words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(clustered):
            return endings + 1
        at = np.minimum(np.searchsorted(clustered, words), len(clustered) - 1)
        return np.where((clustered[at] == words) & (endings >= 0), at + ENDINGS + 1, endings + 1)

    return types


def count_pairs(docs: DataFrame, clustered: np.ndarray) -> np.ndarray:
    """How often each type follows each other type in the texts, as a square matrix."""
    size, types = len(clustered) + ENDINGS + 1, _type_finder(clustered)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for part in text_batches(batches):
            words, endings, _ = _with_ends(part.column("text").to_pylist())
            kinds = types(words, endings)
            total += np.bincount(np.insert(kinds[:-1], 0, 0) * size + kinds, minlength=size * size)
        cells = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cells.astype(np.int32)), pa.array(total[cells])], ["cell", "n"])

    counted = docs.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = counted.toArrow()
    matrix = np.zeros(size * size)
    matrix[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return matrix.reshape(size, size)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, passes: int = EXCHANGES) -> np.ndarray:
    """A class for each type, so that classes predict the next class best.

    Types start dealt over the classes by frequency.  Each in turn moves to the class that
    gives the largest sum of ``n log n`` over class pairs, less that over classes, until a
    pass moves none.  Type 0, the end of a text, keeps class 0 to itself.
    """
    size, classes = len(pairs), max(2, classes)
    weight = pairs.sum(0) + pairs.sum(1)
    label = np.zeros(size, np.int64)
    label[1:][np.argsort(-weight[1:], kind="stable")] = np.arange(size - 1) % (classes - 1) + 1
    member = np.eye(classes)[label]
    joint = member.T @ pairs @ member

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(passes):
        moved = 0
        for t in np.argsort(-weight[1:], kind="stable") + 1:
            if not weight[t]:
                continue
            old, own = label[t], pairs[t, t]
            member[t] = 0
            after, before = pairs[t] @ member, pairs[:, t] @ member
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= own
            rows, columns = joint.sum(1) + before, joint.sum(0) + after
            diagonal = np.diagonal(joint)
            score = (gain(joint + after) - gain(joint)).sum(1) + (gain(joint.T + before) - gain(joint.T)).sum(1)
            score += gain(diagonal + after + before + own) - gain(diagonal + after) - gain(diagonal + before) + gain(diagonal)
            score -= gain(rows + after.sum() + own) - gain(rows) + gain(columns + before.sum() + own) - gain(columns)
            score[0] = -np.inf
            new = int(np.argmax(score))
            if score[new] <= score[old] + 1e-9:
                new = old
            member[t, new] = 1
            label[t] = new
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += own
            moved += new != old
        if not moved:
            break
    return label


def count_neighbours(docs: DataFrame, types: Callable[[np.ndarray, np.ndarray], np.ndarray], label: np.ndarray) -> DataFrame:
    """For each word, how often it stands between each two classes (``cells``: first times ``CLASSES`` plus second, and ``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_batches(batches):
            words, endings, _ = _with_ends(part.column("text").to_pylist())
            classes = label[types(words, endings)]
            cells = np.insert(classes[:-1], 0, 0) * CLASSES + np.append(classes[1:], 0)
            inner = np.flatnonzero(endings >= 0)
            inner = inner[np.lexsort((cells[inner], words[inner]))]
            w, c = words[inner], cells[inner]
            first = np.flatnonzero(np.append(True, (w[1:] != w[:-1]) | (c[1:] != c[:-1]))[: len(w)])
            columns = [w[first].view(np.int64), endings[inner][first].astype(np.int32), c[first].astype(np.int32), np.diff(np.append(first, len(w)))]
            yield pa.record_batch([pa.array(x) for x in columns], ["word", "ending", "cell", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, ending int, cell int, n long")
    cells = counted.repartition("word").groupBy("word", "cell").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))
    return cells.groupBy("word").agg(F.max("ending").alias("ending"), F.collect_list(F.struct("cell", "n")).alias("cells"))


def best_classes(before: np.ndarray, after: np.ndarray, old: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """The class that each word moves to by the criterion of ``exchange_classes``, all others staying.

    ``before`` and ``after`` count the classes of each word's neighbours, ``old`` is its class and
    ``joint`` counts class pairs with it there.
    """

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    score = np.zeros(before.shape)
    for own, other, pairs in ((after, before, joint), (before, after, joint.T)):
        word, near = np.nonzero(own)
        n = own[word, near]
        left = pairs.T[near]
        left[np.arange(len(word)), old[word]] -= n
        same = near == old[word]
        left[same] -= other[word[same]]
        left = np.maximum(left, 0)
        total = np.tile(pairs.sum(1), (len(own), 1))
        total[np.arange(len(own)), old] -= own.sum(1)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        score[word[first]] += np.add.reduceat(gain(left + n[:, None]) - gain(left), first)
        score -= gain(total + own.sum(1)[:, None]) - gain(total)
    score[:, 0] = -np.inf
    return np.argmax(score, 1)


def classify_words(docs: DataFrame, clustered: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """Every word of ``docs`` with its count ``n`` and ``class``, and the classes of all types."""
    types, pairs = _type_finder(clustered), count_pairs(docs, clustered)
    label = exchange_classes(pairs)
    member = np.eye(CLASSES)[label]
    joint = member.T @ pairs @ member

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(start, MOVED_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, MOVED_AT_ONCE)):
            lists = part.column("cells")
            owner = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            cell, n = (x.to_numpy() for x in lists.flatten().flatten())
            size = part.num_rows * CLASSES
            before = np.bincount(owner * CLASSES + cell // CLASSES, n, size).reshape(-1, CLASSES)
            after = np.bincount(owner * CLASSES + cell % CLASSES, n, size).reshape(-1, CLASSES)
            kinds = types(part.column("word").to_numpy().view(np.uint64), part.column("ending").to_numpy())
            new = best_classes(before, after, label[kinds], joint)
            new = np.where(kinds > ENDINGS, label[kinds], new)
            yield pa.record_batch([part.column("word"), pa.array(after.sum(1).astype(np.int64)), pa.array(new.astype(np.int32))], ["word", "n", "class"])

    return settle(count_neighbours(docs, types, label).mapInArrow(assign, "word long, n long, class int")), label


class Lexicon:
    """Counts and classes of all training words, the most frequent ones known in every task."""

    def __init__(self, words: DataFrame, ends: int, types: Callable[[np.ndarray, np.ndarray], np.ndarray], label: np.ndarray):
        """``ends`` counts the training texts; ``types`` and ``label`` give the class of a word not in ``words``."""
        self.words, self.types, self.label = words, types, label
        top = words.orderBy(F.desc("n"), "word").limit(KNOWN_BY_HEART).toArrow()
        heart = np.append(top.column("word").to_numpy().view(np.uint64), END)
        order = np.argsort(heart)
        self.heart = heart[order]
        self.log = np.log10(np.append(top.column("n").to_numpy(), ends)[order] + 1.0)
        self.classes = np.append(top.column("class").to_numpy(), 0)[order]

    def read(self, docs: DataFrame) -> DataFrame:
        """Each row of ``docs``: its columns but ``text`` (``given``), and its text's tokens.

        ``classes`` has a byte for each token, to be replaced where ``found`` (position times
        ``CLASSES`` plus class) says so; ``n_known`` counts the tokens seen in training, and
        ``counted`` sums the logarithms of their counts plus one.
        """
        heart, log, heart_classes, types, label = self.heart, self.log, self.classes, self.types, self.label
        kept = [c for c in docs.columns if c != "text"]

        def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            row = TaskContext.get().partitionId() << 40
            for part in text_batches(batches):
                texts = part.num_rows
                words, endings, owner = _with_ends(part.column("text").to_pylist())
                at = np.minimum(np.searchsorted(heart, words), len(heart) - 1)
                sure = heart[at] == words
                classes = np.where(sure, heart_classes[at], label[types(words, endings)]).astype(np.uint8).tobytes()
                counted = np.where(sure, log[at], 0.0)
                ends = np.cumsum(np.bincount(owner, minlength=texts))
                starts = np.append(0, ends[:-1])
                facts = pa.StructArray.from_arrays(
                    [
                        pa.array([classes[a:b] for a, b in zip(starts, ends)], pa.binary()),
                        pa.array(np.bincount(owner, sure & (counted > 0), texts).astype(np.int64)),
                        pa.array(np.bincount(owner, counted, texts)),
                    ],
                    ["classes", "known", "counted"],
                )
                rows = np.arange(row, row + texts)
                given = pa.StructArray.from_arrays([part.column(c) for c in kept], kept)
                names = ["row", "word", "at", "facts", "given"]
                # The row itself joins no word; a spread-out key keeps these rows from one task.
                yield pa.record_batch([pa.array(rows), pa.array(rows * 0x1E3779B97F4A7C15), pa.nulls(texts, pa.int64()), facts, given], names)
                rare = np.flatnonzero(~sure)
                places = [rows[owner[rare]], words[rare].view(np.int64), rare - starts[owner[rare]]]
                yield pa.record_batch([*map(pa.array, places), pa.nulls(len(rare), facts.type), pa.nulls(len(rare), given.type)], names)
                row += texts

        given = docs.select(*kept).schema.simpleString()
        met = docs.mapInArrow(tokens, f"row long, word long, at long, facts struct<classes:binary,known:long,counted:double>, given {given}")
        met = met.join(self.words, "word", "left").filter("n IS NOT NULL OR at IS NULL")
        read = met.groupBy("row").agg(
            F.collect_list(F.col("at") * CLASSES + F.col("class")).alias("found"),
            F.coalesce(F.sum(F.when(F.col("at").isNotNull(), F.log10(F.col("n") + 1))), F.lit(0.0)).alias("rare"),
            F.first("facts", ignorenulls=True).alias("facts"),
            F.first("given", ignorenulls=True).alias("given"),
        )
        known, counted = F.col("facts.known") + F.size("found"), F.col("facts.counted") + F.col("rare")
        return read.select("given", "facts.classes", "found", known.alias("n_known"), counted.alias("counted"))


def _steps(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of the tokens in rows of ``Lexicon.read``, those before them (an end before the first), and how many each row has."""
    texts, found = part.column("classes").to_pylist(), part.column("found")
    sizes = np.array([len(x) for x in texts])
    classes = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    starts = np.repeat(np.cumsum(sizes) - sizes, found.value_lengths().to_numpy())
    places = found.flatten().to_numpy()
    classes[starts + places // CLASSES] = places % CLASSES
    return classes, np.insert(classes[:-1], 0, 0), sizes


def count_steps(read: DataFrame) -> np.ndarray:
    """How often each class follows each other one, as a square matrix."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for part in batches:
            if part.num_rows:
                classes, before, _ = _steps(part)
                total += np.bincount(before * CLASSES + classes, minlength=len(total))
        yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["cell", "n"])

    steps = read.select("classes", "found").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    joint = np.zeros(CLASSES * CLASSES)
    joint[steps.column("cell").to_numpy()] = steps.column("n").to_numpy()
    return joint.reshape(CLASSES, CLASSES)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts of ``docs`` under the model learned from ``training``.

    Returns the columns of ``docs`` but ``text``, with ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one word
    frequencies), ``score`` (the class model) and ``perplexity``.  A word that training
    lacks counts as one more word of its ending's class.  A missing text scores as an
    empty one; with no training text at all every word is unknown.  Repeated rows are
    scored each on its own.  Existing columns of those names are replaced.
    """
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
    vocabulary = settle(count_words(training))
    top = vocabulary.filter("ending >= 0").orderBy(F.desc("n"), "word").limit(CLUSTERED).toArrow()
    ends = sum(r["n"] for r in vocabulary.filter("ending < 0").collect())
    clustered = np.sort(top.column("word").to_numpy().view(np.uint64))
    words, label = classify_words(training, clustered)
    lexicon = Lexicon(words, ends, _type_finder(clustered), label)

    # Tokens and distinct words of each class; the end of a text has class 0 to itself.
    class_n, class_v = np.zeros(CLASSES), np.zeros(CLASSES)
    class_n[0], class_v[0] = ends, ends > 0
    for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        class_n[r["class"]], class_v[r["class"]] = r["n"], r["v"]
    train_tokens = int(class_n.sum())
    emission, base_step = -np.log10(class_n + class_v + 1), np.log10(class_n.sum() + class_v.sum() + 1)
    joint = count_steps(lexicon.read(training.select("text", F.lit(True).alias("kept"))))
    frequency = (joint.sum(0) + 1) / (joint.sum() + CLASSES)
    step = np.log10((joint + PRIOR * frequency) / (joint.sum(1, keepdims=True) + PRIOR)) + emission

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if part.num_rows:
                classes, before, sizes = _steps(part)
                counted = part.column("counted").to_numpy()
                sums = np.add.reduceat(step[before, classes], np.cumsum(sizes) - sizes)
                columns = [part.column("given"), pa.array(sizes), part.column("n_known"), pa.array(counted - sizes * base_step), pa.array(counted + sums)]
                yield pa.record_batch(columns, ["given", "n_tokens", "n_known", "base_score", "score"])

    read = lexicon.read(docs)
    given = read.schema["given"].dataType.simpleString()
    scored = read.mapInArrow(score, f"given {given}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        *(F.col("given").getField(c).alias(c) for c in docs.columns if c != "text"),
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of the corpus, one id in seven held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read(spark, tables_dir, "documents").select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return score_texts(docs, docs.filter("NOT held_out"))
