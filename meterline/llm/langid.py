"""Language identification with error-correcting output codes.

Each language has a codeword.  For each bit, a binary classifier compares how common the
text's byte trigrams are in the languages with and without that bit.  Decoding picks the
language whose codeword the outputs miss least, where each classifier's loss counts by how
often it is right on that language.  A runner-up almost as near marks the answer as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.tables import read
from meterline.llm.words import stretch_sums, text_batches, with_context

# Hashed trigrams of the classifiers; ``UNDETERMINED`` is the answer without letters.
FEATURES = 1 << 15
UNDETERMINED = "und"
# Sharpness of the loss, and the lead over the runner-up below which an answer is ambiguous.
SHARPNESS, LEAST_LEAD = 4.0, 0.1
# Codeword bits summed over a block of text at a time, and losses held at a time, to bound memory.
BITS_AT_ONCE, LOSSES_AT_ONCE = 8, 1 << 22

_LETTER = regex.compile(r"\p{L}")


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language, far apart.

    Up to six languages get every way to split them in two; more get the best of many
    random codes of ten bits for each doubling of the number of languages.
    """
    if languages <= 6:
        splits = np.arange(1, 2 ** max(0, languages - 1))
        return ((splits[None, :] >> np.arange(languages)[:, None]) & 1) * 2 - 1
    rng, best, apart = np.random.default_rng(5), None, -1
    for _ in range(200):
        code = rng.integers(0, 2, (languages, int(np.ceil(10 * np.log2(languages))))) * 2 - 1
        code = code[:, np.abs(code.sum(0)) < languages]
        nearest = (code.shape[1] - (code @ code.T - np.diag(np.full(languages, 10**6)))).min() // 2
        if nearest > apart:
            best, apart = code, nearest
    return best


def _features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed trigrams of the lower-cased ``texts``, by stretch (see ``with_context``)."""
    for codes, owners, firsts, lasts in with_context([(t or "").lower().encode("utf-8", "surrogatepass") for t in texts], 2):
        grams = codes.astype(np.uint32)
        grams[2:] += (grams[1:-1] << np.uint32(8)) + (codes[:-2].astype(np.uint32) << np.uint32(16))
        yield (grams * np.uint32(2654435761)) >> np.uint32(17), owners, firsts, lasts


def trigram_counts(docs: DataFrame, languages: list[str]) -> np.ndarray:
    """How often each feature occurs in each language's texts."""
    number = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * FEATURES, np.int64)
        for part in text_batches(batches):
            spoken = np.array([number[x] for x in part.column("lang").to_pylist()])
            for grams, owners, firsts, lasts in _features(part.column("text").to_pylist()):
                place = np.repeat(spoken[owners] * FEATURES, lasts - firsts)
                inside = np.arange(len(place)) + np.repeat(firsts - np.cumsum(lasts - firsts) + (lasts - firsts), lasts - firsts)
                total += np.bincount(place + grams[inside], minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    cells = docs.select("lang", "text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(languages) * FEATURES)
    counts[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return counts.reshape(len(languages), FEATURES)


def bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """For each feature and bit, the log of how much more common it is where the bit is 1."""
    share = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * FEATURES)
    ones = (code > 0).astype(float)
    with_bit, without = share.T @ ones / ones.sum(0), share.T @ (1 - ones) / (1 - ones).sum(0)
    return np.log(with_bit / without).astype(np.float32)


def _outputs(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    """Mean weight of each text's trigrams, by bit."""
    sums, sizes = np.zeros((len(texts), weights.shape[1])), np.zeros(len(texts))
    for grams, owners, firsts, lasts in _features(texts):
        for bit in range(0, weights.shape[1], BITS_AT_ONCE):
            bits = slice(bit, bit + BITS_AT_ONCE)
            np.add.at(sums[:, bits], owners, stretch_sums(weights[:, bits][grams], firsts, lasts))
        np.add.at(sizes, owners, lasts - firsts)
    return sums / np.maximum(sizes, 1)[:, None]


def distances(outputs: np.ndarray, code: np.ndarray, trust: np.ndarray) -> np.ndarray:
    """The weighted loss of every codeword, for each row of classifier outputs."""
    rows = max(1, LOSSES_AT_ONCE // code.size)
    found = np.zeros((len(outputs), len(code)))
    for start in range(0, len(outputs), rows):
        some = slice(start, start + rows)
        found[some] = (np.logaddexp(0, -SHARPNESS * outputs[some, None, :] * code) * trust).sum(2)
    return found


def bit_accuracy(docs: DataFrame, languages: list[str], code: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each bit comes out right on each language's texts; rows sum to one."""
    number = {name: i for i, name in enumerate(languages)}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right = np.zeros(code.shape)
        for part in text_batches(batches):
            spoken = np.array([number[x] for x in part.column("lang").to_pylist()])
            np.add.at(right, spoken, _outputs(part.column("text").to_pylist(), weights) * code[spoken] > 0)
        yield pa.record_batch([pa.array(np.arange(right.size)), pa.array(right.ravel())], ["cell", "n"])

    cells = docs.select("lang", "text").mapInArrow(judge, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    right = np.ones(code.size)
    right[cells.column("cell").to_numpy()] += cells.column("n").to_numpy()
    right = right.reshape(code.shape)
    return right / right.sum(1, keepdims=True)


def identify(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    ``training`` has ``text`` and ``lang``; rows that lack either teach nothing.  Predictions
    read the text alone.  Texts that are missing or without a letter are undetermined with
    score 0, as are all texts when there is nothing to learn from.  The score is the lead of
    the nearest codeword over the next one.  Existing columns of those names are replaced.
    """
    training = training.filter("text IS NOT NULL AND lang IS NOT NULL")
    languages = sorted(r["lang"] for r in training.groupBy("lang").count().collect())
    docs = docs.drop("lang_pred", "score", "ambiguous")
    kept = [c for c in docs.columns if c != "text"]
    if len(languages) > 1:
        code = codewords(len(languages))
        weights = bit_weights(trigram_counts(training, languages), code)
        trust = bit_accuracy(training, languages, code, weights)
    else:
        code, weights, trust = np.ones((len(languages), 1)), np.ones((FEATURES, 1), np.float32), np.ones((len(languages), 1))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNDETERMINED], object)
        for part in text_batches(batches):
            texts = part.column("text").to_pylist()
            spelled = np.array([bool(t and _LETTER.search(t)) for t in texts]) & bool(languages)
            lead, best = np.zeros(len(texts)), np.full(len(texts), len(languages))
            if languages:
                distance = distances(_outputs(texts, weights), code, trust)
                ranked = np.sort(distance, 1)
                lead = 1 - ranked[:, 0] / ranked[:, 1] if len(languages) > 1 else np.ones(len(texts))
                best = distance.argmin(1)
            lead = np.where(spelled, np.clip(lead, 0, 1), 0.0)
            found = pa.array(names[np.where(spelled, best, len(languages))], pa.string())
            columns = [*(part.column(c) for c in kept), found, pa.array(lead), pa.array(lead < LEAST_LEAD)]
            yield pa.record_batch(columns, [*kept, "lang_pred", "score", "ambiguous"])

    schema = docs.select(*kept).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "ambiguous": F.lit(True)}).schema
    return docs.mapInArrow(predict, schema)


def identified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document of the corpus, one id in four held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read(spark, tables_dir, "documents").withColumn("held_out", held_out)
    return identify(docs.select("doc_id", "held_out", "text"), docs.filter("NOT held_out").select("text", "lang"))
