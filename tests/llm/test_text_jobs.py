"""Text operators against plain Python versions of what they compute."""

import collections
import hashlib
import math
import os
import tracemalloc

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from meterline.llm import class_lm, langid, mixing, near_text, pieces, repeats, sharding

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), pieces.MODEL_FILE)


def tokens(text):
    return (text or "").encode().lower().split()


def components(rows, width, similarity):
    sets = []
    for row in rows:
        words = tokens(row["text"])
        cut = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)] or ([tuple(words)] if words else [])
        sets.append(set(cut))
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= similarity * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, row in enumerate(rows):
        if row["doc_id"] is not None:
            least[find(i)] = min(least.get(find(i), row["doc_id"]), row["doc_id"])
    return sorted(((r["doc_id"], len(sets[i]), least.get(find(i))) for i, r in enumerate(rows)), key=str)


@pytest.mark.parametrize("width,similarity", [(3, 90), (5, 80), (1, 50)])
def test_near_copies_match_all_pairs(odd_docs, width, similarity):
    got = near_text.link_texts(odd_docs, width, similarity).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == components(odd_docs.collect(), width, similarity)


def test_near_copies_match_all_pairs_on_the_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    got = near_text.link_texts(docs, 3, 90).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == components(docs.collect(), 3, 90)


def test_one_document_of_each_group_stays(odd_docs):
    kept = near_text.keep_one_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = sorted((r["doc_id"] for r in kept.collect()), key=str)
    assert len(ids) == len(set(ids)) and {1, 4, 5, 6, 7, 8} <= set(ids) and not {2, 3, 9} & set(ids)


def test_different_texts_stay_without_ids_or_with_equal_ones(spark):
    from conftest import made_up_text

    texts = [made_up_text(i, 60) for i in range(8)]
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:7]] + [(None, texts[0] + " tail"), (None, texts[4]), (9, texts[7]), (None, texts[7])]
    kept = near_text.keep_one_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(kept) == 8 and {r["text"].removesuffix(" tail") for r in kept} == set(texts)
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == [7, 7, 7, 9]


def without_repeats(texts, size=repeats.WINDOW):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                gone[i : i + size] = True
        yield np.frombuffer(d, np.uint8)[~gone].tobytes(), int(gone.sum())


def test_repeats_are_cut_byte_for_byte(spark):
    from conftest import made_up_text

    shared = made_up_text(2, 60)  # made-up passage of several hundred bytes
    texts = [shared[:199], shared[:200], "x" + shared, shared + "é" * 150, "ab" * 300, None, "", shared[40:260] + "q" + shared[300:]]
    texts += [made_up_text(i, 50) + shared[i : i + 190 + i] for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    for i, (left, removed) in enumerate(without_repeats(texts)):
        assert (got[i]["n_removed"], got[i]["kept_sha256"]) == (removed, hashlib.sha256(left).hexdigest()), i


def test_repeat_removal_keeps_odd_rows_and_columns(odd_docs):
    cut = repeats.remove_repeats(odd_docs)
    assert cut.columns == [*odd_docs.columns, "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert cut.count() == odd_docs.count()
    long = cut.filter("doc_id = 9").first()
    assert long["n_removed"] == long["n_bytes"] and long["text"] == ""


def test_scores_equal_counted_frequencies(odd_docs):
    docs = odd_docs.drop("score")
    training = docs.filter("doc_id % 4 != 1")
    counts = collections.Counter()
    for row in training.collect():
        counts.update([*tokens(row["text"]), 0])
    total = sum(counts.values()) + len(counts) + 1
    scored = class_lm.score_texts(docs.select("doc_id", "text"), training).collect()
    assert len(scored) == docs.count()
    texts = {r["doc_id"]: [*tokens(r["text"]), 0] for r in docs.collect()}
    for row in scored:
        words = texts[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / total) for w in words), abs_tol=1e-6)
        assert row["score"] < 0


def test_classes_follow_neighbours():
    # Made-up counts: types 1 and 2 stand before 3 and 4, which stand before 1 and 2.
    pairs = np.zeros((5, 5))
    pairs[1:3, 3:5] = pairs[3:5, 1:3] = 50
    label = class_lm.exchange_classes(pairs, 3)
    assert label[1] == label[2] != label[3] == label[4]


def test_rare_words_take_the_class_their_neighbours_ask_for(spark):
    # Made-up texts: all rare words end alike, but stand where one of two frequent words does.
    texts = ["left here down", "right there up"] * 300 + [t for i in range(50) for t in (f"left a{i}ka down", f"right b{i}ka up")]
    frequent = np.sort(class_lm.word_hashes(["left right here there up down"])[0])
    words, _ = class_lm.classify_words(spark.createDataFrame([(t,) for t in texts], "text string"), frequent)
    classes = {r["word"]: r["class"] for r in words.collect()}

    def found(text):
        return {classes[w] for w in class_lm.word_hashes([text])[0].view(np.int64).tolist()}

    first, second = found("here " + " ".join(f"a{i}ka" for i in range(50))), found("there " + " ".join(f"b{i}ka" for i in range(50)))
    assert len(first) == len(second) == 1 and first != second


def test_class_model_beats_word_frequencies_on_unseen_texts(spark, medium_dir):
    sums = class_lm.scored_documents(spark, medium_dir).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


def test_language_of_unseen_texts(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    held = langid.identified_documents(spark, medium_dir).filter("held_out").join(docs, "doc_id")
    right, rows = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right > 0.98


def test_language_without_letters_or_training(spark, odd_docs):
    got = {r["doc_id"]: r for r in langid.identify(odd_docs, odd_docs).collect()}
    assert [got[i]["lang_pred"] for i in (4, 5, 6)] == ["und"] * 3 and got[7]["lang_pred"] == "en"
    assert {r["lang_pred"] for r in langid.identify(odd_docs, odd_docs.limit(0)).collect()} == {"und"}


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 40])
def test_codewords_differ(languages):
    code = langid.codewords(languages)
    apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
    assert min(apart) >= (1 if languages == 2 else 2)


def test_pieces_equal_the_library_and_decode_back(odd_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    encoded = pieces.encode(odd_docs, MODEL)
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    for row in encoded.collect():
        text = texts[row["doc_id"]]
        assert row["ids"] == (None if text is None else library.encode(text)) and row["restored"] in (None, True)
    assert {r["doc_id"]: r["text"] for r in pieces.decode(encoded, MODEL).collect()} == texts


def test_pieces_of_made_up_strings():
    library, model = sentencepiece.SentencePieceProcessor(model_file=MODEL), pieces.PieceModel(MODEL)
    rng, letters = np.random.default_rng(3), list("aabcdeeinorst    \n\t.,|*éß的𝒳?TheAN01<>\0")
    for size in rng.integers(1, 80, 500):
        text = "".join(rng.choice(letters, size))
        words = pieces._WORDS.findall(pieces.SPACE + text.replace(" ", pieces.SPACE))
        known = model.encode_words(list(set(words)))
        assert np.frombuffer(b"".join(known[w] for w in words), "<i4").tolist() == library.encode(text), text


def test_mix_meets_every_budget(odd_docs):
    sized = odd_docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    rows = mixing.plan_mix(sized).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    by_source = collections.defaultdict(list)
    for r in rows:
        by_source[r["source"]].append(r)
    for group in by_source.values():
        assert sum(r["size"] for r in group) == group[0]["source_size"]
        assert sum(r["taken"] for r in group) == math.floor(group[0]["target"])
    total = sum(r["size"] for r in rows)
    assert math.isclose(sum(g[0]["target"] for g in by_source.values()), 1.5 * total)
    words = mixing.mix_documents(odd_docs).agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == sum(r["taken"] for r in rows)


def test_excess_goes_to_the_other_sources(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # 315 words by 5, 2, 1: a stops at 20; of 295 left, b would get 196.7 and c 98.3.
    assert got["a"] == 20 and math.isclose(got["b"], 295 * 2 / 3) and math.isclose(got["c"], 295 / 3)


def test_shards_are_even_and_copies_stay_together(spark, odd_docs):
    copies = spark.createDataFrame([(1000 + i, f"copy {i // 2}", "en", "s", 1, "x") for i in range(400)], odd_docs.schema)
    placed = sharding.balance(sharding.describe_texts(odd_docs.unionByName(copies))).collect()
    shards = collections.defaultdict(list)
    for r in placed:
        shards[r["shard"]].append(r["slot"])
    sizes = [len(v) for v in shards.values()]
    assert len(shards) == 16 and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in shards.values())
    where = {r["doc_id"]: r["shard"] for r in placed}
    assert sum(where[1000 + 2 * i] == where[1001 + 2 * i] for i in range(200)) > 150


@pytest.mark.parametrize("paired", [0, 3000])
def test_a_third_of_all_rows_fills_few_shards(spark, paired):
    rows = [(i, "copy" if i % 3 == 0 else f"text {i // 3 if i < paired else -i}") for i in range(12_000)]
    placed = sharding.balance(sharding.describe_texts(spark.createDataFrame(rows, "doc_id bigint, text string")))
    held = sorted((r["count"] for r in placed.filter("doc_id % 3 = 0").groupBy("shard").count().collect()), reverse=True)
    assert sum(held) == 4000 and sum(held[:6]) > 0.95 * 4000


def test_copies_meet_where_linked_rows_fill_every_shard(spark):
    """Every text occurs twice, so a pair can only meet if others move the other way."""
    rows = [(i, f"text {i // 2}") for i in range(8000)]
    placed = sharding.balance(sharding.describe_texts(spark.createDataFrame(rows, "doc_id bigint, text string"))).collect()
    shard = {r["doc_id"]: r["shard"] for r in placed}
    counts = collections.Counter(shard.values())
    assert len(shard) == 8000 and set(counts.values()) == {500}
    assert sum(shard[i] == shard[i + 1] for i in range(0, 8000, 2)) >= 0.9 * 4000


def test_existing_scores_are_replaced(spark):
    docs = spark.createDataFrame([(1, "one two", "old"), (2, None, "old")], "doc_id bigint, text string, score string")
    scored = class_lm.score_texts(docs, docs)
    assert scored.columns.count("score") == 1 and all(r["score"] < 0 for r in scored.collect())


def test_decoding_matches_loops(monkeypatch):
    """Outputs and distances summed piece by piece equal those worked out one at a time."""
    monkeypatch.setattr(langid, "LOSSES_AT_ONCE", 300)
    rng, texts = np.random.default_rng(2), ["Some words", None, "", "a", "Été " * 30]
    code = langid.codewords(12)
    weights = rng.normal(size=(langid.FEATURES, code.shape[1])).astype(np.float32)
    trust = rng.random(code.shape)
    outputs = langid._outputs(texts, weights)
    for text, found, distance in zip(texts, outputs, langid.distances(outputs, code, trust)):
        data = b"  " + (text or "").lower().encode()
        grams = [((data[i - 2] << 16) + (data[i - 1] << 8) + data[i]) * 2654435761 % 2**32 >> 17 for i in range(2, len(data))]
        mean = [sum(float(weights[g, b]) for g in grams) / max(1, len(grams)) for b in range(code.shape[1])]
        assert np.allclose(found, mean)
        for word, sure, d in zip(code, trust, distance):
            assert np.isclose(d, sum(t * np.log1p(np.exp(-langid.SHARPNESS * m * c)) for m, c, t in zip(mean, word, sure)))


def test_memory_stays_bounded_with_many_languages():
    code = langid.codewords(100)
    weights = np.ones((langid.FEATURES, code.shape[1]), np.float32)
    tracemalloc.start()
    langid.distances(langid._outputs(["some text " * 200_000], weights), code, np.ones(code.shape))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6


def test_empty_tables_give_empty_results(odd_docs):
    none = odd_docs.limit(0)
    assert near_text.link_texts(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert class_lm.score_texts(none, none).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert sharding.balance(sharding.describe_texts(none)).count() == 0
    assert pieces.encode(none, MODEL).count() == 0
    assert langid.identify(none, none).count() == 0


def test_sets_that_meet_in_many_signatures_are_compared_in_one(spark):
    # Signatures 1 to 3 hold the same sets, 4 holds others, 5 only sets that are linked already, 6 a single one.
    held = {1: [10, 11, 12], 2: [10, 11, 12], 3: [10, 11, 12], 4: [10, 13], 5: [11, 12], 6: [13]}
    parts = {10: 10, 11: 11, 12: 11, 13: 13}
    rows = [(signature, s, parts[s]) for signature, sets in held.items() for s in sets]
    placed = spark.createDataFrame(rows, "signature bigint, set bigint, part bigint")
    assert sorted(r["signature"] for r in near_text.open_signatures(placed).collect()) == [1, 4]
