"""The toxicity machine: its kernel against plain Python, and what it catches and spares."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import toxicity

# Made-up insults and plain words; no real ones are needed to learn from.
INSULTS = ["grobnik", "flimzod", "wexplag"]
PLAIN = "river stone garden letter winter candle bridge market silver window meadow timber harbor pencil basket grobel flimmer".split()


def sentence(seed, insult=None):
    words = [PLAIN[(seed * 31 + i * i * 7 + i) % len(PLAIN)] for i in range(12)]
    return " ".join([*words[:5], *([insult] if insult else []), *words[5:]]) + "."


@pytest.fixture(scope="module")
def machine(spark):
    rows = [(i, sentence(i, INSULTS[i % 3] if i % 4 == 0 else None), int(i % 4 == 0)) for i in range(400)]
    rows += [(None, "no id", 1), (1000, None, 1), (1001, sentence(1), None)]
    marked = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    return toxicity.learn(marked.drop("toxic"), marked.drop("text"))


def shared(a, b):
    """Subsequences of three letters that two words share, weighted by the letters passed over."""

    def weights(word):
        found, marked = Counter(), f" {word} "
        for i, j, k in combinations(range(len(marked)), 3):
            if (j - i, k - j) in toxicity.STEPS:
                found[marked[i] + marked[j] + marked[k]] += toxicity.DECAY ** (k - i - 2)
        return found

    return sum(w * weights(b)[s] for s, w in weights(a).items())


def test_kernel_counts_shared_subsequences():
    words = ["idle", "idol", "riddle", "a", "éclair", "eclairs", "mississippi"]
    codes, word, first = toxicity.spell(words)
    table = np.zeros((len(words), toxicity.BUCKETS))
    for buckets, weight, owner in toxicity.subsequences(codes, word):
        np.add.at(table, (np.searchsorted(first, owner, "right") - 1, buckets), weight)
    assert np.allclose(table @ table.T, [[shared(a, b) for b in words] for a in words])


def test_signs_and_gaps_between_letters_do_not_hide_a_word():
    spelled = lambda text: "".join(map(chr, toxicity.spell([text])[0])).split()
    assert spelled("So g r o b it is") == ["so", "grob", "it", "is"]
    assert spelled("A g.r-o_b! 12 ok") == ["a", "grob", "ok"]


def test_insults_are_caught_with_inserted_letters_and_gaps(spark, machine):
    changed = ["grobnik", "GROBNIK!", "g r o b n i k", "g-r-o-b-n-i-k", "groxbnik", "grobniks", "flimzzod", "f.l.i.m.z.o.d", "wexplaag"]
    rows = [(sentence(900 + i, w), 1) for i, w in enumerate(changed)] + [(sentence(900 + i), 0) for i in range(40)]
    scored = toxicity.score_texts(spark.createDataFrame(rows, "text string, toxic int"), machine).collect()
    assert [r["text"] for r in scored if r["predicted"] != r["toxic"]] == []


def test_odd_texts_have_a_score(spark, machine, odd_docs):
    scored = toxicity.score_texts(odd_docs, machine)
    assert scored.columns == [c for c in odd_docs.columns if c != "score"] + ["score", "predicted"]
    rows = scored.collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert len({r["score"] for r in rows if not (r["text"] or "").strip()}) == 1
    assert toxicity.score_texts(odd_docs.limit(0), machine).count() == 0


def test_long_texts_are_scored_whole(spark, machine, monkeypatch):
    texts = [(" ".join(sentence(i) for i in range(60)) + " " + INSULTS[1],), (sentence(3),)]
    texts = spark.createDataFrame(texts, "text string").coalesce(1)
    whole = [r["score"] for r in toxicity.score_texts(texts, machine).collect()]
    monkeypatch.setattr(toxicity, "BLOCK_CHARS", 100)
    assert np.allclose([r["score"] for r in toxicity.score_texts(texts, machine).collect()], whole)
    assert whole[0] > 0.5 > whole[1]


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, "more text")], "doc_id bigint, text string")
    for label, expected in ((0, 0.0), (1, 1.0), (None, 0.0)):
        labels = docs.select("doc_id", F.lit(label).cast("int").alias("toxic"))
        assert {r["score"] for r in toxicity.score_texts(docs, toxicity.learn(docs, labels)).collect()} == {expected}


def test_unseen_texts_of_a_corpus(spark, medium_dir):
    scored = toxicity.scored_documents(spark, medium_dir)
    assert scored.count() == spark.read.parquet(f"{medium_dir}/documents.parquet").count()
    rows = scored.filter("held_out").join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id").collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == kind] for kind in (1, 0))
    above = np.mean([(t > c) + (t == c) / 2 for t in toxic for c in clean])
    assert above > 0.75 and np.mean([c < 0.5 for c in clean]) > 0.95
