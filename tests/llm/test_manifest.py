"""The Merkle manifest against one built in plain Python."""

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterline.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, lower=False):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"]]
    if lower and values[4] is not None:
        values[4] = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in values[4])
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(digests):
    """The root of a list of nodes, and each node's steps to it."""
    paths, at, level = [[] for _ in digests], list(range(len(digests))), list(digests)
    while len(level) > 1:
        for node, place in enumerate(at):
            run = place // 16 * 16
            paths[node].append(("".join(level[run:place]), "".join(level[place + 1 : run + 16])))
        at = [place // 16 for place in at]
        level = [sha(*level[i : i + 16]) for i in range(0, len(level), 16)]
    return (level[0] if level else None), paths


def proofs(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row["source"]].append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row), leaf(row, lower=True)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops = [climb([x[2] for x in sorted(sources[s])]) for s in names]
    root, above = climb([top for top, _ in tops])
    for name, (top, paths), crown in zip(names, tops, above, strict=True):
        for (known, doc_id, digest, lower), path in zip(sorted(sources[name]), paths, strict=True):
            yield (doc_id if known else None, digest, lower, top, root, path + crown)


def corpus(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string, path string")


# Made up for the test: one large source, one of sixteen and one of seventeen rows, small ones, no source, no id, repeats.
ROWS = [(i * 3, "Hot", "en", i, f"Text {i}", "x") for i in range(300)]
ROWS += [(i, "ten", None, None, None, "x") for i in range(1000, 1016)] + [(i, "él", "fr", 3, "É A", "x") for i in range(2000, 2017)]
ROWS += [(7, "", "en", 0, "", "x"), (8, None, "en", 1, "B", "x"), (8, None, "en", 1, "B", "x"), (None, None, "en", 1, "C", "x"), (8, "Hot", "de", 2, "Dd", "x")]


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_match_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 16**levels)
    docs = corpus(spark, ROWS)
    got = manifest.build_manifest(docs).select("doc_id", "leaf", "subroot", "root", "path").collect()
    expected = [(i, d, top, root, path) for i, d, _, top, root, path in proofs(docs.collect())]
    assert sorted(((*r[:4], [tuple(s) for s in r[4]]) for r in got), key=str) == sorted(expected, key=str)


def test_an_empty_corpus_has_no_rows(spark):
    assert manifest.build_manifest(corpus(spark, [])).count() == 0


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_changed_texts_break_their_proofs(spark, request, tables):
    tables = request.getfixturevalue(tables)
    got = manifest.tampering_report(spark, tables).collect()
    expected = []
    for doc_id, digest, lower, top, root, path in proofs(spark.read.parquet(f"{tables}/documents.parquet").collect()):
        claimed = lower if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0 else digest
        proof = sha(*(left + right for left, right in path))
        for left, right in path:
            claimed = sha(left, claimed, right)
        expected.append((doc_id, digest, top, root, proof, claimed, claimed == root))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert {r["verified"] for r in got} == {True, False}


def test_a_path_leads_from_its_leaf_to_the_root_only(spark):
    proven = manifest.build_manifest(corpus(spark, ROWS))
    assert proven.filter(manifest.folded(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()
    assert proven.filter(manifest.folded(F.sha2("leaf", 256), F.col("path")) == F.col("root")).isEmpty()
