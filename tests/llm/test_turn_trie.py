"""The conversation trie against one built from rebuilt conversations in plain Python."""

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterline.llm import turn_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(rows, base, head):
    turns = defaultdict(list)
    for row in rows:
        if row["conv_id"] is not None:
            turns[row["conv_id"]].append((row["turn"] is not None, row["turn"] or 0, row["role"] or "", row["text"] or ""))
    own = {c: [t[2:] for t in sorted(x)] for c, x in turns.items()}
    rebuilt = {c: own.get(base(c), [])[: head(c)] + own[c][head(c) :] for c in own}
    members = defaultdict(list)
    for c in sorted(rebuilt):
        for depth in range(len(rebuilt[c]) + 1):
            members[tuple(rebuilt[c][:depth])].append(c)
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    parents = {node[:-1] for node in members if node}
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(rebuilt[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below[node] if n)
        yield (
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below[node]),
            sum(n not in parents for n in below[node]), saved, hashlib.sha256(ends.encode()).hexdigest(),
        )


def same(got, expected):
    return sorted(map(tuple, got), key=str) == sorted(expected, key=str)


@pytest.fixture(scope="module")
def turns(spark):
    """Made-up turns: shared starts, copies, nulls, repeated rows, one long conversation and missing bases."""
    rows = [(c, t, "user" if t % 2 else None, f"say {t if t < 2 else (c * t) % 5}") for c in range(100, 140) for t in range(c % 7 + 1)]
    rows += [(c, t, "user", "copy") for c in (7, 900, 901, 902) for t in range(3)] + [(3, t, "user", f"é{t % 3}") for t in range(90)]
    rows += [(4, None, "user", None), (4, 1, "b", "x"), (4, 1, "a", "y"), (4, 1, "a", "y"), (None, 1, "a", "lost"), (-5, 1, "", "")]
    # The same two turns in either order.
    rows += [(1104, 0, "a", "one"), (1104, 1, "a", "two"), (1110, 0, "a", "two"), (1110, 1, "a", "one")]
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("depth", F.lit("own"))


def heads(conv_id):
    return (conv_id % 6 + 6) % 6


def build(turns, **kwargs):
    conv_id = F.col("conv_id")
    return turn_trie.build_trie(turns, conv_id - conv_id % 100, F.pmod(conv_id, F.lit(6)).cast("int"), **kwargs)


def expected(turns):
    return plain_trie(turns.collect(), lambda c: c - (abs(c) % 100) * (1 if c > 0 else -1), heads)


@pytest.mark.parametrize("chunk", [4, 4096])
def test_nodes_match_rebuilt_texts(turns, monkeypatch, chunk):
    monkeypatch.setattr(turn_trie, "CHUNK", chunk)
    assert same(build(turns).select(*COLUMNS).collect(), expected(turns))


def test_numbers_that_confuse_turns_are_drawn_again(turns, monkeypatch):
    seen, fair = [], turn_trie.bases
    monkeypatch.setattr(turn_trie, "bases", lambda seed: [1, 1, 1] if seed == 1 else fair(seed))

    def numbers(rows, seed):
        seen.append(seed)
        numbered = turn_trie.number_turns(rows, seed)
        return numbered.withColumns({c: F.length("text").cast("long") for c in ("t0", "t1", "t2")}) if seed == 0 else numbered

    assert same(build(turns, numbers=numbers).select(*COLUMNS).collect(), expected(turns))
    assert seen == [0, 1, 2]


def test_nodes_name_a_turn_with_their_last_text(turns, spark):
    rows = [(c, t, "user", f"{c} {t}") for c in (0, 1) for t in range(8)]
    nodes = build(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    got = {(r["conv_id"], r["depth"]): (r["turn_conv_id"], r["turn_place"]) for r in nodes.collect() if r["depth"]}
    # Conversation 1 takes one turn from conversation 0.
    assert got == {(0, d): (0, d) for d in range(1, 9)} | {(1, d): (1, d) for d in range(2, 9)}


def test_no_turns_give_no_nodes(turns):
    assert build(turns.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_trie_of_a_corpus(spark, request, tables):
    tables = request.getfixturevalue(tables)
    rows = spark.read.parquet(f"{tables}/conversations.parquet").collect()
    nodes = plain_trie(rows, lambda c: c - c % 100, lambda c: zlib.crc32(str(c).encode()) % 6)
    assert same(turn_trie.shared_heads(spark, tables).select(*COLUMNS).collect(), nodes)
