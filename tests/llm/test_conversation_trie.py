"""The tree of shared beginnings against a plain one built from whole texts. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, base, head):
    logs = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            logs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    logs = {c: [(role, text) for *_, role, text in sorted(turns)] for c, turns in logs.items()}
    rebuilt = {c: tuple(logs.get(base(c), [])[:head(c)] + own[head(c):]) for c, own in logs.items()}
    members = {}
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(str(c) for c in sorted(convs) if rebuilt[c] == node)
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                      sum(m[:-1] == node for m in members if m), len(leaves),
                      sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def group_of_five(conv):
    return conv - conv % 5, F.crc32(conv.cast("string").cast("binary")) % 9


def plain_rules():
    return lambda c: c - c % 5, lambda c: zlib.crc32(str(c).encode()) % 9


def made_up_log(seed, convs=60, choices=2, longest=11):
    draw = random.Random(seed)
    rows = [(c, t, draw.choice(["user", "assistant"]), f"text {draw.randrange(choices)} é")
            for c in range(convs) if c % 7 for t in range(draw.randint(1, longest))]
    return rows + rows[:9] + [(3, None, None, None), (3, None, "user", ""), (None, 1, "user", "lost"), (10 ** 12, 1, "user", "")]


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_match_a_plain_tree(spark, seed):
    rows = made_up_log(seed)
    df = spark.createDataFrame([(*r, "kept aside") for r in rows], SCHEMA).repartition(5)
    got = conversation_trie.prefix_trie(df, *group_of_five(F.col("conv_id"))).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_trie(rows, *plain_rules())


def test_short_stretches_and_small_id_ranges_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "STRETCH", 3)
    monkeypatch.setattr(conversation_trie, "ID_RANGE", 4)
    rows = made_up_log(3, convs=40, choices=1)
    df = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    got = conversation_trie.prefix_trie(df, *group_of_five(F.col("conv_id"))).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_trie(rows, *plain_rules())


def test_hashes_that_meet_are_replaced(spark, monkeypatch):
    real, tried = conversation_trie.turn_log, []

    def first_fails(turns, seed):
        tried.append(seed)
        if seed == 0:
            raise conversation_trie.HashesMeet
        return real(turns, seed)

    monkeypatch.setattr(conversation_trie, "turn_log", first_fails)
    df = spark.createDataFrame([(1, 1, "user", "a", ""), (2, 1, "user", "b", "")], SCHEMA)
    nodes = conversation_trie.prefix_trie(df, F.col("conv_id"), F.lit(0)).collect()
    assert tried == [0, 1] and len(nodes) == 3


def test_stored_conversations(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    got = conversation_trie.shared_openings(spark, odd_dir).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_trie(rows, *plain_rules())


def test_no_turns_no_nodes(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.prefix_trie(empty, F.col("conv_id"), F.lit(2)).count() == 0
