"""Repair and prefix trie of conversations against plain versions. All turns are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import conversation_repair, prefix_trie
from quarry.llm.radix_tree import RadixTree
from quarry.llm.turns import ordered_sha256
from tests.llm import brute_conversations as brute

SCHEMA = "conv_id long, turn long, role string, text string, place string"


@pytest.fixture(scope="module")
def rows():
    """Few roles and texts, so that turns repeat; nulls, equal turn numbers, equal conversations, a long one."""
    rng = random.Random(7)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "because", " \t", "", None, "Ünïcode.\n", "a" * 5000 + "."]
    made = []
    for conv_id in range(150):
        for turn in range(rng.randint(1, 9)):
            number = None if rng.random() < 0.05 else turn - rng.randint(0, 1) * 2
            made.append((conv_id, number, rng.choice(roles), rng.choice(texts)))
    for conv_id in range(200, 260):
        made += [(conv_id, 0, "user", "Hello."), (conv_id, 1, "assistant", "Hello!")]
    made += [(300, turn, ("user", "assistant")[turn % 2], f"Turn {turn // 3}.") for turn in range(9000)]
    return made


@pytest.fixture(scope="module")
def turns(spark, rows):
    return spark.createDataFrame([(*r, "kept") for r in rows], SCHEMA).repartition(5).cache()


def test_repairs_match_shortest_paths(spark, rows, turns):
    marked = conversation_repair.with_faults(turns)
    repairs = conversation_repair.repairs(marked).cache()
    after = conversation_repair.repaired_turns(marked, repairs).withColumn("line", F.concat_ws(":", "role", "text"))
    digests = {r[0]: r[1] for r in ordered_sha256(after, "conv_id", "step", "line", "\n").collect()}
    got = {
        r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id, brute.sha("")))
        for r in repairs.collect()
    }
    want = brute.repairs(r for r in rows if r[0] != 300)
    assert {c: v for c, v in got.items() if c != 300} == want
    assert len(got[300][6]) >= 9000


def test_conversations_without_rows_need_no_repair(spark):
    marked = conversation_repair.with_faults(spark.createDataFrame([], SCHEMA))
    repairs = conversation_repair.repairs(marked)
    assert repairs.count() == 0 and conversation_repair.repaired_turns(marked, repairs).count() == 0


@pytest.mark.parametrize("tree_keys", [20_000, 7])
def test_prefix_trie_matches_counted_prefixes(spark, rows, turns, tree_keys, monkeypatch):
    """Also with small trees, which split equal keys and share most of their paths."""
    monkeypatch.setattr(prefix_trie, "TREE_KEYS", tree_keys)
    short = [r for r in rows if r[0] != 300] + [(301, t, "user", str(t)) for t in range(60)]
    made = spark.createDataFrame([(*r, "kept") for r in short], SCHEMA)
    # Ties of a turn number have no order of their own here, so number the turns first.
    numbered = [(c, n, *t[1:]) for c, ts in brute.ordered(short).items() for n, t in enumerate(ts)]
    made = spark.createDataFrame([(*r, "kept") for r in numbered], SCHEMA).repartition(4)
    ids = spark.range(0, 170).withColumnRenamed("id", "conv_id")
    got = sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie.nodes(made, ids).collect())
    assert got == brute.prefix_nodes(numbered, range(170))


def test_prefix_trie_of_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.nodes(none).count() == 0
    one = prefix_trie.nodes(none, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in one] == [(4, 0, None, 1, 0, 1, 0)]


def test_radix_tree_keeps_all_keys():
    """All layouts, keys that are prefixes of others, and repeated keys."""
    rng = random.Random(3)
    keys = [bytes(rng.choice([0, 1, 2, 255, rng.randrange(256)]) for _ in range(rng.randint(0, 6))) for _ in range(5000)]
    tree, want = RadixTree(), {}
    for value, key in enumerate(keys):
        tree.put(key, value)
        want.setdefault(key, []).append(value)
    got, stack = {}, [(b"", tree.root)]
    while stack:
        key, node = stack.pop()
        if node.values:
            got[key] = node.values
        stack += [(key + bytes([byte]) + child.path, child) for byte, child in node.items()]
    assert got == want
