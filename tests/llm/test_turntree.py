"""The tree of conversation beginnings against a plain dictionary of beginnings, on turns made up for the test."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import turntree

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(rows, every):
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    found = {c: tuple(t[2:] for t in sorted(turns[c])) for c in {*turns, *every}}
    members = defaultdict(list)
    for conv_id, path in found.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    out = set()
    for node, inside in members.items():
        below = [m for m in members if m[: len(node)] == node]
        parents = {m[:-1] for m in members if m}
        ends = sorted(c for c in inside if found[c] == node)
        out.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                 sum(len(m) == len(node) + 1 for m in below), sum(m not in parents for m in below),
                 sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def made_up(seed, n=60):
    rng = np.random.default_rng(seed)
    texts = ["hello", "", None, "how are you", "éé", "fine"]
    rows = []
    for c in rng.permutation(n).tolist():
        size = int(rng.integers(1, 7))
        rows += [(c, i if i else None, ("user", "bot")[i % 2], texts[int(rng.integers(0, 2 + i % 5))], "x") for i in range(size)]
    rows += [(1000 + i, 1, "user", "hello", "x") for i in range(40)]  # many of the same
    return [*rows, (None, 1, "user", "lost", "x"), (7, 99, "user", "hello", "x"), (7, 99, "user", "hello", "x")]


@pytest.mark.parametrize("shard", [4, 1 << 20])
def test_nodes_match_a_plain_tree(spark, monkeypatch, shard):
    monkeypatch.setattr(turntree, "SHARD", shard)
    monkeypatch.setattr(turntree, "RUN", 7)
    rows, every = made_up(shard), [2000, 2001, 3]
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    more = spark.createDataFrame([(c,) for c in [*every, None]], "conv_id long")
    found = [tuple(r) for r in turntree.prefix_tree(turns, more).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_tree(rows, every)


def test_empty_tables_and_turnless_conversations(spark):
    turns = spark.createDataFrame([], TURNS)
    assert turntree.prefix_tree(turns).count() == 0
    alone = turntree.prefix_tree(turns, spark.createDataFrame([(4,), (5,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(4, 0, None, 2, 0, 1, 0)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.integers(0, 40), min_size=1, max_size=6), min_size=1, max_size=80))
def test_every_sequence_leads_to_its_own_slots(sequences):
    """Adds the sequences level by level and walks them again."""
    trie, slots = turntree.DoubleArray(), {(): 0}
    for depth in range(6):
        new = sorted({tuple(s[: depth + 1]) for s in sequences if len(s) > depth})
        if not new:
            break
        parents, turns = np.array([slots[s[:-1]] for s in new]), np.array([s[-1] for s in new])
        trie.add(parents, turns)
        slots |= dict(zip(new, trie.step(parents, turns).tolist()))
    assert len(set(slots.values())) == len(slots) and -1 not in slots.values()
    for prefix, slot in slots.items():
        known = {s[-1] for s in slots if s and s[:-1] == prefix}
        found = trie.step(np.full(41, slot), np.arange(41))
        assert set(np.flatnonzero(found >= 0).tolist()) == known


def test_a_trie_takes_no_more_slots_than_it_has_nodes():
    """Many nodes with a few far-apart turns each, as where many conversations fork."""
    rng, trie = np.random.default_rng(5), turntree.DoubleArray()
    trie.add(np.zeros(300, np.int64), np.arange(300))
    parents = np.repeat(trie.step(np.zeros(300, np.int64), np.arange(300)), 20)
    turns = np.concatenate([rng.choice(100_000, 20, replace=False) for _ in range(300)])
    trie.add(parents, turns)
    found = trie.step(parents, turns)
    assert len(set(found.tolist())) == 6000 and (trie.check[found] == parents).all()
    assert (trie.turn[found] == turns).all() and len(trie.check) == 6301
