"""Looking back and grouping users, on small made-up logs."""

import re

import numpy as np
import pandas as pd
from ledgerlens.operators import groups as G
from ledgerlens.operators import history as H

PAYMENTS = "user string, timestamp long, days_diff int, amount double, ip string"
OPERATIONS = "user string, timestamp long, days_diff int, ip string"


def test_payment_context_looks_back_one_window(spark):
    pay = spark.createDataFrame([("u", 100, 0, 5.0, "x"), ("u", 200, 0, 7.0, "y"), ("u", 200, 0, None, None), ("v", 0, 0, 1.0, "x"),
                                 ("u", 1200, 0, 1.0, "x"), ("u", 1201, 0, 1.0, "z")], PAYMENTS)
    op = spark.createDataFrame([("u", 150, 0, "y"), ("w", 1, 0, "z")], OPERATIONS)
    got = {tuple(r)[:2] + (r["ip"],): tuple(r)[4:] for r in H.payment_context(pay, op, window=1000).collect()}
    assert got == {
        ("u", 100, "x"): (0, 0, 0.0, None, True),
        ("u", 200, "y"): (1, 1, 5.0, 50, False),
        ("u", 200, None): (1, 1, 5.0, 50, None),
        ("u", 1200, "x"): (2, 0, 7.0, 1050, False),  # both rows of second 200 still count, the operation doesn't
        ("u", 1201, "z"): (1, 0, 1.0, 1051, True),
        ("v", 0, "x"): (0, 0, 0.0, None, True),
    }


def test_history_never_looks_ahead(spark):
    pay = spark.createDataFrame([("u", 0, 4, 5.0, "x"), ("u", 0, 4, 7.0, "y")], PAYMENTS)
    op = spark.createDataFrame([("u", 0, 1, "x")], OPERATIONS)
    first = ("u", 1, 4, 1, 1, 0, 0.0, None, 1)
    assert sorted(map(tuple, H.user_history(pay, op).collect())) == [first, ("u", 4, None, 2, 1, 2, 12.0, 7.0, 2)]
    later = pay.unionByName(spark.createDataFrame([("u", 0, 9, None, None)], PAYMENTS))
    assert sorted(map(tuple, H.user_history(later, op).collect())) == [
        first, ("u", 4, 9, 2, 1, 2, 12.0, 7.0, 2), ("u", 9, None, 3, 1, 3, 12.0, 7.0, 2)]


def _groups(spark, sets, labels=()):
    log = spark.createDataFrame([(u, ip) for u, ips in sets.items() for ip in ips] * 2, "user string, ip string")
    return {r["user"]: tuple(r)[1:] for r in G.account_groups(log, spark.createDataFrame(list(labels), "user string, label int")).collect()}


def test_account_groups_join_through_others(spark):
    got = _groups(spark, {"a": "12", "b": "123", "c": "234", "d": "4", "e": [None]}, [("a", 1), ("b", 0), ("d", 1)])
    assert got == {"a": ("a", 3, 1, 2, 1), "b": ("a", 3, 2, 2, 1), "c": ("a", 3, 1, 2, 1)}
    assert _groups(spark, {"a": "1", "b": "1"}) == {}


def test_account_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    sets = {f"u{i:02}": {str(v) for v in rng.integers(0, 14, rng.integers(1, 7))} | {"shared"} for i in range(60)}
    links = {u: {v for v in sets if u != v and len(sets[u] & sets[v]) >= 2 and 2 * len(sets[u] & sets[v]) >= len(sets[u] | sets[v])} for u in sets}
    want = {}
    for u in sets:
        group, todo = {u}, [u]
        while todo:
            new = links[todo.pop()] - group
            group |= new
            todo += new
        if links[u]:
            want[u] = (min(group), len(group), len(links[u]), 0, 0)
    assert _groups(spark, sets) == want


def test_connected_follows_long_chains(spark):
    links = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(40) if i != 20], "a string, b string")
    got = {r["node"]: r["first"] for r in G.connected(links).collect()}
    assert got == {f"{i:03}": "000" if i <= 20 else "021" for i in range(41)}


def test_only_sets_that_may_be_half_the_same_are_compared(spark):
    """Every user has one of four addresses in each of four places, so each shares some with most others."""
    rows = [(f"u{i:03}", f"{place}.{i // 4**place % 4}") for i in range(256) for place in range(4)]
    sets = spark.createDataFrame(rows, "set string, v string").selectExpr(
        "set", "4L as n", "v", "row_number() over (partition by set order by v) as place")
    found = {(r["a"], r["b"]) for r in G.candidate_pairs(G._marked(sets), 2).collect()}
    own = {u: {v for x, v in rows if x == u} for u, _ in rows}
    half = {(a, b) for a in own for b in own if a < b and len(own[a] & own[b]) >= 3}
    assert half <= found and len(found) < 2 * len(half)


def test_payment_context_sends_rows_by_user_once(spark):
    log = spark.createDataFrame([("u1", 100, "x", 5.0), ("u1", 200, "y", 7.0)], "user string, timestamp long, ip string, amount double")
    found = H.payment_context(log, log.where("timestamp = 100"))
    assert sorted((r["timestamp"], r["payments_before"], r["ops_before"], r["new_ip"]) for r in found.collect()) == [(100, 0, 0, True), (200, 1, 1, True)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(user#\d+, block#", plan) is None
