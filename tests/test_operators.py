"""Hand-computed edge cases and laws of single operators on small made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.stats import exact_median, exact_medians
from ledgerlens.functions.timeparse import time_columns
from ledgerlens.functions.values import cross_key, decode_ordinal, safe_ratio
from ledgerlens.operators import aggregates as A
from ledgerlens.operators import clean as CL
from ledgerlens.operators import drift
from ledgerlens.operators import encoding as E
from ledgerlens.operators import logs as L
from ledgerlens.operators import overlap as O
from ledgerlens.operators import svd as S
from ledgerlens.operators import text as TX
from ledgerlens.plans.features import behaviour_embeddings_long, pivot_block, trans_block, windowed_block


def _trans(spark, rows):
    """Made-up transaction rows: (user, amount, tm_diff)."""
    schema = "user string, amount double, tm_diff string"
    return L.add_time_columns(spark.createDataFrame(rows, schema), with_week=True)


def test_time_parts(spark):
    df = spark.createDataFrame([("19 days 09:02:45.900",), ("3 day 23:59:59",), ("bad",), (None,)], "tm_diff string")
    rows = df.select(*[c.alias(n) for n, c in time_columns().items()]).collect()
    assert tuple(rows[0]) == (1674165, 19, 9, 5)
    assert tuple(rows[1]) == (3 * 86400 + 86399, 3, 23, 3)
    assert tuple(rows[2]) == (None, None, None, None)
    assert tuple(rows[3]) == (None, None, None, None)


def test_time_parts_of_long_day_numbers(spark):
    df = spark.createDataFrame([("999999999 days 23:59:59.5",), ("000000000012 days 00:00:00",), ("1 days 23:59:59 ",)], "tm_diff string")
    rows = df.select(*[c.alias(n) for n, c in time_columns().items()]).collect()
    assert [tuple(r) for r in rows] == [(86400 * 10**9 - 1, 999999999, 23, 999999999 % 7), (12 * 86400, 12, 0, 5), (None,) * 4]


def test_decode_ordinals(spark):
    df = spark.createDataFrame([("level 21",), ("category 0",), (None,), ("level 50",), ("\\N",), ("Level 3",),
                                ("level 03",)], "v string")
    got = [r[0] for r in df.select(decode_ordinal(F.col("v"), sentinel=True)).collect()]
    assert got == [21, 0, -1, None, -1, None, None]
    got = [r[0] for r in df.select(decode_ordinal(F.col("v"), sentinel=False)).collect()]
    assert got == [21, 0, None, None, None, None, None]
    with pytest.raises(Exception):
        df.select(decode_ordinal(F.col("v"), sentinel=True, strict=True, name="v")).collect()


def test_label_encode_sorts_by_code_point(spark):
    df = spark.createDataFrame([("a", "category 2"), ("b", "category 10"), ("c", None), ("d", "\\N")],
                               "user string, sex string")
    got = {r["user"]: r["sex"] for r in CL.label_encode(df, ["sex"]).collect()}
    assert got == {"a": 2, "b": 1, "c": 0, "d": 0}


def test_amount_profile_edge_cases(spark):
    rows = [("u1", v, "1 days 00:00:00") for v in (1.0, 2.0, 4.0, 10.0)]
    rows += [("u2", 5.0, "1 days 00:00:00"), ("u3", 1.0, "1 days 00:00:00"), ("u3", 3.0, "1 days 00:00:00")]
    rows += [("u4", 7.0, "1 days 00:00:00")] * 3 + [("u5", None, "1 days 00:00:00")]
    got = {r["user"]: r for r in A.amount_profile(_trans(spark, rows)).collect()}
    u1 = got["u1"]
    assert u1["user_amount_median"] == 3.0
    assert math.isclose(u1["user_amount_std"], 4.031129, rel_tol=1e-6)
    assert math.isclose(u1["user_amount_skew"], 1.469335, rel_tol=1e-6)
    assert got["u2"]["user_amount_std"] is None and got["u2"]["user_amount_skew"] is None
    assert got["u3"]["user_amount_skew"] is None and got["u3"]["user_amount_median"] == 2.0
    assert got["u4"]["user_amount_skew"] == 0.0
    u5 = got["u5"]
    assert (u5["user_amount_cnt"], u5["user_amount_sum"], u5["user_amount_mean"], u5["user_amount_median"]) == (
        0, 0.0, None, None)


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(20):
        n = int(rng.integers(1, 40))
        rows += [(g, float(v)) for v in rng.integers(0, 15, n)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v").collect()}
    for g in range(20):
        vals = [v for k, v in rows if k == g]
        assert got[g] == float(np.median(vals))


def test_medians_of_overlapping_groups_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [(f"u{i % 7}", None if i % 11 == 0 else float(rng.integers(0, 20)), int(rng.integers(0, 9))) for i in range(400)]
    df = spark.createDataFrame([*rows, ("none", None, 3), ("low", 1.0, 0)], "user string, v double, day int")
    got = {r["user"]: r for r in exact_medians(df, "user", "v", {f"m{d}": F.col("day") > d for d in (0, 4, 8)}).collect()}
    assert set(got) == {f"u{i}" for i in range(7)}
    for user, row in got.items():
        for d in (0, 4, 8):
            values = [v for u, v, day in rows if u == user and v is not None and day > d]
            assert row[f"m{d}"] == (np.median(values) if values else None)


def test_windowed_stats_send_a_row_once_for_all_windows(spark):
    df = A.windowed_stats_wide(_trans(spark, [("u1", 1.0, "12 days 03:00:00")]), A.day_windows([7, 10, 15]) + A.hour_windows([0, 6]))
    assert "Generate" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_windowed_stats_no_passing_row_is_all_null(spark):
    df = _trans(spark, [("u", 5.0, "7 days 01:00:00"), ("u", 6.0, "7 days 02:00:00")])
    got = A.windowed_amount_stats(df, A.day_windows([7]) + A.hour_windows([24]) + A.day_windows([3])).collect()
    by = {r["tag"]: r for r in got}
    for tag in ("7d", "24h"):
        assert all(by[tag][f"amount_{s}"] is None for s in A.STAT_NAMES)
    assert by["3d"]["amount_cnt"] == 2 and by["3d"]["amount_med"] == 5.5


def test_windowed_stats_pass_with_null_amounts(spark):
    df = _trans(spark, [("u", None, "9 days 01:00:00")])
    r = A.windowed_amount_stats(df, A.day_windows([7])).collect()[0]
    assert (r["amount_cnt"], r["amount_sum"], r["amount_mean"]) == (0, 0.0, None)


def test_activity_profile(spark):
    rows = [("u", "a", "1 days 00:00:01"), ("u", "b", "1 days 00:00:02"), ("u", "c", "1 days 00:00:03"),
            ("u", "d", "2 days 00:00:00"), ("u", None, "3 days 00:00:00")]
    op = L.add_time_columns(spark.createDataFrame(rows, "user string, op_type string, tm_diff string"), False)
    r = A.activity_profile(op).collect()[0]
    assert (r["op_count"], r["click_day_max"], r["click_day_count"]) == (4, 3, 4 / 3)


def test_ratio_and_cross_key(spark):
    df = spark.createDataFrame([(1, 0, 3, None), (0, 0, None, 4)], "a long, b long, c int, d long")
    got = df.select(safe_ratio(F.col("a"), F.col("b")).alias("r"), cross_key(F.col("c"), F.col("d")).alias("k")).collect()
    assert [tuple(r) for r in got] == [(None, "3_nan"), (None, "nan_4")]


def test_set_overlap_example(spark):
    op = spark.createDataFrame([("u", "1"), ("u", "2"), ("u", None), ("v", None)], "user string, ip string")
    tr = spark.createDataFrame([("u", "2"), ("u", "3"), ("u", "4"), ("w", "9")], "user string, ip string")
    got = {r["user"]: tuple(r)[1:] for r in O.set_overlap(op, tr, "ip").collect()}
    assert got == {"u": (1, 4, 1, 2, 3), "v": (0, 0, 0, 0, 0), "w": (0, 1, 0, 1, 1)}


def test_tokens(spark):
    op = spark.createDataFrame([("u", "Ab"), ("u", "x"), ("u", None), ("u", "a-bc")], "user string, s string")
    got = sorted((r["token"], r["count"]) for r in TX.term_counts(op, ["s"]).collect())
    assert got == [("ab", 1), ("bc", 1), ("nan", 1)]


def test_tfidf_example(spark):
    rows = [("u1", "aa"), ("u1", "bb"), ("u2", "aa"), ("u3", "aa"), ("u3", "cc"), ("u3", "cc")]
    op = spark.createDataFrame(rows, "user string, s string")
    counts = TX.term_counts(op, ["s"])
    w = TX.tfidf_weights(counts, TX.token_vocabulary(counts), TX.document_counts(op, ["s"]))
    got = {(r["user"], r["token"]): r["weight"] for r in w.collect()}
    assert math.isclose(got[("u1", "aa")], 0.508542, rel_tol=1e-5)
    assert math.isclose(got[("u1", "bb")], 0.861037, rel_tol=1e-5)
    norms = {}
    for (u, _), v in got.items():
        norms[u] = norms.get(u, 0) + v * v
    assert all(math.isclose(n, 1.0) for n in norms.values())


def test_weights_stay_with_their_user_in_sparse_rows(spark):
    op = spark.createDataFrame([("u1", "aa"), ("u1", "bb"), ("u2", "aa")], "user string, op_type string")
    counts = TX.term_counts(op, ["op_type"]).localCheckpoint()
    weights = TX.tfidf_weights(counts, TX.token_vocabulary(counts).localCheckpoint(), TX.document_counts(op, ["op_type"]).localCheckpoint())
    rows = S.sparse_rows(weights.select("user", F.length("token").alias("token_index"), F.col("weight").alias("value")))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user") == 1 and "Exchange hashpartitioning(source" not in plan


def test_svd_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.poisson(1.0, size=(30, 12)).astype(float)
    x[:, 11] = 0.0
    rows = [(f"u{i:02d}", j, float(x[i, j])) for i in range(30) for j in range(12) if x[i, j] != 0]
    long = spark.createDataFrame(rows, "user string, token_index int, value double")
    v = S.right_singular_vectors(S.sparse_rows(long), 12, 10)
    got = {r["user"]: [r[f"svd_{j}"] for j in range(10)] for r in S.project(S.sparse_rows(long), v, "svd_").collect()}
    _, _, vt = np.linalg.svd(x, full_matrices=False)
    ref = vt[:10].T.copy()
    for j in range(10):
        if ref[np.argmax(np.abs(ref[:, j])), j] < 0:
            ref[:, j] *= -1
    emb = x @ ref
    for i in range(30):
        assert np.allclose(got[f"u{i:02d}"], emb[i], atol=1e-6 * np.abs(emb).max())


@pytest.mark.parametrize("n_tokens, rank", [(12, 4), (4100, 4)])
def test_svd_of_low_rank_and_of_a_large_vocabulary(spark, n_tokens, rank):
    """Beyond the rank all is exactly zero, whichever way the vectors are found."""
    rng = np.random.default_rng(9)
    x = rng.poisson(2.0, size=(20, rank)).astype(float) @ rng.poisson(0.5, size=(rank, n_tokens))
    rows = [(f"u{i:02d}", int(j), float(x[i, j])) for i, j in zip(*np.nonzero(x))]
    long = spark.createDataFrame(rows, "user string, token_index int, value double")
    v = S.right_singular_vectors(S.sparse_rows(long), n_tokens, 10)
    ref = np.linalg.svd(x, full_matrices=False)[2][:rank].T
    ref = ref * np.sign(ref[np.abs(ref).argmax(0), np.arange(rank)])
    assert np.allclose(v[:, :rank], ref, atol=1e-7) and not v[:, rank:].any()


def test_a_small_vocabulary_takes_one_pass(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.poisson(0.3, size=(150, 120)).astype(float)
    long = spark.createDataFrame([(f"u{i}", int(j), float(x[i, j])) for i, j in zip(*np.nonzero(x))], "user string, token_index int, value double")
    passes, product = [], S.gram_product
    monkeypatch.setattr(S, "gram_product", lambda rows, block: passes.append(1) or product(rows, block))
    v = S.right_singular_vectors(S.sparse_rows(long), 120, 10)
    ref = np.linalg.svd(x, full_matrices=False)[2][:10].T
    assert len(passes) == 1 and np.allclose(np.abs((v * ref).sum(0)), 1)


def test_payments_dealt_out_by_user_are_not_sent_again(spark):
    schema = "user string, platform string, tunnel_in string, tunnel_out string, type1 string, type2 string, ip string, ip_3 string, amount double, timestamp long, days_diff int, hour int, week int"
    row = ("u1", "p", None, "o", "a", "b", None, "i", 2.0, 5, 0, 0, 0)
    log = spark.createDataFrame([row, row[:5] + ("c",) + row[6:], ("u2", *[None] * 8, 5, 0, 0, 0)], schema)
    for block in (trans_block, windowed_block, pivot_block):
        plan = block(log.repartition("user"))._jdf.queryExecution().executedPlan().toString()
        assert "REPARTITION_BY_COL" in plan and "ENSURE_REQUIREMENTS" not in plan
    found = {r["user"]: tuple(r)[1:] for r in A.distinct_counts(log).collect()}
    assert found == {"u1": (1, 1, 1, 1, 1, 2, 0, 1), "u2": (1, 1, 1, 1, 1, 1, 0, 0)}


def test_feature_drift(spark):
    """The example by hand, and random columns with ties against a direct comparison."""
    rng = np.random.default_rng(8)
    rows = [(True, 1.0), (True, 2.0), (True, 3.0), (True, 4.0), (False, 3.0), (False, 4.0), (False, 5.0), (False, None)]
    frame = spark.createDataFrame([(t, v, None, float(rng.normal())) for t, v in rows], "t boolean, a double, b double, c double")
    got = {r["feature"]: tuple(r)[1:] for r in drift.feature_drift(frame, F.col("t"), ["a", "b"]).collect()}
    assert got["a"] == pytest.approx((0, 0.25, 0.5)) and got["b"] == (1.0, 1.0, None)
    groups = rng.random(3000) < 0.3
    values = {"x": rng.normal(size=3000) + 0.2 * groups, "y": rng.poisson(2, 3000).astype(float)}
    frame = spark.createDataFrame([(bool(g), float(x), float(y)) for g, x, y in zip(groups, *values.values())], "t boolean, x double, y double")
    for r in drift.feature_drift(frame, F.col("t"), ["x", "y"]).collect():
        v = values[r["feature"]].round(6)
        gaps = [abs((v[groups] <= at).mean() - (v[~groups] <= at).mean()) for at in np.unique(v)]
        assert r["ks"] == pytest.approx(max(gaps))


def test_embedding_pads_low_rank(spark):
    rows = [("u1", "aa"), ("u2", "bb"), ("u3", "aa")]
    op = spark.createDataFrame(rows, "user string, op_mode string")
    out = behaviour_embeddings_long(spark, op, "count", ["op_mode"]).collect()
    assert len(out) == 3
    assert all(r["svd_2"] == 0.0 and r["svd_9"] == 0.0 for r in out)


def test_target_encoding_examples(spark):
    rows = [("p", "a", 0, 1), ("q", "a", 1, 0), ("r", "a", 1, 1), ("s", "b", 0, 0)]
    lab = spark.createDataFrame(rows, "user string, f string, fold int, label int")
    got = {r["user"]: r["encoding"] for r in E.target_encode_oof(lab, ["f"]).collect()}
    assert got == {"p": 0.5, "q": 1.0, "r": 1.0, "s": 0.5}
    lab2 = spark.createDataFrame([("p", "a", 1), ("q", "a", 0), ("r", "a", 1), ("s", "b", 0)],
                                 "user string, f string, label int")
    test = spark.createDataFrame([("x", "a"), ("y", "b"), ("z", "z"), ("n", None)], "user string, f string")
    got = {r["user"]: r["encoding"] for r in E.target_encode_holdout(lab2, test, ["f"]).collect()}
    assert math.isclose(got["x"], 2 / 3) and got["y"] == 0.0 and got["z"] == 0.5 and got["n"] == 0.5


def test_folds_balanced_and_stable(spark):
    rows = [(f"user{i}", int(i % 7 == 0)) for i in range(503)]
    df = spark.createDataFrame(rows, "user string, label int")
    a = {r["user"]: r["fold"] for r in E.stratified_folds(df, 5, 44).collect()}
    b = {r["user"]: r["fold"] for r in E.stratified_folds(df.repartition(7).orderBy(F.rand(1)), 5, 44).collect()}
    assert a == b
    for lab in (0, 1):
        sizes = [sum(1 for u, f in a.items() if f == k and int(u[4:]) % 7 == 0) == lab for k in range(5)]
        counts = [sum(1 for u, f in a.items() if f == k and (int(u[4:]) % 7 == 0) == bool(lab)) for k in range(5)]
        assert max(counts) - min(counts) <= 1, (sizes, counts)


def test_folds_follow_from_keys_and_labels_alone(spark):
    people = spark.createDataFrame([(f"u{i}", i % 3 == 0, "x" * i) for i in range(60)], "user string, risky boolean, long string").select(
        "user", F.col("risky").cast("int").alias("label"), "long")
    whole, short = (E.stratified_folds(people, 5, 1, counted=c).collect() for c in (None, people.select("user", "label")))
    assert sorted(whole) == sorted(short) and len(whole) == 60


def test_order_events_law(spark):
    rows = [("u", 5), ("u", 1), ("u", 5), ("u", 3), ("v", 2), ("v", 2)]
    df = spark.createDataFrame(rows, "user string, timestamp long")
    got = sorted((r["user"], r["seq"], r["timestamp"]) for r in L.order_events(df).collect())
    assert [s for u, s, _ in got if u == "u"] == [1, 2, 3, 4]
    assert [t for u, _, t in got if u == "u"] == [1, 3, 5, 5]
    assert [s for u, s, _ in got if u == "v"] == [1, 2]


def test_dedup_counts_copies(spark):
    df = spark.createDataFrame([("u", None), ("u", None), ("u", "x")], "user string, ip string")
    got = sorted((r["ip"] or "", r["copies"]) for r in L.dedup_rows(df, "copies").collect())
    assert got == [("", 2), ("x", 1)]


def test_approx_median_rank_bound(spark):
    rng = np.random.default_rng(11)
    vals = [float(v) for v in rng.exponential(50.0, 3000).round(2)]
    df = spark.createDataFrame([("u", v, "1 days 00:00:00") for v in vals], "user string, amount double, tm_diff string")
    r = A.approx_amount_median(df).collect()[0]
    s = sorted(vals)
    n = len(s)
    ranks = [i + 1 for i, v in enumerate(s) if v == r["amount_median_approx"]]
    assert r["n_amounts"] == n
    assert any(abs(k - (n + 1) / 2) <= 0.01 * n + 1 for k in ranks)
