"""Hard negatives against a comparison of all pairs, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import negatives

VECTORS = "vec_id long, embedding array<float>, label int, key string, vector string"


def plain(rows, positives=5, most=10):
    used = []
    for vec_id, x, label, *_ in rows:
        if vec_id is None or label is None or not x or any(v is None or not np.isfinite(v) for v in x):
            continue
        used.append((vec_id, label, tuple(int(np.floor(float(np.float32(v)) * 256)) for v in x)))
    used, out = sorted(set(used)), set()
    for a, la, x in used:
        if a % 4:
            continue
        scored = [(-sum(p * q for p, q in zip(x, y)), b, lb) for b, lb, y in used if b != a and len(y) == len(x)]
        for p, positive, _ in sorted(s for s in scored if s[2] == la)[:positives]:
            inside = sorted((n, b) for n, b, lb in scored if lb != la and 30 * -p <= 100 * -n <= 90 * -p)[:most]
            out |= {(a, positive, i, b, -p, -n) for i, (n, b) in enumerate(inside, 1)}
    return out


def made_up(seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, 20))
    rows = [(i, (centres[i % 4] + rng.normal(size=20) * (0.3 + i % 3)).tolist(), int(rng.integers(0, 3)), "x", "y") for i in range(220)]
    rows += [(300 + i, rows[3][1], 1 + i % 2, "x", "y") for i in range(40)]  # equal vectors
    rows += [(400 + i, [0.0] * 20, i % 2, "x", "y") for i in range(5)]
    rows += [(8, rows[9][1], 2, "x", "y"), rows[4], rows[4]]  # a repeated id, repeated rows
    rows += [(500, [1.0, 2.0], 0, "x", "y"), (504, [1.0, 1.0], 0, "x", "y"), (505, [0.5, 0.5], 1, "x", "y")]  # another length
    odd = [(None, [1.0] * 20, 1), (600, None, 1), (604, [], 1), (608, [1.0] * 20, None), (612, [float("nan")] * 20, 1),
           (616, [float("inf")] * 20, 1), (620, [None] * 20, 1)]
    return [*rows, *((*r, "x", "y") for r in odd)]


@pytest.mark.parametrize("piece, block", [(8192, 4096), (40, 16)])
def test_negatives_match_all_pairs(spark, monkeypatch, piece, block):
    monkeypatch.setattr(negatives, "PIECE", piece)
    monkeypatch.setattr(negatives, "BLOCK", block)
    rows = made_up(piece)
    found = negatives.hard_negatives(negatives.scaled_vectors(spark.createDataFrame(rows, VECTORS)), F.col("vec_id") % 4 == 0).collect()
    assert {tuple(r) for r in found} == plain(rows) and len(found) == len({tuple(r) for r in found})


def test_large_components_stay_exact(spark):
    rows = [(i, [1e6 + i / 256, 3.0 * i], i % 2, "x", "y") for i in range(12)] + [(20, [1e30, 1.0], 0, "x", "y")]
    found = negatives.hard_negatives(negatives.scaled_vectors(spark.createDataFrame(rows, VECTORS)), F.col("vec_id") % 4 == 0).collect()
    assert {tuple(r) for r in found} == plain(rows[:-1])


def test_no_vectors(spark):
    none = negatives.scaled_vectors(spark.createDataFrame([], VECTORS))
    assert negatives.hard_negatives(none, F.lit(True)).count() == 0


def test_an_index_lists_fewer_dimensions_for_high_thresholds_and_loses_no_pair():
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(500, 32)) * np.geomspace(50, 0.5, 32)).round()
    queries = data[:40]
    scores = queries @ data.T
    for threshold in (-1e9, 0.0, 2000.0, 9000.0):
        query, vector, score = negatives.Index(data).reach(queries, np.full(40, threshold))
        assert {*zip(query.tolist(), vector.tolist())} == {*zip(*map(np.ndarray.tolist, np.nonzero(scores >= threshold)))}
        assert (score == scores[query, vector]).all()
