"""Hard negatives: for an anchor and a positive, the closest rows of other labels in a window below the positive's score.

Anchors meet all rows in blocks of bounded size.  In a block, an inverted index
of the data lists for each run of dimensions the vectors that need it: the
dimensions behind the point where a vector's remaining norm can't reach the
threshold any more are left out.  Partial scores are added up along the index,
vectors that no anchor can reach are dropped on the way, and what passes the
bound is completed.  Thresholds start at the top of each window and are lowered,
for the anchors whose windows are not full yet, down to its bottom.

Scores are exact integer products.  Equal vectors of one label are compared once
and stand for their smallest ids.  A row takes no part if its id, label or
vector is null, if the vector is empty or holds a null or non-finite component,
or if its scaled norm is 2**31 or more, as its scores might not fit a long.
Vectors of different lengths have no score with each other.  Repeated ids count
once for each different vector and label.  Few rows, or none, give what there is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written

#: Distinct vectors and anchors in one comparison, about; anchors compared at a time; dimensions in a run of the index.
PIECE = 8192
BLOCK = 4096
TOGETHER = 128
RUN = 8
#: Steps in which a threshold goes from the top of a window to its bottom.
STEPS = 6


def scaled_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: each component of ``embedding`` times ``scale``, rounded down."""
    x = F.col("embedding")
    wrong = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) * scale >= 2.0**31))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    return (table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(x) > 0) & ~wrong)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                    F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))
            .where(norm < 2.0**62))


class Index:
    """Data vectors by runs of dimensions, with the norm that remains behind each run."""

    def __init__(self, data: np.ndarray):
        self.dims = np.argsort(-(data.astype(np.float64) ** 2).sum(0), kind="stable")  # what says most comes first
        self.edges = [*range(0, data.shape[1], RUN), data.shape[1]]
        self.data, self.norms = data[:, self.dims], self._remaining(data)

    def _remaining(self, x: np.ndarray) -> np.ndarray:
        """Norms of what follows each edge, a little above the true ones."""
        squares = x[:, self.dims].astype(np.float64) ** 2
        behind = np.concatenate([np.cumsum(squares[:, ::-1], 1)[:, ::-1], np.zeros((len(x), 1))], 1)
        return np.sqrt(behind[:, self.edges]) * (1 + 1e-9)

    def reach(self, queries: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs (query, vector) and their scores: all that reach the query's threshold, and maybe a few just below."""
        norms, queries = self._remaining(queries), queries[:, self.dims]
        least, last = (thresholds - np.abs(thresholds) * 1e-9)[:, None], len(self.edges) - 1
        needed = self.norms[:, :last] * norms.max(0)[:last] >= least.min()
        depth = np.where(needed.all(1), last, needed.argmin(1))  # how many runs list the vector
        who = np.argsort(-depth, kind="stable")[: np.count_nonzero(depth)]
        scores = np.zeros((len(queries), len(who)), self.data.dtype)
        for run in range(last):
            n, dims = np.count_nonzero(depth[who] > run), slice(self.edges[run], self.edges[run + 1])
            scores[:, :n] += queries[:, dims] @ self.data[who[:n], dims].T
            if run % 2 and run + 1 < last:
                at = np.minimum(depth[who], run + 1)
                alive = (scores + norms[:, at] * self.norms[who, at] >= least).any(0)
                if 2 * np.count_nonzero(alive) < len(who):
                    who, scores = who[alive], scores[:, alive]
        at = depth[who]
        query, place = np.nonzero(scores + norms[:, at] * self.norms[who, at] >= least)
        score, vector, at = scores[query, place], who[place], at[place]
        for run in range(int(at.min(initial=last)), last):  # what the index left out
            rest, dims = np.flatnonzero(at <= run), slice(self.edges[run], self.edges[run + 1])
            for part in np.array_split(rest, len(rest) // (1 << 16) + 1):
                score[part] += (queries[query[part], dims] * self.data[vector[part], dims]).sum(1)
        enough = score >= least[query, 0]
        return query[enough], vector[enough], score[enough]


def _first(groups: np.ndarray, most: int) -> np.ndarray:
    """Which rows are among the first ``most`` of their group, for groups in rising order."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups) < most


def fill_windows(queries: np.ndarray, low: np.ndarray, top: np.ndarray, data: np.ndarray, allowed, most: int) -> Iterator[np.ndarray]:
    """Rows (query, window, vector, score) with the first ``most`` vectors of each window, higher scores first, then earlier vectors.

    A query's windows are its scores from ``low`` to ``top``, a row of each for
    every query.  ``allowed`` tells for pairs whether they count at all.
    """
    norm = [np.sqrt((x.astype(np.float64) ** 2).sum(1)) for x in (queries, data)]
    exact = np.float64 if norm[0].max(initial=0) * norm[1].max(initial=0) < 2.0**52 else np.int64
    index, queries = Index(data.astype(exact)), queries.astype(exact)
    reach = norm[0] * norm[1].max(initial=0) + 1
    real = low <= top
    highest = np.clip(np.where(real, top, low.min()).max(1), -reach, reach)
    lowest = np.clip(np.where(real, low, top.max()).min(1), -reach, reach)
    for first in range(0, len(queries), TOGETHER):
        left = np.arange(first, min(first + TOGETHER, len(queries)))
        left = left[real[left].any(1)]
        for step in range(1, STEPS + 1):
            if not len(left):
                break
            threshold = highest[left] - (highest[left] - lowest[left]) * (step / STEPS) if step < STEPS else lowest[left]
            query, vector, score = index.reach(queries[left], threshold)
            score = score.astype(np.int64)
            good = allowed(left[query], vector)
            query, vector, score = query[good], vector[good], score[good]
            order = np.lexsort((vector, -score, query))
            query, vector, score = query[order], vector[order], score[order]
            full, found = np.full(len(left), True), []
            for window in range(low.shape[1]):
                lows, tops = low[left, window], top[left, window]
                inside = np.flatnonzero((score >= lows[query]) & (score <= tops[query]))
                full &= (np.bincount(query[inside], minlength=len(left)) >= most) | (lows >= threshold) | (lows > tops)
                inside = inside[_first(query[inside], most)]
                found.append((query[inside], np.full(len(inside), window), vector[inside], score[inside]))
            if step == STEPS:
                full[:] = True
            query, *rest = map(np.concatenate, zip(*found))
            yield np.stack([left[query], *rest], 1)[full[query]]
            left = left[~full]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_in_windows(anchors: DataFrame, points: DataFrame, same_label: bool, most: int) -> DataFrame:
    """``anchor_id``, ``key``, ``window``, ``rank``, ``vec_id`` and ``score``: the first rows in each window of every anchor.

    ``anchors`` has ``anchor_id``, ``key``, ``label``, ``vector`` and the arrays
    ``low`` and ``top``; ``points`` has ``label``, ``vector`` and ``ids``.
    """
    blocks, pieces = (-(-table.count() // size) for table, size in ((anchors, BLOCK), (points, PIECE)))

    def compare(asked: pa.Table, data: pa.Table) -> pa.Table:
        if not len(asked) or not len(data):
            return FOUND.empty_table()
        ids = data["ids"].combine_chunks()
        first_id = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
        data = data.take(np.argsort(first_id, kind="stable"))  # ties go to the smaller id
        ids = data["ids"].combine_chunks()
        every, starts = ids.flatten().to_numpy(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
        count = np.diff(starts)
        anchor, label, data_label = asked["anchor_id"].to_numpy(), asked["label"].to_numpy(), data["label"].to_numpy()

        def allowed(query: np.ndarray, vector: np.ndarray) -> np.ndarray:
            itself = (count[vector] == 1) & (every[starts[vector]] == anchor[query])
            return ((label[query] == data_label[vector]) == same_label) & ~itself

        rows = np.concatenate([np.zeros((0, 4), np.int64), *fill_windows(
            _matrix(asked["vector"]), _matrix(asked["low"]), _matrix(asked["top"]), _matrix(data["vector"]), allowed, most)])
        query, window, vector, score = np.repeat(rows, count[rows[:, 2]], axis=0).T
        turn = np.arange(len(vector)) - np.repeat(np.cumsum(count[rows[:, 2]]) - count[rows[:, 2]], count[rows[:, 2]])
        vec_id = every[starts[vector] + turn]
        other = vec_id != anchor[query]
        query, window, vec_id, score = query[other], window[other], vec_id[other], score[other]
        order = np.lexsort((vec_id, -score, window, query))
        order = order[_first((query * (window.max(initial=0) + 1) + window)[order], most)]
        query = query[order]
        return pa.table([anchor[query], asked["key"].to_numpy()[query], window[order], vec_id[order], score[order]], schema=FOUND)

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(n, 1) - 1).cast("long")))

    dealt = anchors.withColumns({"block": F.pmod("key", F.lit(max(blocks, 1))), "size": F.size("vector")}).withColumn("piece", numbers(pieces))
    spread = points.withColumns({"piece": F.pmod(F.xxhash64("vector", "label"), F.lit(max(pieces, 1))), "size": F.size("vector")}).withColumn("block", numbers(blocks))
    by = ["size", "block", "piece"]
    found = dealt.groupBy(*by).cogroup(spread.groupBy(*by)).applyInArrow(
        compare, "anchor_id long, key long, window long, vec_id long, score long")
    in_order = Window.partitionBy("anchor_id", "key", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, most: int = 10, low: int = 30, top: int = 90) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` comes from ``scaled_vectors`` and ``is_anchor`` is a condition on
    it.  An anchor's positives are its closest rows of the same label; negatives
    score from ``low`` to ``top`` percent of the positive.
    """
    vectors = written(vectors.select("vec_id", "label", "vector").distinct(), "vectors")
    smallest = Window.partitionBy("label", "vector").orderBy("vec_id")
    kept = max(positives, most) + 1  # an anchor may find itself
    points = written(vectors.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= kept)
                     .groupBy("label", "vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "points")
    anchors = written(vectors.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.xxhash64("vec_id", "label", "vector").alias("key"),
                                                      "label", "vector"), "anchors")
    anywhere = {"low": F.array(F.lit(-(2**62))), "top": F.array(F.lit(2**62))}
    found = written(best_in_windows(anchors.withColumns(anywhere), points, True, positives), "positives").select(
        "anchor_id", "key", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    score = F.sort_array(F.collect_list(F.struct("window", "positive_score")))["positive_score"]
    scores = found.groupBy("anchor_id", "key").agg(score.alias("scores")).withColumn(  # as many for every anchor; 1 to 0 is no window
        "scores", F.concat("scores", F.array_repeat(F.lit(None).cast("long"), F.lit(positives) - F.size("scores"))))
    windows = written(anchors.join(scores, ["anchor_id", "key"]).select(
        "anchor_id", "key", "label", "vector",
        F.transform("scores", lambda p: F.coalesce(F.ceil(p.cast("decimal(22,0)") * low / 100).cast("long"), F.lit(1))).alias("low"),
        F.transform("scores", lambda p: F.coalesce(F.floor(p.cast("decimal(22,0)") * top / 100).cast("long"), F.lit(0))).alias("top")), "windows")
    return best_in_windows(windows, points, False, most).join(found, ["anchor_id", "key", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


FOUND = pa.schema([(c, pa.int64()) for c in ("anchor_id", "key", "window", "vec_id", "score")])
