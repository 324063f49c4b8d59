"""Exact top-k search by inner product as a Voronoi join.

Queries are grouped by their nearest pivot.  For a group with pivot p whose
members lie within r of it, every member's product with a vector x lies within
``r * |x|`` of ``p . x``.  Summaries of these lower bounds, k for each group and
task, give a score that each member surely reaches k times; a vector whose upper
bound is below it can't be in any member's top k and is not sent there.  The
vectors that are sent are compared in bounded pieces, and the pieces' best k are
merged.

Equal vectors are compared once and stand for their k smallest ids, so a very
common vector costs no more than a rare one.  A vector that is null, empty, or
holds a null or non-finite component takes no part; neither do null ids.
Repeated ids count once for each different vector.  Fewer than k vectors give
as many rows as there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written

#: Distinct vectors that one comparison holds, about.
PIECE = 8192
MOST_PIVOTS = 1024


def whole_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down; rows that take no part are left out."""
    x = F.col("embedding")
    wrong = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & ~wrong)
            .select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("vector")))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def top_products(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the k largest products with other rows, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers, one length for all);
    ``is_query`` is a condition on it.
    """
    more = k + 1  # a query finds itself too
    vectors = written(vectors, "vectors")
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    points = written(vectors.distinct().withColumn("n", F.row_number().over(by_vector)).where(f"n <= {more}")
                     .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "points")
    asked = written(vectors.where(is_query).select("vector").distinct(), "queries")
    n_points, n_queries = points.count(), asked.count()
    n_pivots = min(MOST_PIVOTS, max(1, math.isqrt(n_queries) // 4))
    chosen = asked.orderBy(F.xxhash64("vector"), "vector").limit(n_pivots).toPandas()["vector"]
    empty = "query_id long, rank int, vec_id long, score long"
    if not len(chosen):
        return vectors.sparkSession.createDataFrame([], empty)
    pivots = np.array(chosen.tolist(), np.float64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0))
            far = (x * x).sum(1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(1)
            near = far.argmin(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(near.astype(np.int32)),
                                              pa.array(np.sqrt(np.maximum(0, far[np.arange(len(x)), near])))], names=["vector", "cell", "far"])

    grouped = written(asked.mapInArrow(assign, "vector array<int>, cell int, far double"), "query-cells")
    reach = np.full(len(pivots), -1.0)
    for row in grouped.groupBy("cell").agg(F.max("far").alias("r")).collect():  # one row for each pivot
        reach[row["cell"]] = row["r"] + 1e-6

    def bounds(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle, slack = x @ pivots.T, np.sqrt((x * x).sum(1))[:, None] * np.maximum(0, reach)
        return middle - slack, middle + slack

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((0, len(pivots)))
        for batch in batches:
            lower = np.repeat(bounds(_matrix(batch.column(0)))[0], np.array([len(i) for i in batch.column(1)]), axis=0)
            best = -np.sort(-np.concatenate([best, lower]), axis=0)[:more]
        cells = np.tile(np.arange(len(pivots), dtype=np.int32), len(best))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(best.ravel())], names=["cell", "least"])

    by_cell = Window.partitionBy("cell").orderBy(F.desc("least"))
    summary = (points.mapInArrow(summarise, "cell int, least double").withColumn("n", F.row_number().over(by_cell))
               .where(f"n = {more}").select("cell", "least").collect())
    floor = np.full(len(pivots), -np.inf)  # with fewer than k + 1 rows, all are needed
    for row in summary:
        floor[row["cell"]] = row["least"] - 1e-6
    floor[reach < 0] = np.inf
    pieces = -(-n_points // PIECE)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, cell = np.nonzero(bounds(_matrix(batch.column(0)))[1] >= floor)
            sent = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), *sent.columns], names=["cell", "vector", "ids"])

    def solve(queries: pa.Table, data: pa.Table) -> pa.Table:
        if not len(queries) or not len(data):
            return FOUND.empty_table()
        ids = data["ids"].to_pylist()
        order = np.array(sorted(range(len(ids)), key=lambda i: ids[i][0]))
        q, x = _matrix(queries["vector"]), _matrix(data["vector"])[order]
        rows, n = [], len(order)
        for first in range(0, len(q), 256):
            scores = (q[first : first + 256] @ x.T).astype(np.int64)
            ranked = scores * n - np.arange(n)  # ties go to the smaller first id
            top = np.argpartition(-ranked, min(more, n) - 1, axis=1)[:, :more]
            for score, at in zip(np.take_along_axis(scores, top, 1).tolist(), top.tolist()):
                found = sorted((-s, i) for s, a in zip(score, at) for i in ids[order[a]])[:more]
                rows.append([{"worst": s, "vec_id": i} for s, i in found])
        return pa.table([queries["vector"].combine_chunks(), pa.array(rows, FOUND.field("best").type)], schema=FOUND)

    sent = points.mapInArrow(replicate, "cell int, vector array<int>, ids array<long>")
    sent = sent.withColumn("piece", F.pmod(F.xxhash64("vector"), F.lit(pieces)).cast("int"))
    spread = grouped.select("cell", "vector", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("piece"))
    best = (spread.groupBy("cell", "piece").cogroup(sent.groupBy("cell", "piece"))
            .applyInArrow(solve, "vector array<int>, best array<struct<worst: long, vec_id: long>>"))
    merged = best.groupBy("vector").agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, more).alias("best"))
    asking = vectors.where(is_query).select(F.col("vec_id").alias("query_id"), "vector").distinct()
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return (asking.join(merged, "vector").select("query_id", F.posexplode(others).alias("at", "found"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", (-F.col("found.worst")).alias("score")))


FOUND = pa.schema([("vector", pa.list_(pa.int32())), ("best", pa.list_(pa.struct([("worst", pa.int64()), ("vec_id", pa.int64())])))])
