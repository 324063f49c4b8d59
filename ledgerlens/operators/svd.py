"""Truncated SVD of a sparse user-by-token matrix by block Krylov iteration.

The matrix X has one row for each user: its token numbers and their values.
What is needed of X'X is its product with a block of a few columns, which is one
pass over the rows: every task multiplies its rows by the block and by the result
again, and sums for each token are added up across tasks.  The columns found so
far span a space that soon holds the leading singular vectors.  With a vocabulary
of at most ``BASIS`` tokens the first block spans the whole space, so one pass is
enough.  With a larger one X'X itself is never built, so memory grows with the
vocabulary and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import KEY

# Columns of a block, and the most columns that are kept before the search starts anew from the best ones.
BLOCK = 64
BASIS = 384
# A block is sent to the tasks in parts of at most this many bytes.
MOST_SENT = 128 << 20
# Values that a task multiplies at a time.
AT_ONCE = 1 << 16
# What is left of a singular vector after a pass counts as none below this share of its eigenvalue.
ACCURACY = 1e-10
# Singular values below this share of the largest are rounding error and count as zero.
LEAST_SHARE = 1e-7
MOST_PASSES = 200


def sparse_rows(long: DataFrame, key: str = KEY) -> DataFrame:
    """(key, tokens, values): one row for each user, which holds at most the vocabulary."""
    cells = F.sort_array(F.collect_list(F.struct(F.col("token_index").alias("i"), F.col("value").alias("v"))))
    return long.groupBy(key).agg(cells.alias("c")).select(key, F.col("c.i").alias("tokens"), F.col("c.v").alias("values"))


def _runs(batch: pa.RecordBatch, at: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """A batch's rows in runs of bounded size: first and last row, each value's row in the run, token and value."""
    tokens, values = batch.column(at), batch.column(at + 1)
    ends = tokens.offsets.to_numpy()
    t, x = tokens.values.to_numpy(), values.values.to_numpy()
    start = values.offsets.to_numpy()[0] - ends[0]
    cuts = np.flatnonzero(np.diff((ends[1:] - ends[0]) // AT_ONCE)) + 1
    for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
        span = slice(ends[first], ends[last])
        yield first, last, np.repeat(np.arange(last - first), np.diff(ends[first : last + 1])), t[span], x[span.start + start : span.stop + start]


def _summed(group: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``rows`` by group number."""
    return np.stack([np.bincount(group, column, n) for column in rows.T], 1)


def gram_product(rows: DataFrame, block: np.ndarray) -> np.ndarray:
    """X'X times ``block``, in one pass over the rows."""
    n, parts = len(block), []
    width = max(1, min(block.shape[1], MOST_SENT // (8 * n)))
    for first in range(0, block.shape[1], width):
        sent = rows.sparkSession.sparkContext.broadcast(block[:, first : first + width])
        names = [f"v{j}" for j in range(sent.value.shape[1])]

        def multiply(batches: Iterator[pa.RecordBatch], sent=sent, names=names) -> Iterator[pa.RecordBatch]:
            factor = sent.value
            total = np.zeros_like(factor)
            for batch in batches:
                for a, b, row, token, value in _runs(batch, 0):
                    if n <= BASIS:  # short enough rows to write out their zeros
                        dense = np.bincount(row * n + token, value, (b - a) * n).reshape(b - a, n)
                        total += dense.T @ (dense @ factor)
                    else:
                        product = _summed(row, value[:, None] * factor[token], b - a)
                        total += _summed(token, value[:, None] * product[row], n)
            found = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *(pa.array(c) for c in total[found].T)], names=["t", *names])

        sums = rows.select("tokens", "values").mapInArrow(multiply, "t int, " + ", ".join(f"{c} double" for c in names))
        found = sums.groupBy("t").agg(*[F.sum(c).alias(c) for c in names]).toPandas()  # a row for each token
        part = np.zeros((n, len(names)))
        part[found["t"].to_numpy(np.int64)] = found[names].to_numpy()
        parts.append(part)
        sent.destroy()
    return np.concatenate(parts, 1)


def _new_directions(block: np.ndarray, basis: np.ndarray, scale: float) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to ``basis``; directions of rounding error are left out."""
    for _ in range(2):  # once more for what rounding has left
        block = block - basis @ (basis.T @ block)
    u, s, _ = np.linalg.svd(block, full_matrices=False)
    u = u[:, s > scale * 1e-13]
    return np.linalg.qr(u - basis @ (basis.T @ u))[0] if u.shape[1] else u


def right_singular_vectors(rows: DataFrame, n_cols: int, k: int) -> np.ndarray:
    """An n_cols x k matrix whose columns are the top-k right singular vectors.

    ``rows`` comes from ``sparse_rows`` and is read many times, so write it
    first.  Each vector is signed so that its entry of largest magnitude (the
    first such entry on ties) is positive.  Columns beyond the rank are zero.
    """
    out = np.zeros((n_cols, k))
    if n_cols == 0:
        return out
    start = np.random.default_rng(2020).normal(size=(n_cols, n_cols if n_cols <= BASIS else BLOCK))
    block = np.linalg.qr(start)[0]
    basis, images = np.zeros((n_cols, 0)), np.zeros((n_cols, 0))
    for _ in range(MOST_PASSES):
        image = gram_product(rows, block)
        basis, images = np.concatenate([basis, block], 1), np.concatenate([images, image], 1)
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        top = max(float(values[0]), 0.0)
        wanted = int((values[:k] > top * LEAST_SHARE**2).sum())
        found = basis @ turn[:, :wanted]
        left = np.linalg.norm(images @ turn[:, :wanted] - found * values[:wanted], axis=0)
        block = _new_directions(image, basis, top)
        if not block.shape[1] or (wanted == min(k, n_cols) and (left <= np.maximum(ACCURACY * values[:wanted], 1e-14 * top)).all()):
            break
        if basis.shape[1] + block.shape[1] > BASIS:
            best = turn[:, : 2 * BLOCK]
            basis, images = basis @ best, images @ best
            block = _new_directions(images - basis * values[: best.shape[1]], basis, top)[:, :BLOCK]
            if not block.shape[1]:
                break
    lead = np.take_along_axis(found, np.abs(np.round(found, 12)).argmax(0)[None], 0) if wanted else np.ones((1, 0))
    out[:, :wanted] = found * np.where(lead < 0, -1, 1)
    return out


def project(rows: DataFrame, v: np.ndarray, prefix: str, key: str = KEY) -> DataFrame:
    """(key, prefix_0..prefix_{k-1}) = each user's row of X times V, without a shuffle."""
    names = [f"{prefix}{j}" for j in range(v.shape[1])]
    sent = rows.sparkSession.sparkContext.broadcast(v)  # a few numbers for each token of the vocabulary

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, row, token, value in _runs(batch, 1):
                product = _summed(row, value[:, None] * sent.value[token], b - a)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *(pa.array(c) for c in product.T)], names=[key, *names])

    return rows.select(key, "tokens", "values").mapInArrow(multiply, f"{key} string, " + ", ".join(f"{c} double" for c in names))
