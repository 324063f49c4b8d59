"""Locality-preserving document fingerprints from byte triplets.

Every text is read as bytes.  Each window of four bytes gives three triplets,
and each triplet is hashed to one of 128 buckets.  A bucket's code says in
which quartile of all buckets its count lies.  The fingerprint holds the codes,
the length on a log scale, and how far apart the quartiles are.  A small change
of the text moves few codes, so the difference of two fingerprints is small.

Equal texts have equal fingerprints.  A null text counts as empty; texts of
fewer than four bytes have no triplets and differ by their length only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.texts import laid_out, slices

BUCKETS = 128
#: What a bucket adds to the difference when its two quartile codes lie 0 to 3 apart.
STEP = np.array([0, 1, 2, 6], np.int64)
#: Differences of this size and beyond count as no likeness at all.
MOST = 300


def _buckets(data: np.ndarray) -> list[np.ndarray]:
    wide = data.astype(np.uint32)
    a, b, c = (wide * np.uint32(m) for m in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))
    n = max(0, len(data) - 3)
    parts = [a[:n] + b[1 : n + 1] + c[2 : n + 2], a[:n] + b[1 : n + 1] + c[3 : n + 3] + np.uint32(0x27D4EB2F),
             a[:n] + b[2 : n + 2] + c[3 : n + 3] + np.uint32(0x165667B1)]
    return [(((p ^ (p >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(25)).astype(np.uint8) for p in parts]


def fingerprints(texts: list[str | None]) -> list[str]:
    out = []
    for _, run in slices(texts):
        data, starts = laid_out(run)
        hashed = _buckets(data)
        counts = np.array([sum(np.bincount(h[s + 1 : max(s + 1, e - 3)], minlength=BUCKETS) for h in hashed)
                           for s, e in zip(starts[:-1].tolist(), starts[1:].tolist())])
        quarter = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
        codes = (counts[:, :, None] > quarter[:, None, :]).sum(2).astype(np.uint8)
        packed = codes[:, 0::4] | codes[:, 1::4] << 2 | codes[:, 2::4] << 4 | codes[:, 3::4] << 6
        length = np.minimum(255, np.round(8 * np.log2(1 + np.array([len(x) for x in run])))).astype(np.uint8)
        spread = (15 * quarter[:, :2] // np.maximum(1, quarter[:, 2:])).astype(np.uint8)
        head = np.stack([length, spread[:, 0] | spread[:, 1] << 4], axis=1)
        out += [row.tobytes().hex() for row in np.hstack([head, packed])]
    return out


def differences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Difference scores of fingerprints given as rows of bytes."""
    total = np.minimum(24, np.abs(left[:, 0].astype(int) - right[:, 0].astype(int)))
    for shift in (0, 4):
        total += np.abs((left[:, 1] >> shift & 15).astype(int) - (right[:, 1] >> shift & 15).astype(int))
    for shift in (0, 2, 4, 6):
        apart = np.abs((left[:, 2:] >> shift & 3).astype(int) - (right[:, 2:] >> shift & 3).astype(int))
        total += STEP[apart].sum(1)
    return total


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """1 for equal fingerprints, falling to 0 at the difference ``MOST``; null if either is null."""
    out, there = pd.Series(np.nan, left.index, dtype="float64"), left.notna() & right.notna()
    if there.any():
        rows = [np.frombuffer(bytes.fromhex("".join(x[there])), np.uint8).reshape(int(there.sum()), -1) for x in (left, right)]
        out[there] = 1 - np.minimum(MOST, differences(*rows)) / MOST
    return out


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprint columns (``{text column: new name}``); all other columns and rows stay."""
    keep = [c for c in df.columns if c not in columns]
    schema = df.select(*keep).schema
    for name in columns.values():
        schema = schema.add(name, "string")

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array(fingerprints(c.to_pylist()), pa.string()) for c in batch.columns[len(keep) :]]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *made], names=schema.names)

    return df.select(*keep, *columns).mapInArrow(make, schema)
