"""Near-duplicate groups from 64-bit similarity fingerprints.

A text's words are lower-cased (A to Z) and every run of ``shingle`` words is
hashed; bit i of the fingerprint is set if it is set in more than half of the
hashes.  Two fingerprints are linked if at most ``MOST_BITS`` bits differ.

The links are found exactly without comparing all pairs.  The 64 bits are cut
into seven blocks; four differing bits leave at least three blocks untouched, so
a linked pair agrees on some three blocks.  Each fingerprint is dealt once for
each choice of three, and only fingerprints that meet there are compared.  Of
the links inside one meeting place only a spanning forest goes on, so a large
group of copies costs one row for each member.

A text without words, or a null one, has fingerprint 0 and is linked like any
other.  Copies share a fingerprint and are grouped before anything is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import smallest_reachable
from ledgerlens.llm.tables import written

MOST_BITS = 4
BLOCKS = 7
AGREEING = BLOCKS - MOST_BITS
_CUTS = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]


def fingerprint(text: str | None, shingle: int = 4) -> int:
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 16):
        hashes = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[i : i + (1 << 16)].tolist(), ends[i : i + (1 << 16)].tolist())]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, keep: list[str], shingle: int = 4, name: str = "fingerprint") -> DataFrame:
    """The columns ``keep`` and, as ``name``, the fingerprint (a signed long with the 64 bits) for every row."""
    schema = docs.select(*keep).schema.add(name, "long")

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(len(keep))], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], made], names=schema.names)

    return docs.select(*keep, F.col("text").alias("__text")).mapInArrow(make, schema)


def _forest(prints: np.ndarray, most_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints connected within ``prints``, one fewer than each group has members."""
    left = prints
    while len(left) > 1:
        edge, left = [left[0]], left[1:]
        while edge and len(left):
            at = edge.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= most_bits
            if near.any():
                found = left[near]
                yield from ((int(at), int(x)) for x in found)
                edge.extend(found)
                left = left[~near]


def links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values of column ``fingerprint`` that connect all within ``most_bits`` bits."""
    if most_bits > MOST_BITS:
        raise ValueError(f"the blocks find pairs of up to {MOST_BITS} differing bits")
    masks = []
    for chosen in combinations(range(BLOCKS), AGREEING):
        mask = sum((1 << _CUTS[i + 1]) - (1 << _CUTS[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; a key's rows may go over the end of a batch."""
        held_keys, held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                held_keys = np.concatenate([held_keys, batch.column(0).to_numpy()])
                held = np.concatenate([held, batch.column(1).to_numpy()])
            edges = np.concatenate([[0], np.flatnonzero(held_keys[1:] != held_keys[:-1]) + 1]) if len(held_keys) else np.zeros(1, int)
            if batch is None:
                edges = np.concatenate([edges, [len(held_keys)]])
            long = np.flatnonzero(np.diff(edges) > 1)
            found = [x for i in long for x in _forest(held[edges[i] : edges[i + 1]], most_bits)]
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
            held_keys, held = held_keys[edges[-1] :], held[edges[-1] :]

    dealt = prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
    return dealt.repartition("key").sortWithinPartitions("key", "fingerprint").mapInArrow(compare, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest id that a chain of links reaches."""
    prints = written(with_fingerprint(docs, ["doc_id"], shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = links(first, most_bits)
    groups = smallest_reachable(found, first.withColumnsRenamed({"fingerprint": "node", "first_id": "label"}))
    return prints.join(groups.withColumnsRenamed({"node": "fingerprint", "label": "component_id"}), "fingerprint", "left")


def keep_first_of_groups(docs: DataFrame, shingle: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, null ids last, then the smallest fingerprint.

    Rows are told apart by id and fingerprint, so different texts that share an
    id, or have none, are each judged by their own group.
    """
    prints = written(with_fingerprint(docs, ["doc_id"], shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))

    def row(fingerprint: str):
        return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(fingerprint).alias("fingerprint"))

    groups = smallest_reachable(links(first, most_bits), first.select(F.col("fingerprint").alias("node"), row("fingerprint").alias("label")))
    kept = groups.where("node = label.fingerprint").select(F.col("label").alias("__row"))
    marked = with_fingerprint(docs, docs.columns, shingle, "__fingerprint").withColumn("__row", row("__fingerprint"))
    return marked.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(docs.columns)
