"""Token ids in compact files: canonical Huffman codes in blocks that decode on their own.

One code serves the whole corpus.  Its lengths come from the counts of all ids
and are limited, so that one table lookup decodes an id.  A folder holds

* ``codes``: the code length of every id, as a table; the codes follow from it,
* ``ids``: files of frames, with documents by ascending id (null ids first).

A frame is a run of whole documents: a header, a table of its documents, their
codes and a line feed.  A document's codes begin at a byte, after the bit offset
of every further block of 1,024 ids, and blocks are decoded side by side, each
from its offset.  Documents are coded before they are sorted, so little is moved.
Files are written by Spark's own text writer, which takes bytes as they are and
commits whole tasks only.

A null text counts as empty and holds the end id alone.  Repeated rows are kept
as rows of their own.  An empty table gives a folder without frames, which reads
as an empty table.  A task holds one batch of texts, or one document if that is
longer than a frame.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.packing import WordEncoder
from ledgerlens.llm.tables import written

END_ID = 1
#: Ids in a block, ids after which a frame is closed, and frames in a file.
BLOCK = 1024
FRAME = 1 << 18
FRAMES_IN_FILE = 128
#: Longest code, in bits, unless there are more ids than such codes.
LONGEST = 16

#: Mark, part and number of the frame, documents, ids, bytes of their codes.
HEADER = "<4sIIIQQ"
MARK = b"IDF1"
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("n", "<i8"), ("size", "<i8"), ("crc", "<u4")])
READ = "doc_id long, start long, n_tokens long, ids binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of the best prefix code with no code above ``longest`` bits, for rising ``counts`` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    longest = max(longest, (n - 1).bit_length())
    level, single = np.zeros(0, np.int64), []
    for _ in range(longest):
        even = len(level) // 2 * 2
        level = np.concatenate([counts, level[0:even:2] + level[1:even:2]])
        order = np.argsort(level, kind="stable")
        level = level[order]
        single.append(order < n)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for is_single in reversed(single):
        ids = int(is_single[:taken].sum())
        lengths[:ids] += 1
        taken = 2 * (taken - ids)
    return lengths


class Code:
    """Canonical codes for ``ids`` of the given ``lengths``: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.bits = int(lengths.max(initial=1))
        spans = 1 << (self.bits - lengths)
        first = np.cumsum(spans) - spans
        size = int(ids.max(initial=0)) + 1
        self.codes, self.lengths = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.codes[ids], self.lengths[ids] = first >> (self.bits - lengths), lengths
        #: What the next bits stand for: id and code length in one number.
        self.table = np.resize(np.repeat(ids << 6 | lengths, spans), 1 << self.bits) if len(ids) else np.zeros(2, np.int64)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The codes of each document; ``ids`` are those of all documents and ``sizes`` their numbers."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        last = np.cumsum(sizes)
        first, bits = last - sizes, np.diff(np.concatenate([[0], ends])[np.concatenate([[0], last])])
        stops = np.cumsum((bits + 7) // 8)
        begins = stops - (bits + 7) // 8
        places = ends - lengths + np.repeat(8 * begins - (np.cumsum(bits) - bits), sizes)  # every document begins at a byte
        word, count = places >> 5, int(stops[-1] if len(stops) else 0) // 4 + 2
        pair = self.codes[ids] << (64 - lengths - (places & 31)).astype(np.uint64)
        # Codes don't overlap, so adding up their bits joins them; sums below 2**53 are exact.
        words = np.bincount(word, (pair >> np.uint64(32)).astype(np.float64), count)
        words += np.bincount(word + 1, (pair & np.uint64(0xFFFFFFFF)).astype(np.float64), count)
        data = words.astype(">u4").tobytes()
        coded = [data[a:b] for a, b in zip(begins.tolist(), stops.tolist())]
        for i in np.flatnonzero(sizes > BLOCK):
            coded[i] = (places[first[i] + BLOCK : last[i] : BLOCK] - 8 * begins[i]).astype("<u8").tobytes() + coded[i]
        return coded

    def decode(self, data: bytes, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids of all documents, whose codes begin at these bytes: all blocks advance together, one id at a time."""
        words = np.frombuffer(data + bytes(8 - len(data) % 4), ">u4").astype(np.uint64)
        pairs = words[:-1] << np.uint64(32) | words[1:]
        further, out = np.maximum(sizes - 1, 0) // BLOCK, np.cumsum(sizes) - sizes
        at, to, left = [8 * (begins + 8 * further)], [out], [np.minimum(sizes, BLOCK)]
        for i in np.flatnonzero(further):
            offsets = np.frombuffer(data, "<u8", further[i], begins[i]).astype(np.int64)
            blocks = BLOCK * np.arange(1, further[i] + 1)
            at.append(8 * (begins[i] + 8 * further[i]) + offsets)
            to.append(out[i] + blocks)
            left.append(np.minimum(sizes[i] - blocks, BLOCK))
        at, to, left = map(np.concatenate, (at, to, left))
        order = np.argsort(-left, kind="stable")
        at, to, left = at[order], to[order], left[order]
        ids, mask, empty = np.empty(int(sizes.sum()), "<u4"), np.int64((1 << self.bits) - 1), 64 - self.bits
        for i, n in enumerate(np.searchsorted(-left, -np.arange(BLOCK)).tolist()):  # blocks with more than i ids
            if not n:
                break
            now = at[:n]
            entry = self.table[(pairs[now >> 5] >> (empty - (now & 31)).astype(np.uint64)).astype(np.int64) & mask]
            ids[to[:n] + i] = entry >> 6
            now += entry & 63
        return ids


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)  # stays with the worker process, from task to task


def token_ids(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit numbers, the end id last) and their ``crc``.

    ``tokenizer`` is a vocabulary file that every executor can read.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x + end for x in _encoder(tokenizer).encode(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(map(zlib.crc32, ids), pa.int64())],
                                             names=["doc_id", "ids", "crc"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, crc long")


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Documents in runs of about a frame, with the ids of all and their numbers."""
    for batch in batches:
        sizes = np.array([len(x.as_buffer()) // 4 for x in batch.column(column)], np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // FRAME)) + 1
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
            run = batch.slice(first, last - first)
            yield run, np.frombuffer(b"".join(run.column(column).to_pylist()), "<u4"), sizes[first:last]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for _, ids, _ in _runs(batches, "ids"):
        found = np.bincount(ids)
        if len(found) > len(total):
            total, found = found, total
        total[: len(found)] += found
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])


def write_ids(ids: DataFrame, folder: str) -> None:
    """Write a table as ``token_ids`` returns it to a new folder."""
    ids = written(ids, "token-ids", "zstd")
    counts = ids.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("n", "id").toPandas()
    lengths = code_lengths(counts["n"].to_numpy(np.int64))  # one row for each id of the vocabulary
    code = Code(counts["id"].to_numpy(np.int64), lengths)
    table = ids.sparkSession.createDataFrame(list(zip(counts["id"].tolist(), lengths.tolist())), "id long, length long")
    table.coalesce(1).write.parquet(f"{folder}/codes")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, found, sizes in _runs(batches, "ids"):
            yield pa.RecordBatch.from_arrays([run.column("doc_id"), run.column("crc"), pa.array(sizes), pa.array(code.encode(found, sizes), pa.binary())],
                                             names=["doc_id", "crc", "n", "codes"])

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            found = np.array([(i or 0, i is not None, n, len(codes), crc) for i, crc, n, codes in held], DOCUMENT)
            data = b"".join(codes for *_, codes in held)
            frame = struct.pack(HEADER, MARK, part, number, len(held), size, len(data)) + found.tobytes() + data
            return pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], names=["frame"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                size += row[2]
                if size >= FRAME:
                    yield close()
                    number, held, size = number + 1, [], 0
        if held:
            yield close()

    coded = ids.mapInArrow(encode, "doc_id long, crc long, n long, codes binary")
    laid = coded.repartitionByRange("doc_id", "crc").sortWithinPartitions("doc_id", "crc", "codes")
    rows = laid.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    rows.write.option("maxRecordsPerFile", FRAMES_IN_FILE).text(f"{folder}/ids", lineSep="\n")


def _frames(content: memoryview) -> Iterator[tuple[tuple, int]]:
    """The header of each frame of a file, and where the rest of the frame begins."""
    at = 0
    while at < len(content):
        head = struct.unpack_from(HEADER, content, at)
        if head[0] != MARK:
            raise ValueError("not a file of token ids")
        yield head, at + struct.calcsize(HEADER)
        at += struct.calcsize(HEADER) + head[3] * DOCUMENT.itemsize + head[5] + 1


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder: ``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens`` and ``ids``.

    Fails if a document's ids don't match the checksum written with them.
    """
    codes = spark.read.parquet(f"{folder}/codes").toPandas()
    code = Code(codes["id"].to_numpy(np.int64), codes["length"].to_numpy(np.int64))
    files = spark.read.format("binaryFile").load(f"{folder}/ids").where("length > 0").select("path", "content")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                heads = [head for head, _ in _frames(memoryview(content.as_buffer()))]
                row = {"path": path.as_py(), "part": heads[0][1], "number": heads[0][2], "n": sum(h[4] for h in heads)}
                yield pa.RecordBatch.from_pylist([row], FILE)

    found = sorted(files.mapInArrow(measure, "path string, part long, number long, n long").collect(), key=lambda r: (r["part"], r["number"]))
    starts = dict(zip([r["path"] for r in found], np.cumsum([0, *(r["n"] for r in found)]).tolist()))  # one entry for each file

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, value in zip(batch.column(0), batch.column(1)):
                content, start = memoryview(value.as_buffer()), starts[path.as_py()]
                for (_, _, _, docs, n, size), at in _frames(content):
                    table = np.frombuffer(content, DOCUMENT, docs, at)
                    data = bytes(content[at + table.nbytes : at + table.nbytes + size])
                    ids = code.decode(data, np.cumsum(table["size"]) - table["size"], table["n"]).tobytes()
                    ends = np.cumsum(table["n"])
                    texts = [ids[4 * (e - k) : 4 * e] for e, k in zip(ends.tolist(), table["n"].tolist())]
                    if [zlib.crc32(x) for x in texts] != table["crc"].tolist():
                        raise ValueError(f"damaged token ids in {path}")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(table["doc_id"], mask=table["has_id"] == 0), pa.array(start + ends - table["n"]),
                         pa.array(table["n"]), pa.array(texts, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])
                    start += n

    return files.mapInArrow(decode, READ)


FILE = pa.schema([("path", pa.string()), ("part", pa.int64()), ("number", pa.int64()), ("n", pa.int64())])
