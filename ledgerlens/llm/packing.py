"""Pack tokenised documents into training sequences with little padding.

Each document is encoded, closed with an end token and cut into pieces: full
sequences first, then what is left.  Only the histogram of piece lengths (at
most ``capacity`` numbers) is packed: lengths are placed longest first, each
into the pattern that has the least content among those with room for it, and a
pattern used by many sequences is placed, and counted, as one.  Every piece then
finds its sequence by its rank among the pieces of its length, with no search
over documents.

A null text counts as empty and gives one piece with the end token alone.
Repeated rows are packed as rows of their own.  An empty table gives no pieces.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.tables import running_totals, written

CAPACITY = 4096
END_ID = 2
#: Words kept with their ids; beyond that the store starts anew.
MOST_WORDS = 1_000_000
# A text with one of these is encoded whole: control characters that Python counts as white space and the vocabulary
# doesn't, and the opening of a special token.
_UNUSUAL = ("\x1c", "\x1d", "\x1e", "\x1f", "<|")


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else one above 255."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


class WordEncoder(dict):
    """Encodes texts word by word, for vocabularies whose tokens never span white space.

    Maps each word met to its ids, as little-endian 32-bit numbers.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._stops = {c: self._whole(c) for c in ".,;:"}

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of a word of letters only, which is one unit to the vocabulary."""
        word = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).lower().encode().decode("latin-1").translate(_BYTE_LETTERS)
        ids = [t.id for t in self._model.tokenize(word)]
        return pack_ids(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        """A word that ends in a stop is its letters' ids and the stop's, since a token never holds both."""
        core = word[:-1] if word[-1] in ".,;:" else word
        if core.isalpha() and "İ" not in core and "Σ" not in core:  # these two have more than one lower case
            ids = self._letters(core) if core is word else self._letters(core) + self._stops[word[-1]]
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text."""
        for text in texts:
            text = text or ""
            if any(c in text for c in _UNUSUAL):
                yield self._whole(text)
                continue
            if len(self) > MOST_WORDS:
                self.clear()
            yield b"".join(map(self.__getitem__, (text.lower() if text.isascii() else text).split()))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)  # stays with the worker process, from task to task


def with_segment(docs: DataFrame, segments: int) -> DataFrame:
    """Add ``segment``: which of so many equal runs of the table, in the order in which it was written, holds the document.

    A table that doesn't come straight from files is written first.
    """
    docs = docs if docs.inputFiles() else written(docs, "in-order")
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    placed = docs.withColumns({"__file": F.struct(part.alias("part"), F.col("_metadata.file_name").alias("name")), "__row": F.col("_metadata.row_index")})
    ahead, total = [], 0
    for r in placed.groupBy("__file").count().orderBy("__file").collect():  # one row for each file
        ahead.append((r["__file"]["name"], total))
        total += r["count"]
    before = docs.sparkSession.createDataFrame(ahead, "__name string, __before long")
    place = (F.col("__before") + F.col("__row")) * segments
    return placed.join(F.broadcast(before), F.col("__file.name") == F.col("__name")).select(
        *docs.columns, F.floor(place / max(total, 1)).alias("__segment"))


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, segment: str | None = None) -> DataFrame:
    """One row for each piece: ``doc_id``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``.

    ``tokenizer`` is a vocabulary file that every executor can read.  ``segment``
    may name a column with whole numbers, which the pieces then carry as
    ``segment``.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["segment"] if segment else [])]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            carried = [[x] for x in batch.column(2).to_pylist()] if segment else [[]] * len(batch)
            for doc_id, ids, more in zip(batch.column(0).to_pylist(), _encoder(tokenizer).encode(batch.column(1).to_pylist()), carried):
                ids += END_ID.to_bytes(4, "little")
                total = len(ids) // 4
                rows += [(doc_id, start, min(capacity, total - start), zlib.crc32(ids[4 * start : 4 * (start + capacity)]), total, *more)
                         for start in range(0, total, capacity)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))], names=names)

    more = [F.col(segment).cast("long")] if segment else []
    return docs.select(F.col("doc_id").cast("long"), "text", *more).mapInArrow(cut, ", ".join(f"{c} long" for c in names))


def pack_histogram(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns for ``{length: number of pieces}``: how many sequences use each, and its (length, times) in order.

    Lengths go longest first.  Each looks for the patterns with the least
    content that still have room; of those, as many sequences as needed take
    as many pieces of the length as fit, and become patterns of their own.
    """
    open_patterns: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}  # by room left
    rooms: list[int] = []

    def put(room: int, times: int, content: list[tuple[int, int]]) -> None:
        if room not in open_patterns:
            open_patterns[room] = []
            insort(rooms, room)
        open_patterns[room].append((times, content))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if rooms and rooms[-1] >= length:
                room = rooms[-1]  # the most room left is the least content
                times, content = open_patterns[room].pop()
                if not open_patterns[room]:
                    del open_patterns[room]
                    rooms.pop(bisect_left(rooms, room))
            else:
                room, times, content = capacity, -(-left // (capacity // length)), []
            each = min(room // length, -(-left // times))
            full = min(times, left // each)
            if full:
                put(room - each * length, full, [*content, (length, each)])
            left -= full * each
            times -= full
            if times and left and left < each:
                put(room - left * length, 1, [*content, (length, left)])
                left, times = 0, times - 1
            if times and content:
                put(room, times, content)
    return [pattern for room in rooms for pattern in open_patterns[room]]


def _places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """For runs of pieces of one length: length, first rank, first sequence, offset in it, and pieces a sequence."""
    rows, used, first = [], {}, 0
    for times, content in patterns:
        offset = 0
        for length, each in content:
            rank = used.get(length, 0)
            rows.append((length, rank, first, offset, each))
            used[length] = rank + times * each
            offset += length * each
        first += times
    return np.array(sorted(rows, key=lambda r: (-r[0], r[1])), np.int64).reshape(-1, 5)


def pack(found: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces.

    Pieces that carry a ``segment`` only meet others of theirs, and sequences are
    numbered segment by segment.
    """
    by = ["segment"] if "segment" in found.columns else []
    laid = running_totals(found.withColumns({"one": F.lit(1), "longest_first": -F.col("length")}),
                          [*by, "longest_first", "doc_id", "start", "ids_crc32"], "one", "pieces")
    counts = {}
    for r in laid.groupBy(*by, "length").count().collect():  # one row for each length of each segment
        counts.setdefault(r["segment"] if by else 0, {})[r["length"]] = r["count"]
    places, firsts, total, sequences = [np.zeros((0, 5), np.int64)], [], 0, 0
    for _, own in sorted(counts.items()):
        patterns = pack_histogram(own, capacity)
        places.append(_places(patterns) + [0, 0, sequences, 0, 0])
        sequences += sum(times for times, _ in patterns)
        ahead = {}
        for length in sorted(own, reverse=True):
            ahead[length] = total
            total += own[length]
        firsts += [ahead[int(r[0])] + int(r[1]) for r in places[-1]]  # rising, as ranks go longest first
    places, firsts = np.concatenate(places), np.array(firsts, np.int64)
    keep = found.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(len(keep)).to_numpy()
            at = np.searchsorted(firsts, rank, "right") - 1
            length, _, sequence, offset, each = places[at].T
            turn = rank - firsts[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(sequence + turn // each), pa.array(offset + turn % each * length)],
                names=[*keep, "sequence_id", "offset"])

    schema = found.select(*keep).schema.add("sequence_id", "long").add("offset", "long")
    return laid.select(*keep, "before").mapInArrow(place, schema)
