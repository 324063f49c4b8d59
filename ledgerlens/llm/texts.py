"""Vectorised word and byte features over batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Space and the control characters 9 to 13.
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
_STEP = 0x9E3779B97F4A7C15


def slices(texts: list[str | None], most: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of texts of about ``most`` bytes; yields the first index and the UTF-8 texts.

    A null text counts as empty.  A text is never cut, so one longer than
    ``most`` makes a run of its own.
    """
    run, size, first = [], 0, 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if run and size + len(data) > most:
            yield first, run
            run, size, first = [], 0, i
        run.append(data)
        size += len(data) + 1
    if run:
        yield first, run


def laid_out(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array with a space around each, and the place of the space before each text (with the last one's end)."""
    data = np.frombuffer(b" ".join([b"", *run, b""]), np.uint8)
    return data, np.concatenate([[0], np.cumsum([len(x) + 1 for x in run])])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(step: int) -> np.ndarray:
        out = np.full(size, step, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return of(_STEP), of(pow(_STEP, -1, 2**64))


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit keys over all their bits."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(29))


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of ``data``, and the index of each text's first word (with the end last)."""
    white = WHITE[data]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    if not white[0]:
        edges = np.concatenate([[0], edges])
    first, end = edges[0::2], edges[1::2]
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * up[: len(data)], dtype=np.uint64)])
    return mixed((sums[end] - sums[first]) * down[first]), np.searchsorted(first, starts)


def inner_ngrams(data: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of n bytes as a 32-bit key, and whether it stays in one word.

    White space may stand only at its ends, where it marks the word's edge.
    Up to four bytes the key is exact; longer runs are hashed.
    """
    count = len(data) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint32), np.zeros(0, bool)
    wide, white = data.astype(np.uint32), WHITE[data]
    key, inside = wide[:count].copy(), np.ones(count, bool)
    step = np.uint32(256 if n <= 4 else 0x01000193)
    for j in range(1, n):
        key *= step
        key += wide[j : j + count]
        if j < n - 1:
            inside &= ~white[j : j + count]
    if n == 2:
        inside = ~(white[:count] & white[1:])
    return key, inside


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum ``values`` between successive ``starts``; an empty stretch gives 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    cut = np.minimum(starts, len(values))
    return total[cut[1:]] - total[cut[:-1]]
