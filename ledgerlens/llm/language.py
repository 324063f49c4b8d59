"""Identify languages with bit-sliced Bloom filters of n-grams.

Training counts every run of four bytes inside words, by language, and keeps
those that make up at least ``least_share`` of a language's runs and are not far
more usual elsewhere.  That bounds each language's set, however large the
corpus, and keeps stray foreign words out of it.  All sets go into one Bloom
filter whose slots hold a bit for each language: a lookup ANDs the slots of an
n-gram and gets every language that contains it.  A text's hits are counted for
each language, corrected for the hits that a full filter gives by chance, and
the language with the largest share wins.

A text that is null or has no letter gets ``und`` and score 0.  Ties go to the
language that sorts first.  Copies of a text get equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written
from ledgerlens.llm.texts import inner_ngrams, laid_out, slices, sums_by_text

UNDETERMINED = "und"
RUN = 4
_LETTER = re.compile(r"[^\W\d_]")
_LETTERS_ONLY = np.full(256, 32, np.uint8)
_LETTERS_ONLY[97:123] = np.arange(97, 123)
_LETTERS_ONLY[128:] = np.arange(128, 256)


def _runs(run: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all runs, which of them lie in one word, and where each text starts."""
    data, starts = laid_out([t.lower().encode("utf-8", "replace") for t in run])
    return *inner_ngrams(_LETTERS_ONLY[data], RUN), starts


@dataclass(frozen=True)
class LanguageFilter:
    """``planes``: for every eight languages an array of slots, one bit for each language."""

    languages: list[str]
    planes: list[np.ndarray]
    chance: np.ndarray

    SEEDS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)

    @staticmethod
    def slots(keys: np.ndarray, bits: int) -> Iterator[np.ndarray]:
        for seed in LanguageFilter.SEEDS:
            yield ((keys ^ (keys >> np.uint32(15))) * np.uint32(seed)) >> np.uint32(32 - bits)

    @classmethod
    def build(cls, sets: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(sets)
        most = max((len(s) for s in sets.values()), default=1)
        bits = min(28, max(12, int(most * 8).bit_length()))
        planes = [np.zeros(1 << bits, np.uint8) for _ in range(-(-len(languages) // 8))]
        for i, name in enumerate(languages):
            for slots in cls.slots(sets[name].astype(np.uint32), bits):
                planes[i // 8][slots] |= np.uint8(1 << i % 8)
        full = np.array([(planes[i // 8] >> i % 8 & 1).mean() for i in range(len(languages))])
        return cls(languages, planes, full ** len(cls.SEEDS))

    def shares(self, texts: list[str]) -> np.ndarray:
        """For each text and language, the corrected share of the text's n-grams that the language contains."""
        keys, inside, starts = _runs(texts)
        count = np.maximum(1, sums_by_text(inside, starts))
        bits, hits = int(len(self.planes[0])).bit_length() - 1, []
        slots = list(self.slots(keys, bits))
        for plane in self.planes:
            mask = np.where(inside, plane[slots[0]] & plane[slots[1]] & plane[slots[2]], 0)
            hits += [sums_by_text(mask >> j & 1, starts) for j in range(8)]
        found = np.array(hits[: len(self.languages)]).T / count[:, None]
        return np.clip((found - self.chance) / (1 - self.chance), 0, 1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        lettered = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
        if not self.languages:
            return names, scores
        for first, run in slices([texts[i] for i in lettered]):
            shares = self.shares([x.decode() for x in run])
            for i, best, row in zip(lettered[first : first + len(run)], shares.argmax(1), shares):
                names[i], scores[i] = self.languages[best], row[best]
        return names, scores


def usual(shares: pd.DataFrame, contrast: float) -> dict[str, np.ndarray]:
    """From (lang, gram, share): the n-grams of each language whose share is at least ``contrast`` of the largest elsewhere."""
    most = shares.groupby("gram")["share"].transform("max")
    return {lang: np.sort(g.to_numpy()) for lang, g in shares[shares["share"] >= contrast * most].groupby("lang")["gram"]}


def train(labelled: DataFrame, least_share: float = 2e-5, contrast: float = 0.2) -> LanguageFilter:
    """Learn from all rows with non-null ``text`` and ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for lang in sorted(set(langs)):
                own = [texts[i] for i in np.flatnonzero(langs == lang)]
                kept = [np.zeros(0, np.uint32)]
                for _, run in slices(own):
                    keys, inside, _ = _runs([x.decode() for x in run])
                    kept.append(keys[inside])
                grams, counts = np.unique(np.concatenate(kept), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                                                  pa.array(counts.astype(np.int64))], names=["lang", "gram", "n"])

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = written(counts, "ngram-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    return LanguageFilter.build(usual(shares.where(F.col("share") >= least_share).toPandas(), contrast))


def with_language(docs: DataFrame, model: LanguageFilter, keep: list[str], names: tuple[str, str] = ("lang_pred", "lang_score")) -> DataFrame:
    """The columns ``keep``, and the predicted language and its score as ``names``, for every row."""
    schema = docs.select(*keep).schema.add(names[0], "string").add(names[1], "double")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most 1 / least_share n-grams a language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(len(keep)).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(names, pa.string()), pa.array(scores)],
                                             names=schema.names)

    return docs.select(*keep, F.col("text").alias("__text")).mapInArrow(predict, schema)
