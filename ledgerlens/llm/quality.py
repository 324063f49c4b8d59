"""Quality scores from supervised subword embeddings.

A text is a bag of hashed features: its words, its pairs of neighbouring words,
and the character runs of 3 to 5 bytes within each word.  Every feature has a
learned vector; a document is the average of its features' vectors, and a
softmax layer turns that average into class probabilities.  The model is
trained by stochastic gradient descent in numpy on a bounded sample of labelled
documents, and then scores every document inside Spark tasks.

A null or empty text has only the constant feature that all texts share, so it
gets the model's base rate.  Copies of a text get equal scores.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import inner_ngrams, laid_out, slices, sums_by_text, word_hashes

BITS = 17
CONSTANT = (1 << BITS) - 1
RUNS = (3, 4, 5)


@dataclass(frozen=True)
class TrainingSettings:
    """``most_labelled`` bounds the labelled documents used for fitting; those with the smallest id hashes are taken."""

    most_labelled: int = 8000
    dimensions: int = 8
    passes: int = 5
    rate: float = 0.5
    seed: int = 7


def _features(run: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of feature: buckets, which of them count, and where each text's features start."""
    data, starts = laid_out(run)
    words, firsts = word_hashes(data, starts)
    shift = np.uint64(64 - BITS)
    yield words >> shift, np.ones(len(words), bool), firsts
    if len(words) > 1:
        pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) * np.uint64(0xD6E8FEB86659FD93)
        same_text = np.ones(len(pairs), bool)
        last = firsts[1:-1] - 1
        same_text[last[(last >= 0) & (last < len(pairs))]] = False
        yield pairs >> shift, same_text, firsts
    for n in RUNS:
        keys, inside = inner_ngrams(data, n)
        yield ((keys + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS), inside, starts


def _bags(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets of each text and their shares of all its features."""
    for _, run in slices(texts, 1 << 16):
        parts = [(b.astype(np.int64), keep, firsts) for b, keep, firsts in _features(run)]
        for i in range(len(run)):
            own = [b[f[i] : f[i + 1]][k[f[i] : f[i + 1]]] for b, k, f in parts]
            buckets, counts = np.unique(np.concatenate([*own, [CONSTANT]]), return_counts=True)
            yield buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _packed(buckets: np.ndarray, shares: np.ndarray) -> bytes:
    """A bag in little space: steps between sorted buckets are small, and most shares are equal."""
    return zlib.compress(np.diff(buckets, prepend=np.int32(0)).tobytes() + shares.astype(np.float16).tobytes(), 1)


def _unpacked(bag: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = zlib.decompress(bag)
    n = len(data) // 6
    return np.cumsum(np.frombuffer(data, np.int32, n), dtype=np.int32), np.frombuffer(data, np.float16, n, 4 * n).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """``margin``: for each bucket, how much its vector moves the log-odds of class 1; ``bias``: where they start."""

    margin: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros(len(texts))
        for first, run in slices(texts):
            total, count = np.full(len(run), float(self.margin[CONSTANT])), np.ones(len(run))
            for buckets, keep, firsts in _features(run):
                total += sums_by_text(self.margin[buckets] * keep, firsts)
                count += sums_by_text(keep, firsts)
            out[first : first + len(run)] = 1 / (1 + np.exp(-np.clip(total / count + self.bias, -50, 50)))
        return out


def fit(bags: list[bytes], labels: np.ndarray, settings: TrainingSettings) -> QualityModel:
    """Descend the softmax loss one document at a time, with a rate that falls to zero."""
    rng = np.random.default_rng(settings.seed)
    vectors = ((rng.random((1 << BITS, settings.dimensions)) - 0.5) / settings.dimensions).astype(np.float32)
    weights, bias = np.zeros((settings.dimensions, 2), np.float32), np.zeros(2, np.float32)
    step, steps = 0, max(1, settings.passes * len(bags))
    for _ in range(settings.passes):
        for i in rng.permutation(len(bags)):
            buckets, shares = _unpacked(bags[i])
            rate, step = np.float32(settings.rate * (1 - step / steps)), step + 1
            mean = shares @ vectors[buckets]
            odds = mean @ weights + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= rate * np.float32(0.1) * error
            # Shares are small, so vectors move by the share of the text that is theirs, times its number of features.
            vectors[buckets] -= rate * np.outer(shares / shares.max(), back)
    return QualityModel((vectors @ (weights[:, 1] - weights[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()) -> QualityModel:
    """Fit on the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``label``: 0 or 1) marks.

    Documents are chosen by id alone, so no text moves between tasks.  Features
    are extracted in the tasks; only their bags reach the process that descends,
    for at most ``most_labelled`` documents.  Of contradicting labels the larger
    counts; other labels and nulls are left out.  Without any labelled document,
    every text scores 0.5.
    """
    marked = labels.where("label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = (marked.join(docs.select("doc_id").distinct(), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.most_labelled))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "bag": [_packed(*bag) for bag in _bags(batch["text"].tolist())]})

    rows = sample.mapInPandas(bags, "doc_id long, label int, bag binary").toPandas().sort_values("doc_id")
    if rows.empty:
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0)
    return fit(rows["bag"].tolist(), rows["label"].to_numpy(np.int64), settings)


def with_score(docs: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``score``, the probability of class 1, for every row of ``docs``."""
    schema = docs.select(*keep).schema.add("score", "double")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of buckets

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(batch.column(len(keep)).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(scores)], names=[*keep, "score"])

    return docs.select(*keep, F.col("text").alias("__text")).mapInArrow(score, schema)
