"""Score texts with a word-pair language model smoothed by deleted interpolation.

The probability of a word after another is a mix of three estimates: how often
the pair follows its first word, how often the word occurs at all, and an equal
share for every word.  The mixing weights depend on how often the first word was
seen, and expectation-maximisation learns them on counts from which the text at
hand has been deleted.

Counts cover all training documents and are never held in one place.  Documents
are dealt to blocks.  A block asks for each of its distinct words and pairs
once; the requests are dealt by word, added up, and the totals go back to the
blocks.  A frequent word so costs one request for each block, however often it
occurs.  Words stand as 64-bit hashes.

A null text counts as empty: it has the end token alone.  Copies of a text have
equal scores.  An empty table gives no rows; without any training document,
every word is unknown and all estimates but the equal share are 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written
from ledgerlens.llm.texts import LOWER, laid_out, mixed, slices, sums_by_text, word_hashes

BLOCK_CHARS = 8_000_000
#: Stands after each text, and so before the first word of the next.
END = np.uint64(0x5851F42D4C957F2C)
LEVELS = 24
ONE = np.uint64(1)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers byte by byte, all lowest bytes first, so that the zeros of small ones lie together and compress."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


@dataclass
class Block:
    """The distinct words and pairs of some texts (``keys``: words even, pairs odd), and where each token's are."""

    keys: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Block:
        words, starts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for _, run in slices(texts):
            data, bounds = laid_out(run)
            hashes, firsts = word_hashes(LOWER[data], bounds)
            words.append(np.insert(hashes, firsts[1:], END))
            starts.append(starts[-1][-1] + firsts[1:] + np.arange(1, len(firsts)))
        tokens = np.concatenate(words) & ~ONE
        before = np.concatenate([[END & ~ONE], tokens[:-1]])
        pairs = mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens) | ONE
        keys, places = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
        return cls(keys, places[: len(tokens)], places[len(tokens) :], np.concatenate(starts))

    @property
    def before(self) -> np.ndarray:
        """The place of the word before each token: the end token at the start of a text."""
        end = np.searchsorted(self.keys, END & ~ONE)
        return np.concatenate([[end], self.word[:-1]])

    def by_token(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, np.diff(self.starts))


@dataclass(frozen=True)
class Mixture:
    """``weights``: for each level of the first word's count, the weights of pair, word and equal share."""

    weights: np.ndarray
    tokens: int
    distinct: int

    @staticmethod
    def level(counts: np.ndarray) -> np.ndarray:
        return np.minimum(LEVELS - 1, np.log2(counts + 1)).astype(np.int64)

    def log10(self, first: np.ndarray, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
        mix = self.weights[self.level(first)]
        return np.log10(mix[:, 0] * pair / np.maximum(1, first) + mix[:, 1] * word / max(1, self.tokens)
                        + mix[:, 2] / (self.distinct + 1))


def learn_weights(cells: np.ndarray, distinct: int, rounds: int = 60) -> np.ndarray:
    """Expectation-maximisation over cells (level, pair estimate, word estimate, weight)."""
    weights = np.tile([0.5, 0.4, 0.1], (LEVELS, 1))
    weights[0] = [0, 0.8, 0.2]  # the first word is unknown, so pairs say nothing
    if not len(cells):
        return weights
    level, times = cells[:, 0].astype(int), cells[:, 3]
    parts = np.stack([cells[:, 1], cells[:, 2], np.full(len(cells), 1 / (distinct + 1))], 1)
    for _ in range(rounds):
        share = parts * weights[level]
        share *= (times / share.sum(1))[:, None]
        sums = np.stack([np.bincount(level, share[:, i], LEVELS) for i in range(3)], 1)
        seen = sums.sum(1) > 0
        # A little of every part stays, so that no text gets probability 0.
        weights[seen] = (sums[seen] + 0.01) / (sums[seen] + 0.01).sum(1, keepdims=True)
        weights[0, 0] = 0  # an unknown first word has no pairs
        weights[0] /= weights[0].sum()
    return weights


def _requests(buckets: int):
    def ask(block: pa.Table) -> pa.Table:
        texts = Block.of(block["text"].to_pylist())
        trained = texts.by_token(block["train"].to_numpy().astype(np.float64))
        n = len(texts.keys)
        counts = (np.bincount(texts.word, trained, n) + np.bincount(texts.pair, trained, n)).astype(np.uint32)
        cuts = np.searchsorted(texts.keys, np.arange(1, buckets, dtype=np.uint64) * np.uint64(2**64 // buckets)).tolist()
        spans = list(zip([0, *cuts], [*cuts, n]))
        return pa.table({"bucket": pa.array(range(buckets), pa.int32()), "block": pa.array([block["block"][0].as_py()] * buckets, pa.int32()),
                         "keys": pa.array([_packed(np.diff(texts.keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                         "counts": pa.array([_packed(counts[a:b]) for a, b in spans], pa.binary())})

    return ask


def _add_up(bucket: pa.Table) -> pa.Table:
    """Total counts of a bucket's keys for every block that asked; the row of block -1 has the bucket's training tokens."""
    keys = [np.cumsum(_unpacked(k.as_py(), np.uint64), dtype=np.uint64) for k in bucket["keys"]]
    counts = np.concatenate([_unpacked(c.as_py(), np.uint32) for c in bucket["counts"]])
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(places, counts, len(distinct)).astype(np.int64)
    words = totals[(distinct & ONE) == 0]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    kind = np.uint32 if totals.max(initial=0) < 2**32 else np.uint64
    answers = [_packed(x.astype(kind)) for x in np.split(totals[places], cuts)]
    n = len(answers)
    return pa.table({"block": pa.array([*bucket["block"].to_pylist(), -1], pa.int32()),
                     "bucket": pa.array([bucket["bucket"][0].as_py()] * (n + 1), pa.int32()),
                     "totals": pa.array([*answers, b""], pa.binary()),
                     "bytes": pa.array([np.dtype(kind).itemsize] * (n + 1), pa.int32()),
                     "tokens": pa.array([0] * n + [int(words.sum())], pa.int64()),
                     "distinct": pa.array([0] * n + [int((words > 0).sum())], pa.int64())})


def _totals(answers: pa.Table) -> np.ndarray:
    order = np.argsort(answers["bucket"].to_numpy())
    rows, sizes = answers["totals"].to_pylist(), answers["bytes"].to_pylist()
    return np.concatenate([_unpacked(rows[i], np.uint32 if sizes[i] == 4 else np.uint64).astype(np.int64) for i in order])


def _held_out(tokens: int):
    def cells(block: pa.Table, answers: pa.Table) -> pa.Table:
        """How often each pair of estimates occurs, on a log scale, when a text's own counts are taken out."""
        texts, total = Block.of(block["text"].to_pylist()), _totals(answers)
        doc = texts.by_token(np.arange(len(block)))

        def without_own(places: np.ndarray) -> np.ndarray:
            _, at, times = np.unique(doc * len(total) + places, return_inverse=True, return_counts=True)
            return total[places] - times[at]

        first, pair, word = (without_own(p) for p in (texts.before, texts.pair, texts.word))
        learn = texts.by_token(block["train"].to_numpy().astype(bool))
        with np.errstate(divide="ignore"):
            logs = [np.where(x > 0, np.round(20 * np.log10(x / n)), -999).astype(np.int64)
                    for x, n in ((pair, np.maximum(1, first)), (word, max(1, tokens)))]
        # The three numbers go into one, as sorting rows of three takes far longer.
        found, times = np.unique(((Mixture.level(np.maximum(0, first)) << 24) + (logs[0] + 1024 << 12) + logs[1] + 1024)[learn], return_counts=True)
        return pa.table({"level": found >> 24, "pair": (found >> 12 & 4095) - 1024, "word": (found & 4095) - 1024, "times": times.astype(np.int64)})

    return cells


def _scores(mixture: Mixture):
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(block):
            return SCORE_SCHEMA.empty_table()
        texts, total = Block.of(block["text"].to_pylist()), _totals(answers)
        word = total[texts.word]
        base = np.log10((word + 0.1) / (mixture.tokens + 0.1 * (mixture.distinct + 1)))
        own = mixture.log10(total[texts.before], total[texts.pair], word)
        return pa.table([block["doc_id"].combine_chunks().cast(pa.int64()), block["train"], np.diff(texts.starts), sums_by_text(word > 0, texts.starts),
                         np.full(len(block), mixture.tokens), sums_by_text(base, texts.starts), sums_by_text(own, texts.starts)],
                        schema=SCORE_SCHEMA)

    return score


SCORE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("train", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                          ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def score_texts(docs: DataFrame, train) -> DataFrame:
    """Score every document; ``train`` is the condition for those that the model learns from.

    ``n_known`` counts tokens seen in training, ``base_score`` is the log10
    probability under smoothed word frequencies alone, and ``score`` under the
    whole model.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(4 * parts, int(chars // BLOCK_CHARS) + 1)
    buckets = max(parts, blocks // 4)
    dealt = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"))
    asked = dealt.groupBy("block").applyInArrow(_requests(buckets), "bucket int, block int, keys binary, counts binary")
    answers = written(asked.groupBy("bucket").applyInArrow(
        _add_up, "block int, bucket int, totals binary, bytes int, tokens long, distinct long"), "word-counts")
    seen = answers.where("block = -1").agg(F.sum("tokens"), F.sum("distinct")).first()
    tokens, distinct = seen[0] or 0, seen[1] or 0

    met = dealt.groupBy("block").cogroup(answers.where("block >= 0").select("block", "bucket", "totals", "bytes").groupBy("block"))
    cells = (met.applyInArrow(_held_out(tokens), "level long, pair long, word long, times long")
             .groupBy("level", "pair", "word").agg(F.sum("times").alias("times")).toPandas().to_numpy(np.float64))
    cells[:, 1:3] = np.where(cells[:, 1:3] > -999, 10 ** (cells[:, 1:3] / 20), 0)
    mixture = Mixture(learn_weights(cells, distinct), tokens, distinct)
    return met.applyInArrow(_scores(mixture), "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, "
                                              "base_score double, score double")
