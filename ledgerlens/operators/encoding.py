"""Stratified folds and out-of-fold target encoding.

Folds are assigned from a seeded md5 of the user key, so they do not depend
on partitioning or row order.  Within each label, users are ranked by that
hash and dealt round-robin into k folds, which keeps per-class fold sizes
within one of each other.  The rank is computed without a global sort: the
first hex digits of the hash name a bucket, each bucket is ranked on its
own, and per-bucket counts give each bucket's offset.  Because the bucket is
a prefix of the hash, this equals a global ranking by hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import KEY, LABEL

# Hash prefix length for fold buckets: 3 hex digits, 4096 buckets per label.
BUCKET_HEX_DIGITS = 3
# Category statistics up to this many rows are broadcast to the encoding join.
MAX_BROADCAST_STATS = 2_000_000


def fold_hash(seed: int, key: str = KEY) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))


def stratified_folds(labelled: DataFrame, k: int, seed: int, key: str = KEY, label: str = LABEL,
                     out: str = "fold", counted: DataFrame | None = None) -> DataFrame:
    """Add ``out`` in 0..k-1 to labelled rows, balanced per label value.

    The rows are read twice; ``counted`` may give their keys and labels where those alone are cheaper to read.
    """
    def hashed(df: DataFrame) -> DataFrame:
        return df.withColumn("_h", fold_hash(seed, key)).withColumn("_b", F.substring("_h", 1, BUCKET_HEX_DIGITS))

    h = hashed(labelled)
    counts = hashed(labelled if counted is None else counted).groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = h.join(F.broadcast(offsets), [label, "_b"]).withColumn(
        "_r", F.col("_off") + F.row_number().over(within) - 1)
    return ranked.select(*labelled.columns, F.pmod(F.col("_r"), F.lit(k)).cast("int").alias(out))


def _long(df: DataFrame, features: Sequence[str], key: str, extra: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])
    return df.select(key, *extra, F.inline(pairs))


def _maybe_broadcast(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_STATS else df


def global_mean(labelled: DataFrame, label: str = LABEL) -> float:
    """Mean label of all labelled rows (one scalar)."""
    return float(labelled.agg(F.avg(label)).first()[0])


def target_encode_oof(labelled: DataFrame, features: Sequence[str], fold: str = "fold", key: str = KEY,
                      label: str = LABEL, prior: float | None = None) -> DataFrame:
    """(user, fold, feature, encoding): mean label of the same value in the other folds.

    Falls back to the mean of all labels (own fold included) when the value
    is null or no other fold holds it.  Sums and counts per (feature, value,
    fold) are subtracted from the per-(feature, value) totals, so every fold
    costs one small aggregate rather than a pass of its own.
    """
    prior = global_mean(labelled, label) if prior is None else prior
    long = _long(labelled, features, key, [fold, label])
    per_fold = long.where(F.col("value").isNotNull()).groupBy("feature", "value", fold).agg(
        F.sum(label).alias("_fs"), F.count(F.lit(1)).alias("_fc"))
    totals = Window.partitionBy("feature", "value")
    stats = per_fold.select(
        "feature", "value", fold,
        (F.sum("_fs").over(totals) - F.col("_fs")).alias("_os"),
        (F.sum("_fc").over(totals) - F.col("_fc")).alias("_oc"))
    joined = long.join(_maybe_broadcast(stats), ["feature", "value", fold], "left")
    enc = F.when(F.col("_oc") > 0, F.col("_os") / F.col("_oc")).otherwise(F.lit(prior))
    return joined.select(key, fold, "feature", enc.cast("double").alias("encoding"))


def category_means(labelled: DataFrame, features: Sequence[str], key: str = KEY, label: str = LABEL) -> DataFrame:
    """(feature, value, mean): the mean label of every value."""
    return _long(labelled, features, key, [label]).where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.avg(label).alias("mean"))


def encode_with_means(df: DataFrame, means: DataFrame, features: Sequence[str], prior: float, key: str = KEY) -> DataFrame:
    """(user, feature, encoding) from a table of means; ``prior`` where a value is null or has no mean."""
    joined = _long(df, features, key, []).join(_maybe_broadcast(means), ["feature", "value"], "left")
    return joined.select(key, "feature", F.coalesce(F.col("mean"), F.lit(prior)).cast("double").alias("encoding"))


def target_encode_holdout(labelled: DataFrame, scored: DataFrame, features: Sequence[str], key: str = KEY,
                          label: str = LABEL, prior: float | None = None) -> DataFrame:
    """(user, feature, encoding) for ``scored`` rows: mean label of the value over all labelled rows."""
    prior = global_mean(labelled, label) if prior is None else prior
    return encode_with_means(scored, category_means(labelled, features, key, label), features, prior, key)


def encoding_wide(long: DataFrame, features: Sequence[str], key: str = KEY, suffix: str = "_label_kfold_mean") -> DataFrame:
    """Pivot (user, feature, encoding) rows to one ``<feature><suffix>`` column per feature."""
    wide = long.groupBy(key).pivot("feature", list(features)).agg(F.first("encoding"))
    return wide.select(key, *[F.col(f).alias(f"{f}{suffix}") for f in features])
