"""Aggregate expression builders for per-user amount statistics.

The builders return aliased ``Column`` lists so that callers can fuse many
statistics into one ``groupBy().agg()``: one shuffle on the user key, with
map-side partial aggregation, however many statistics are asked for.  The
exact median is the one statistic that cannot be merged from partial
results; ``exact_median`` computes it from per-value counts so that a very
busy user costs its number of distinct amounts, not its number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def adjusted_skew(value: Column) -> Column:
    """Sample-adjusted skewness: sqrt(n(n-1))/(n-2) * m3 / m2^1.5.

    Null when fewer than three values, 0 when all values are equal.
    Spark's ``skewness`` is the population form g1 = m3 / m2^1.5 (moments
    with divisor n); the factor turns it into the adjusted G1.
    """
    n = F.count(value).cast("double")
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.max(value) == F.min(value), F.lit(0.0))
        .otherwise(F.skewness(value) * F.sqrt(n * (n - 1)) / (n - 2))
    )


def amount_profile_columns(value: str = "amount", prefix: str = "user_amount") -> list[Column]:
    """min, max, mean, std, skew, var, sum, cnt of one value column (median separate)."""
    v = F.col(value)
    return [
        F.min(v).alias(f"{prefix}_min"),
        F.max(v).alias(f"{prefix}_max"),
        F.avg(v).alias(f"{prefix}_mean"),
        F.stddev_samp(v).alias(f"{prefix}_std"),
        adjusted_skew(v).alias(f"{prefix}_skew"),
        F.var_samp(v).alias(f"{prefix}_var"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias(f"{prefix}_sum"),
        F.count(v).alias(f"{prefix}_cnt"),
    ]


def filtered_stat_columns(value: str, predicate: Column, tag: str) -> list[Column]:
    """Mean, std, max, min, sum, cnt of ``value`` over rows passing ``predicate``.

    Output names are ``amount_<stat>__<tag>``.  When no row passes, every
    statistic is null, count and sum included; when rows pass but all their
    values are null, count and sum are 0.  ``passed`` keeps that distinction.
    """
    v = F.when(predicate, F.col(value))
    passed = F.count_if(F.coalesce(predicate, F.lit(False))) > 0
    return [
        F.avg(v).alias(f"amount_mean__{tag}"),
        F.stddev_samp(v).alias(f"amount_std__{tag}"),
        F.max(v).alias(f"amount_max__{tag}"),
        F.min(v).alias(f"amount_min__{tag}"),
        F.when(passed, F.coalesce(F.sum(v), F.lit(0.0))).alias(f"amount_sum__{tag}"),
        F.when(passed, F.count(v)).alias(f"amount_cnt__{tag}"),
    ]


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group of ``keys``, ignoring nulls.

    The middle value, or the mean of the two middle values.  Rows are first
    reduced to (keys, value, count) with a partial aggregate, so a hot group
    shrinks to its distinct values before the shuffle; a running count over
    the sorted distinct values then finds the one or two middle ranks.  The
    window streams a sorted, spillable partition and never holds a group's
    raw rows in memory.  Groups with no non-null value are absent.
    """
    keys = list(keys)
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = counted.select(
        *keys,
        F.col(value),
        F.col("_c"),
        F.sum("_c").over(ordered).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    below = F.col("_cum") - F.col("_c")
    hit_lo = (below < lo) & (lo <= F.col("_cum"))
    hit_hi = (below < hi) & (hi <= F.col("_cum"))
    picked = ranked.where(hit_lo | hit_hi).groupBy(*keys).agg(
        F.max(F.when(hit_lo, F.col(value))).alias("_lo"),
        F.max(F.when(hit_hi, F.col(value))).alias("_hi"),
    )
    return picked.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).alias(out))


def exact_medians(df: DataFrame, key: str, value: str, groups: Mapping[str, Column]) -> DataFrame:
    """Exact medians of ``value`` per ``key`` over several overlapping groups of rows, one column for each.

    ``groups`` names at most 63 predicates.  A row is sent once, with a bit for
    each group it belongs to, and not once for each group.  Rows are first
    reduced to counts as in ``exact_median``.  A median is null where its group
    has no value; keys without a value in any group are absent.
    """
    bits = {name: 1 << i for i, name in enumerate(groups)}
    member = sum((F.when(pred, F.lit(bits[name])).otherwise(0).cast("long") for name, pred in groups.items()), F.lit(0).cast("long"))
    counted = df.where(F.col(value).isNotNull()).select(key, value, member.alias("_in")).where("_in != 0").groupBy(key, value, "_in").agg(
        F.count(F.lit(1)).alias("_c"))
    whole = Window.partitionBy(key)
    ordered = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = {name: F.when(F.col("_in").bitwiseAND(F.lit(bit)) != 0, F.col("_c")).otherwise(0) for name, bit in bits.items()}
    ranked = counted.select(key, value, "_in", "_c", *[F.sum(c).over(ordered).alias(f"_cum_{bits[n]}") for n, c in own.items()],
                            *[F.sum(c).over(whole).alias(f"_n_{bits[n]}") for n, c in own.items()])

    def at(name: str, rank: Column) -> Column:
        upto = F.col(f"_cum_{bits[name]}")
        return F.max(F.when((upto - own[name] < rank) & (rank <= upto), F.col(value)))

    middle = {name: (F.col(f"_n_{bit}") + 1) / 2 for name, bit in bits.items()}
    return ranked.groupBy(key).agg(*[((at(n, F.floor(m)) + at(n, F.ceil(m))) / 2).alias(n) for n, m in middle.items()])
