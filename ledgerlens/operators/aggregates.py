"""Per-user aggregates of the transaction and operation logs.

Every operator groups by the user key.  All statistics except exact medians
are declarative aggregates, so Spark combines them map-side before the
shuffle and a very active user is reduced inside each input task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DISTINCT_COLUMNS, KEY, MISSING_CATEGORY, TRANS_CATEGORIES
from ..functions.stats import amount_profile_columns, exact_median, exact_medians, filtered_stat_columns

STAT_NAMES = ("mean", "std", "max", "min", "sum", "med", "cnt")


def amount_profile(trans: DataFrame, value: str = "amount", key: str = KEY, prefix: str = "user_amount") -> DataFrame:
    """min, max, mean, std, median, skew, var, sum, cnt of each user's amounts.

    std and var use divisor n-1 (null for one value); skew is sample-adjusted
    (null for fewer than three values, 0 for a constant group); the median is
    exact.  Sum is 0 and the rest null for a user whose amounts are all null.
    """
    stats = trans.groupBy(key).agg(*amount_profile_columns(value, prefix))
    med = exact_median(trans.select(key, value), [key], value, out=f"{prefix}_median")
    cols = [f"{prefix}_{s}" for s in ("min", "max", "mean", "std", "median", "skew", "var", "sum", "cnt")]
    return stats.join(med, key, "left").select(key, *cols)


def distinct_counts(trans: DataFrame, columns: Sequence[str] = DISTINCT_COLUMNS, filled: Sequence[str] = TRANS_CATEGORIES, key: str = KEY,
                    prefix: str = "trans", fill_value: str = MISSING_CATEGORY) -> DataFrame:
    """Number of distinct days, channels, types and addresses per user; ``filled`` columns count a null as ``fill_value``.

    Values of all columns are listed in one column.  Unlike several distinct
    aggregates side by side, this leaves rows that are dealt out by user where they are.
    """
    values = {c: F.coalesce(F.col(c), F.lit(fill_value)) if c in filled else F.col(c) for c in columns}
    listed = F.array(*[F.struct(F.lit(i).alias("_at"), v.cast("string").alias("_v")) for i, v in enumerate(values.values())])
    return trans.select(key, F.inline(listed)).distinct().groupBy(key).agg(
        *[F.count(F.when(F.col("_at") == i, F.col("_v"))).alias(f"user_{prefix}_{c}_nuniq") for i, c in enumerate(columns)])


def null_profile_columns(value: str = "ip", prefix: str = "trans") -> list[Column]:
    is_null = F.col(value).isNull().cast("long")
    return [
        F.sum(is_null).alias(f"user_{prefix}_{value}_null_cnt"),
        F.avg(is_null.cast("double")).alias(f"user_{prefix}_{value}_null_ratio"),
    ]


def null_profile(trans: DataFrame, value: str = "ip", key: str = KEY) -> DataFrame:
    """Count and share of a user's rows with a null ``value``."""
    return trans.groupBy(key).agg(*null_profile_columns(value))


def value_count(trans: DataFrame, value: str = "ip", key: str = KEY) -> DataFrame:
    """Number of a user's rows whose ``value`` is not null."""
    return trans.groupBy(key).agg(F.count(value).alias(f"user_{value}_count"))


def last_event_time(trans: DataFrame, key: str = KEY) -> DataFrame:
    """Greatest elapsed seconds per user."""
    return trans.groupBy(key).agg(F.max("timestamp").alias("user_max_time"))


def first_day_of_category(trans: DataFrame, value: str, column: str = "type1", key: str = KEY,
                          out: str | None = None) -> DataFrame:
    """Least days_diff of a user's rows whose ``column`` equals ``value``; other users absent.

    The equality filter is pushed into the scan.
    """
    out = out or f"user_{column}_min_day"
    return trans.where(F.col(column) == F.lit(value)).groupBy(key).agg(F.min("days_diff").alias(out))


def activity_profile(op: DataFrame, key: str = KEY, counted: str = "op_type") -> DataFrame:
    """Operation count, busiest day's count and operations per active day.

    Two partial aggregates: per (user, day) first, then per user.  Days with
    only null ``counted`` values still count as active days.
    """
    per_day = op.groupBy(key, "days_diff").agg(F.count(counted).alias("_c"))
    return per_day.groupBy(key).agg(
        F.sum("_c").alias("op_count"),
        F.max("_c").alias("click_day_max"),
        (F.sum("_c") / F.count(F.lit(1))).alias("click_day_count"),
    )


# ---------------------------------------------------------------- filtered statistics

def day_windows(windows: Sequence[int]) -> list[tuple[str, int, Column]]:
    return [(f"{w}d", w, F.col("days_diff") > w) for w in windows]


def hour_windows(windows: Sequence[int]) -> list[tuple[str, int, Column]]:
    return [(f"{w}h", w, F.col("hour") > w) for w in windows]


def week_windows(slots: Sequence[int]) -> list[tuple[str, int, Column]]:
    return [(f"{w}w", w, F.col("week") == w) for w in slots]


def windowed_amount_stats(trans: DataFrame, specs: Sequence[tuple[str, int, Column]], value: str = "amount",
                          key: str = KEY) -> DataFrame:
    """Seven amount statistics per user over the rows passing each spec's predicate, in long form.

    ``specs`` holds (tag, window value, predicate).  Output: one row per (user
    with any row, spec) with columns key, tag, window, amount_mean, amount_std,
    amount_max, amount_min, amount_sum, amount_med, amount_cnt.
    """
    rows = F.array(*[
        F.struct(
            F.lit(tag).alias("tag"),
            F.lit(w).cast("int").alias("window"),
            *[F.col(f"user_amount_{s}_{tag}").alias(f"amount_{s}") for s in STAT_NAMES],
        )
        for tag, w, _ in specs
    ])
    return windowed_stats_wide(trans, specs, value, key).select(key, F.inline(rows))


def windowed_stats_wide(trans: DataFrame, specs: Sequence[tuple[str, int, Column]], value: str = "amount", key: str = KEY) -> DataFrame:
    """The statistics of ``windowed_amount_stats`` as ``user_amount_<stat>_<tag>`` columns, one row per user.

    Mean, std, max, min, sum and count of every spec are fused into one
    aggregate (one shuffle), and so are the exact medians.
    """
    wide = trans.groupBy(key).agg(*[c for tag, _, pred in specs for c in filtered_stat_columns(value, pred, tag)])
    medians = exact_medians(trans, key, value, {f"amount_med__{tag}": pred for tag, _, pred in specs})
    return wide.join(medians, key, "left").select(
        key, *[F.col(f"amount_{s}__{tag}").alias(f"user_amount_{s}_{tag}") for tag, _, _ in specs for s in STAT_NAMES])


# ---------------------------------------------------------------- approximate aggregates

def approx_distinct_counts(trans: DataFrame, op: DataFrame, size: int = 12, key: str = KEY) -> DataFrame:
    """Sketch estimates of distinct ip (both logs) and op_mode per user.

    A sketch holds the values themselves while they are few and at most
    2**size registers after that, so the many quiet users cost little and a
    very active one no more than the registers.  With size 12 the standard
    error is under 2%.
    """
    def distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(size)))

    t = trans.groupBy(key).agg(distinct("ip").alias("ip_trans_approx"))
    o = op.groupBy(key).agg(distinct("ip").alias("ip_op_approx"), distinct("op_mode").alias("mode_op_approx"))
    j = t.join(o, key, "full")
    return j.select(key, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                           for c in ("ip_trans_approx", "ip_op_approx", "mode_op_approx")])


def approx_amount_median(trans: DataFrame, value: str = "amount", accuracy: int = 10000, key: str = KEY) -> DataFrame:
    """Approximate median (rank error about n / accuracy) and exact count of non-null amounts."""
    return trans.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.count(value).alias("n_amounts"),
        F.percentile_approx(value, 0.5, accuracy).alias("amount_median_approx"),
    )
