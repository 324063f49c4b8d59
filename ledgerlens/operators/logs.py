"""Event-log preparation: deduplication, stacking, time parsing, ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import KEY, MISSING_CATEGORY, TRANS_CATEGORIES
from ..functions.timeparse import time_columns


def dedup_rows(log: DataFrame, count_col: str | None = None) -> DataFrame:
    """Keep one copy of rows equal in every column (a null equals a null).

    With ``count_col`` the number of copies is kept as a column.  The shuffle
    hashes every column, so a user with many rows spreads over many tasks.
    """
    if count_col is None:
        return log.dropDuplicates()
    return log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias(count_col))


def stack_splits(train: DataFrame, test: DataFrame, split_col: str = "split") -> DataFrame:
    """Training rows then test rows by column name, tagged 'train' and 'test'."""
    return train.withColumn(split_col, F.lit("train")).unionByName(test.withColumn(split_col, F.lit("test")))


def add_time_columns(log: DataFrame, with_week: bool, time_col: str = "tm_diff") -> DataFrame:
    """Add timestamp, days_diff, hour (and week) and drop rows whose time does not parse."""
    return log.withColumns(time_columns(time_col, with_week)).where(F.col("timestamp").isNotNull())


def timed_trans_log(train_trans: DataFrame, test_trans: DataFrame, dedup_test: bool = False) -> DataFrame:
    """The transaction log ready for features.

    Training rows are deduplicated (repeats in the training export are known
    to be duplicated deliveries); test rows are kept as they are unless
    ``dedup_test`` is set.  Both splits are stacked and the elapsed time is
    parsed into seconds, day, hour and a 7-day slot.
    """
    test = dedup_rows(test_trans) if dedup_test else test_trans
    return add_time_columns(stack_splits(dedup_rows(train_trans), test), with_week=True)


def timed_op_log(train_op: DataFrame, test_op: DataFrame) -> DataFrame:
    """The operation log ready for features: both splits stacked as they are, time parsed."""
    return add_time_columns(stack_splits(train_op, test_op), with_week=False)


def fill_categories(log: DataFrame, columns: Sequence[str] = TRANS_CATEGORIES, value: str = MISSING_CATEGORY) -> DataFrame:
    """Replace nulls in category columns by an explicit text so they group as a category."""
    return log.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in columns})


def order_events(log: DataFrame, time_col: str = "timestamp", key: str = KEY) -> DataFrame:
    """Number each user's rows 1..n in ascending time order (column ``seq``).

    Rows with equal times take their numbers in any order.  Instead of one
    window over all of a user's rows (which would sort a very active user's
    whole history in a single task), the rows are first counted per
    (user, time); a running sum over those distinct times gives each time's
    offset, and only rows sharing one user and one second are numbered
    together.  Every step is bounded by distinct seconds, not by rows.
    """
    per_time = log.groupBy(key, time_col).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(key).orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_time.select(key, time_col, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(key, time_col).orderBy(F.lit(1))
    numbered = log.join(offsets, [key, time_col], "inner")
    return numbered.withColumn("seq", (F.col("_offset") + F.row_number().over(within)).cast("long")).drop("_offset")
