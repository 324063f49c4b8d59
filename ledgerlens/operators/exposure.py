"""Guilt by association: how many risky users a user shares values with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import KEY, LABEL


def shared_value_exposure(log: DataFrame, labels: DataFrame, column: str, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Per user with a non-null ``column``: its values, those shared with others, and the users met there by label.

    A meeting is another user with the same value, counted once per value.
    Users are never paired: each value's users are counted by label, and every
    user's own share is taken off again.
    """
    pairs = log.where(F.col(column).isNotNull()).select(key, F.col(column).alias("_v")).distinct()
    marks = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
    known = pairs.join(marks, key, "left").select(
        key, "_v", F.col("_label").isNotNull().cast("long").alias("_l"), F.coalesce(F.col("_label") == 1, F.lit(False)).cast("long").alias("_r"))
    there = known.groupBy("_v").agg(F.count(F.lit(1)).alias("_users"), F.sum("_l").alias("_ls"), F.sum("_r").alias("_rs"))
    met = known.join(there, "_v").groupBy(key).agg(
        F.count(F.lit(1)).alias(f"{column}s"),
        F.count_if(F.col("_users") > 1).alias(f"shared_{column}s"),
        F.sum(F.col("_users") - 1).alias("meetings"),
        F.sum(F.col("_ls") - F.col("_l")).alias("labelled_meetings"),
        F.sum(F.col("_rs") - F.col("_r")).alias("risky_meetings"))
    return met.withColumn("risky_share", F.try_divide("risky_meetings", "labelled_meetings"))
