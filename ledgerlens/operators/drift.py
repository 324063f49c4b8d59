"""How far each column's distribution differs between two groups of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

# Ordered ranges that a column's values are cut into; each is walked by its own task.
RANGES = 64
DECIMALS = 6


def _cell_counts(table: DataFrame, in_train: Column, cells: str) -> DataFrame:
    """(feature, value, _a, _b) for named cells, in which a missing name means 0.

    The zeros are what is left of the rows with cells, so they are never listed.
    """
    value = F.round(F.col("cell.value"), DECIMALS).alias("value")
    listed = stored(table.select(in_train.alias("_train"), F.explode(cells).alias("cell")).groupBy(F.col("cell.name").alias("feature"), value).agg(
        F.count_if("_train").alias("_a"), F.count_if(~F.col("_train")).alias("_b")), "cell-counts")
    known = F.col(cells).isNotNull()
    rows = table.agg(*[F.count_if(group & test) for test in (known, ~known) for group in (in_train, ~in_train)]).first()  # four numbers
    names = listed.groupBy("feature").agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    zeros = names.select("feature", F.lit(0.0).alias("value"), (rows[0] - F.col("_a")).alias("_a"), (rows[1] - F.col("_b")).alias("_b"))
    nulls = names.select("feature", F.lit(None).cast("double").alias("value"), F.lit(rows[2]).cast("long").alias("_a"), F.lit(rows[3]).cast("long").alias("_b"))
    return listed.unionByName(zeros).unionByName(nulls).groupBy("feature", "value").agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b")).where("_a + _b > 0")


def feature_drift(table: DataFrame, in_train: Column, features: Sequence[str], cells_in: str | None = None) -> DataFrame:
    """(feature, train_null_share, test_null_share, ks) for each of the numeric columns ``features``.

    ``cells_in`` may name a column of (name, value) pairs; each name in it is a
    feature too, 0 where it isn't listed.

    ``ks`` is the largest gap between the two groups' cumulative shares, over
    values rounded to ``DECIMALS`` places.  Rows are first reduced to counts
    per distinct value.  The running counts are then built range by range, so
    no task walks all values of a column.  Shares of an empty group are null.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), DECIMALS).alias("value"))
                      for c in features])
    counts = table.select(in_train.alias("_train"), F.inline(cells)).groupBy("feature", "value").agg(
        F.count_if("_train").alias("_a"), F.count_if(~F.col("_train")).alias("_b"))
    counts = stored(counts.unionByName(_cell_counts(table, in_train, cells_in)) if cells_in else counts, "value-counts")

    missing = F.col("value").isNull()
    cuts = F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 20 * RANGES)
    # One row per feature.
    totals = counts.groupBy("feature").agg(
        *[F.sum(c).alias(f"{c}_all") for c in ("_a", "_b")],
        *[F.sum(F.when(missing, F.col(c)).otherwise(0)).alias(f"{c}_null") for c in ("_a", "_b")], cuts.alias("_cuts"))
    known = counts.where(~missing).join(F.broadcast(totals), "feature").select(
        "feature", "value", F.size(F.filter("_cuts", lambda c: c < F.col("value"))).alias("_range"),
        *[F.try_divide(F.col(c), F.col(f"{c}_all") - F.col(f"{c}_null")).alias(c) for c in ("_a", "_b")])
    gap = F.col("_a") - F.col("_b")
    earlier = Window.partitionBy("feature").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = known.groupBy("feature", "_range").agg(F.sum(gap).alias("_gap")).select(
        "feature", "_range", F.coalesce(F.sum("_gap").over(earlier), F.lit(0.0)).alias("_before"))
    so_far = Window.partitionBy("feature", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = known.join(F.broadcast(offsets), ["feature", "_range"]).select(
        "feature", F.abs(F.col("_before") + F.sum(gap).over(so_far)).alias("_gap"))
    largest = walked.groupBy("feature").agg(F.least(F.max("_gap"), F.lit(1.0)).alias("ks"))
    return totals.join(largest, "feature", "left").select(
        "feature", F.try_divide("_a_null", "_a_all").alias("train_null_share"),
        F.try_divide("_b_null", "_b_all").alias("test_null_share"), "ks")
