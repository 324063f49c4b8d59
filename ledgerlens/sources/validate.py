"""Row validation for the raw tables: keep good rows, quarantine bad ones."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import KEY, RAW_TABLES
from ..functions.timeparse import well_formed
from .tables import RawTables

# Empty text or only white space (space, tab, line breaks, form and vertical feed).
BLANK_PATTERN = r"^[ \t\n\r\f\x0B]*$"


def bad_reason(table: str) -> Column:
    """The first reason a row of ``table`` is bad, or null for a good row."""
    user = F.col(KEY)
    reason = F.when(user.isNull() | user.rlike(BLANK_PATTERN), F.lit("missing user"))
    if table.endswith("_label"):
        reason = reason.when(~F.coalesce(F.col("label").isin(0, 1), F.lit(False)), F.lit("label not 0 or 1"))
    if table.endswith("_op") or table.endswith("_trans"):
        reason = reason.when(~well_formed(F.col("tm_diff")), F.lit("unparsable tm_diff"))
    return reason


def validate_tables(spark: SparkSession, data_dir: str, out_dir: str, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Write the good rows of each table and a quarantine of the bad ones, and report counts.

    Good rows go to ``out_dir/<table>`` unchanged; bad rows go to
    ``out_dir/quarantine`` with columns table, reason and the row as JSON.
    Every row is written once, and the counts come from what was written.
    """
    raw = RawTables(spark, data_dir)
    quarantine, counts = os.path.join(out_dir, "quarantine"), []
    for name in tables:
        df = getattr(raw, name)
        reason = bad_reason(name)
        df.where(reason.isNull()).write.parquet(os.path.join(out_dir, name))
        df.where(reason.isNotNull()).select(F.lit(name).alias("table"), reason.alias("reason"), F.to_json(F.struct(*df.columns)).alias("row")
                                            ).write.mode("append").parquet(quarantine)
        kept = spark.read.schema(df.schema).parquet(os.path.join(out_dir, name))
        counts.append(kept.agg(F.count(F.lit(1)).alias("rows_kept")).select(F.lit(name).alias("table"), "rows_kept"))
    bad = (spark.read.schema("table string, reason string, row string").parquet(quarantine)
           .groupBy("table").agg(F.count(F.lit(1)).alias("rows_quarantined")))
    kept = counts[0]
    for c in counts[1:]:
        kept = kept.unionByName(c)
    out = kept.join(bad, "table", "left").withColumn("rows_quarantined", F.coalesce("rows_quarantined", F.lit(0)))
    return out.select("table", (F.col("rows_kept") + F.col("rows_quarantined")).alias("rows_read"), "rows_kept", "rows_quarantined")
