"""Profile arithmetic: products, ratios, cross keys and frequency encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import KEY
from ..functions.values import cross_key, safe_ratio

# Frequency tables up to this many keys are broadcast to the join.
MAX_BROADCAST_KEYS = 2_000_000


def _is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType, T.DecimalType))


def product_columns(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> dict[str, Column]:
    """a_x_b = a * b: 64-bit integers, or doubles when either side is fractional."""
    out = {}
    for a, b in pairs:
        t = "double" if _is_fractional(df, a) or _is_fractional(df, b) else "long"
        out[f"{a}_x_{b}"] = F.col(a).cast(t) * F.col(b).cast(t)
    return out


def ratio_columns(pairs: Sequence[tuple[str, str]]) -> dict[str, Column]:
    """a_per_b = a / b as double, null when b is 0 or either side is null."""
    return {f"{a}_per_{b}": safe_ratio(F.col(a), F.col(b)) for a, b in pairs}


def cross_key_columns(pairs: Sequence[tuple[str, str]]) -> dict[str, Column]:
    """a_b text keys from two integer columns; a missing part is written 'nan'."""
    return {f"{a}_{b}": cross_key(F.col(a), F.col(b)) for a, b in pairs}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, count): rows holding each value of each column, nulls included."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(pairs)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def with_value_counts(df: DataFrame, counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<col>_count`` from a table of counts; a value that the table lacks counts 0.

    A few values can hold most rows (large cities), so a hash join on the
    value would put those rows in one task; the table has one row per distinct
    value, and after checking its size it is broadcast instead.
    """
    out, small = df, counts.count() <= MAX_BROADCAST_KEYS
    for c in columns:
        own = counts.where(F.col("column") == c).select(F.col("value").alias(f"_k_{c}"), F.col("count").alias(f"_n_{c}"))
        out = out.join(F.broadcast(own) if small else own, out[c].cast("string").eqNullSafe(F.col(f"_k_{c}")), "left")
        out = out.withColumn(f"{c}_count", F.coalesce(f"_n_{c}", F.lit(0).cast("long"))).drop(f"_k_{c}", f"_n_{c}")
    return out


def frequency_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``<col>_count``: rows sharing the row's value of each column (a null is its own value)."""
    return with_value_counts(df, value_counts(df, columns), columns)
