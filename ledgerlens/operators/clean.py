"""Profile cleaning: missing markers, ordinal decoding, dense codes, label joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import KEY, LABEL, MISSING_TEXT, NOMINAL_MISSING_AS_TEXT, ORDINAL_COLUMNS, SENTINEL_ORDINALS
from ..functions.values import decode_ordinal, is_missing, ordinal_number
from ..session import stored

# Empty text or only white space (space, tab, line breaks, form and vertical feed).
BLANK_PATTERN = r"^[ \t\n\r\f\x0B]*$"

# Dictionaries up to this many entries are broadcast to the encoding join.
MAX_BROADCAST_DICTIONARY = 2_000_000


def fill_missing(df: DataFrame, columns: Sequence[str], value: str = MISSING_TEXT) -> DataFrame:
    """Replace nulls in ``columns`` by ``value``; every other value stays as it is."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in columns})


def replace_sentinel(df: DataFrame, columns: Sequence[str] = SENTINEL_ORDINALS, new: str = "-1") -> DataFrame:
    """Turn null or the exact text ``\\N`` into ``new`` (text) in ``columns``."""
    return df.withColumns({c: F.when(is_missing(F.col(c)), F.lit(new)).otherwise(F.col(c)) for c in columns})


def decode_ordinals(df: DataFrame, columns: Sequence[str] = ORDINAL_COLUMNS,
                    sentinel_columns: Sequence[str] = SENTINEL_ORDINALS, strict: bool = False) -> DataFrame:
    """Decode 'category N' / 'level N' (N 0-49) text columns to integers.

    Missing values become -1 in ``sentinel_columns`` and null elsewhere;
    other text becomes null, or fails the job when ``strict``.
    """
    return df.withColumns({
        c: decode_ordinal(F.col(c), sentinel=c in sentinel_columns, strict=strict, name=c) for c in columns
    })


def ordinal_quarantine(tables: Mapping[str, DataFrame], columns: Sequence[str] = ORDINAL_COLUMNS,
                       key: str = KEY) -> DataFrame:
    """(user, source, column, value) for every present ordinal value that does not decode."""
    parts = []
    for name, df in tables.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
        long = df.select(key, F.lit(name).alias("source"), F.inline(pairs))
        bad = ~is_missing(F.col("value")) & ordinal_number(F.col("value")).isNull()
        parts.append(long.where(bad))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(key, "source", "column", "value")


def code_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, code): each value's 0-based rank among its column's distinct values.

    Values are ordered by code point (Spark compares strings as UTF-8 bytes,
    which is code-point order).
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    rank = Window.partitionBy("column").orderBy("value")
    return df.select(F.inline(pairs)).distinct().select("column", "value", (F.row_number().over(rank) - 1).cast("int").alias("code"))


def with_codes(df: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the values of ``columns`` by their codes; a value that the dictionary lacks becomes null.

    The dictionary is read once per column, so write it first.  Up to
    ``MAX_BROADCAST_DICTIONARY`` entries (measured, not assumed) it is broadcast,
    so the wide profile table is never shuffled for it.
    """
    out, size = df, dictionary.count()
    for c in columns:
        d = dictionary.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        if size <= MAX_BROADCAST_DICTIONARY:
            d = F.broadcast(d)
        out = out.join(d, out[c].cast("string").eqNullSafe(d[f"_v_{c}"]), "left")
        out = out.withColumn(c, F.col(f"_c_{c}")).drop(f"_v_{c}", f"_c_{c}")
    return out


def dense_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value of ``columns`` by its code, fitted on the rows given."""
    return with_codes(df, stored(code_dictionary(df, columns), "codes"), columns) if columns else df


def nominal_text(df: DataFrame, columns: Sequence[str], missing_as_text: Sequence[str] = NOMINAL_MISSING_AS_TEXT) -> DataFrame:
    """Turn missing values of nominal columns into ordinary ones.

    Null or ``\\N`` in ``missing_as_text`` reads as ``\\N``; nulls elsewhere read as 'nan'.
    """
    return df.withColumns({
        c: (F.when(is_missing(F.col(c)), F.lit(MISSING_TEXT)).otherwise(F.col(c)) if c in missing_as_text
            else F.coalesce(F.col(c), F.lit("nan")))
        for c in columns
    })


def label_encode(df: DataFrame, columns: Sequence[str], missing_as_text: Sequence[str] = NOMINAL_MISSING_AS_TEXT) -> DataFrame:
    """Dense codes for nominal columns, fitted on all rows given; missing values count as ordinary ones."""
    return dense_codes(nominal_text(df, columns, missing_as_text), columns)


def string_columns(df: DataFrame, exclude: Sequence[str] = (KEY,)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def encode_string_columns(df: DataFrame, exclude: Sequence[str] = (KEY,), fill: str = "-1") -> DataFrame:
    """Dense codes for every string column except ``exclude``; nulls read as ``fill``."""
    cols = string_columns(df, exclude)
    return dense_codes(fill_missing(df, cols, fill), cols)


def union_splits(labels: DataFrame, train_base: DataFrame, test_base: DataFrame, key: str = KEY) -> DataFrame:
    """Training users (from the labels) then test users: user, label, split, has_profile."""
    train_users = train_base.select(key, F.lit(True).alias("has_profile"))
    train = labels.select(key, LABEL).join(train_users, key, "left").select(
        key, F.col(LABEL).cast("int").alias(LABEL), F.lit("train").alias("split"),
        F.coalesce(F.col("has_profile"), F.lit(False)).alias("has_profile"))
    test = test_base.select(key, F.lit(None).cast("int").alias(LABEL), F.lit("test").alias("split"),
                            F.lit(True).alias("has_profile"))
    return train.unionByName(test)


def attach_labels(labels: DataFrame, profile: DataFrame, key: str = KEY) -> DataFrame:
    """Labels left-joined to profiles: every label kept, profile columns where they exist."""
    return labels.join(profile, key, "left")


def stacked_profiles(labels: DataFrame, train_base: DataFrame, test_base: DataFrame, key: str = KEY) -> DataFrame:
    """Each label row with its training profile (null when absent), then each test profile.

    Adds ``label`` (null for test users) and ``split``.
    """
    train = attach_labels(labels.select(key, F.col(LABEL).cast("int").alias(LABEL)), train_base, key)
    train = train.withColumn("split", F.lit("train"))
    test = test_base.withColumn(LABEL, F.lit(None).cast("int")).withColumn("split", F.lit("test"))
    return train.unionByName(test)


def segment_users(base: DataFrame, conditions: Mapping[str, str], key: str = KEY) -> DataFrame:
    """Users whose raw text in each given column equals the given value exactly."""
    pred: Column = F.lit(True)
    for c, v in conditions.items():
        pred = pred & (F.col(c) == F.lit(v))
    return base.where(pred).select(key)


def column_missing_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """rows, nulls, ``\\N`` sentinels and blank texts per (table, column).

    One fused aggregate per table covers all its columns (a single scan).
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            c = F.col(f.name)
            aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count_if(c == F.lit(MISSING_TEXT)).alias(f"s__{f.name}"))
                aggs.append(F.count_if(c.rlike(BLANK_PATTERN)).alias(f"b__{f.name}"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"s__{f.name}"))
                aggs.append(F.lit(0).cast("long").alias(f"b__{f.name}"))
        one = df.agg(*aggs)
        rows = F.array(*[
            F.struct(F.lit(f.name).alias("column"), F.col(f"n__{f.name}").cast("long").alias("nulls"),
                     F.col(f"s__{f.name}").cast("long").alias("sentinels"),
                     F.col(f"b__{f.name}").cast("long").alias("blanks"))
            for f in df.schema.fields
        ])
        parts.append(one.select(F.lit(name).alias("table"), F.col("_rows").alias("rows"), F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", "column", "rows", "nulls", "sentinels", "blanks")
