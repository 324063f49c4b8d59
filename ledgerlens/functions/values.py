"""Scalar column expressions: ordinal decoding, safe ratios, products, key text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import MISSING_TEXT, ORDINAL_MAX

# 'category N' or 'level N', lower case, one space, N 0-49 without leading zeros.
ORDINAL_PATTERN = r"^(category|level) (0|[1-9]\d?)\z"


def is_missing(col: Column) -> Column:
    """Null or the two-character text ``\\N``."""
    return col.isNull() | (col == F.lit(MISSING_TEXT))


def ordinal_number(col: Column) -> Column:
    """N of 'category N' / 'level N' with N in 0..49, else null."""
    n = F.regexp_extract(col, ORDINAL_PATTERN, 2)
    ok = F.coalesce(col.rlike(ORDINAL_PATTERN), F.lit(False))
    return F.when(ok & (n.cast("int") <= ORDINAL_MAX), n.cast("int"))


def decode_ordinal(col: Column, sentinel: bool, strict: bool = False, name: str = "") -> Column:
    """Decode an ordinal text column to int.

    Missing (null or ``\\N``) becomes -1 when ``sentinel`` is set, else null;
    any text that is neither missing nor a valid ordinal becomes null, or
    fails the query in strict mode.
    """
    decoded = ordinal_number(col)
    missing_value = F.lit(-1) if sentinel else F.lit(None).cast("int")
    bad = decoded.isNull() & ~is_missing(col)
    if strict:
        bad_value = F.raise_error(F.concat(F.lit(f"undecodable ordinal in {name}: "), col)).cast("int")
    else:
        bad_value = F.lit(None).cast("int")
    return F.when(is_missing(col), missing_value).when(bad, bad_value).otherwise(decoded)


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b as double; null when either side is null or b is 0 (never inf or NaN)."""
    return F.try_divide(a.cast("double"), F.nullif(b.cast("double"), F.lit(0.0)))


def number_text(col: Column) -> Column:
    """A number written in decimal without leading zeros or decimal point; null as 'nan'."""
    return F.coalesce(col.cast("long").cast("string"), F.lit("nan"))


def cross_key(a: Column, b: Column) -> Column:
    """'a_b' from two integer values, a missing part written 'nan'."""
    return F.concat(number_text(a), F.lit("_"), number_text(b))
