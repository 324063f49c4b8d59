"""First stage of the scoring run: clean profile table and timed logs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import config as C
from ..operators import clean as CL
from ..operators import logs as L
from ..sources.tables import BASE_SCHEMA, RawTables

PROFILE_COLUMNS = ["user", "label", "split"] + [f.name for f in BASE_SCHEMA.fields if f.name != "user"]


def clean_profile(raw: RawTables, strict: bool = False) -> DataFrame:
    """One typed profile row per user.

    Every label row joined to its training profile (profile columns null when
    absent), then every test profile; ordinals decoded to integers; nominal
    columns replaced by dense codes fitted on all users together.
    """
    stacked = CL.stacked_profiles(raw.train_label, raw.train_base, raw.testb_base)
    decoded = CL.decode_ordinals(stacked, C.ORDINAL_COLUMNS, C.SENTINEL_ORDINALS, strict=strict)
    encoded = CL.label_encode(decoded, C.NOMINAL_COLUMNS, C.NOMINAL_MISSING_AS_TEXT)
    return encoded.select(*PROFILE_COLUMNS)


def prepare_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean profile plus the two timed logs.

    With ``out_dir`` the three tables are written there as Parquet
    (``profile``, ``trans``, ``op``) and the profile is read back from the
    written copy, which also cuts the lineage for later stages.
    """
    raw = RawTables(spark, data_dir)
    profile = clean_profile(raw)
    if out_dir is None:
        return profile
    trans = L.timed_trans_log(raw.train_trans, raw.testb_trans)
    op = L.timed_op_log(raw.train_op, raw.testb_op)
    trans.write.parquet(os.path.join(out_dir, "trans"))
    op.write.parquet(os.path.join(out_dir, "op"))
    profile.write.parquet(os.path.join(out_dir, "profile"))
    return spark.read.parquet(os.path.join(out_dir, "profile"))


# ----------------------------------------------------------------------------- SQL

def _decode_sql(c: str, sentinel: bool) -> str:
    missing = "-1" if sentinel else "NULL"
    return (
        f"CASE WHEN {c} IS NULL OR {c} = '\\N' THEN {missing} "
        rf"WHEN regexp_full_match({c}, '(category|level) (0|[1-9]\d?)') "
        rf"AND CAST(regexp_extract({c}, ' (\d+)$', 1) AS INTEGER) <= 49 "
        rf"THEN CAST(regexp_extract({c}, ' (\d+)$', 1) AS INTEGER) ELSE NULL END"
    )


def _nominal_sql(c: str) -> str:
    if c in C.NOMINAL_MISSING_AS_TEXT:
        return f"CASE WHEN {c} IS NULL OR {c} = '\\N' THEN '\\N' ELSE {c} END"
    return f"coalesce({c}, 'nan')"


def _profile_sql() -> str:
    stacked = """
      SELECT l.user, CAST(l.label AS INTEGER) AS label, 'train' AS split, b.* EXCLUDE (user)
      FROM train_label l LEFT JOIN train_base b ON l.user = b.user
      UNION ALL
      SELECT user, CAST(NULL AS INTEGER) AS label, 'test' AS split, * EXCLUDE (user) FROM testb_base
    """
    filled = ", ".join(
        [f"{_nominal_sql(c)} AS {c}" for c in C.NOMINAL_COLUMNS]
    )
    codes = ", ".join(
        f"CAST(dense_rank() OVER (ORDER BY {c}) - 1 AS INTEGER) AS {c}" for c in C.NOMINAL_COLUMNS
    )
    cols = []
    for name in PROFILE_COLUMNS:
        if name in C.ORDINAL_COLUMNS:
            cols.append(f"{_decode_sql(name, name in C.SENTINEL_ORDINALS)} AS {name}")
        elif name in C.NOMINAL_COLUMNS:
            cols.append(f"e.{name}")
        else:
            cols.append(f"s.{name}")
    return f"""
WITH s AS ({stacked}),
f AS (SELECT user, {filled} FROM s),
e AS (SELECT user, {codes} FROM f)
SELECT {", ".join(cols)} FROM s JOIN e USING (user)
"""


PROFILE_SQL = _profile_sql()
PREPARE_TABLES_SQL = PROFILE_SQL
