"""Profile jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import clean as CL
from ..operators import profile as PR
from ..session import work_dir
from ..sources.tables import RawTables
from ..sources.validate import validate_tables
from .prepare import PROFILE_SQL, clean_profile
from .prepare import prepare_tables as prepare_stage

SEGMENT_BALANCE = "level 21"
SEGMENT_SERVICE = "category 1"


def _bases(raw: RawTables) -> DataFrame:
    return raw.train_base.unionByName(raw.testb_base)


# ----------------------------------------------------------------------------- jobs

def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile columns whose nulls are written as the text \\N."""
    df = _bases(RawTables(spark, data_dir)).select(C.KEY, *C.FILLED_PROFILE_COLUMNS)
    return CL.fill_missing(df, C.FILLED_PROFILE_COLUMNS)


def replace_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """level, balance_avg, balance1_avg with missing values as the text '-1'."""
    df = _bases(RawTables(spark, data_dir)).select(C.KEY, *C.SENTINEL_ORDINALS)
    return CL.replace_sentinel(df, C.SENTINEL_ORDINALS)


def decode_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen ordinal profile columns as integers."""
    df = _bases(RawTables(spark, data_dir)).select(C.KEY, *C.ORDINAL_COLUMNS)
    return CL.decode_ordinals(df)


def ordinal_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal values that are present but do not decode, for review."""
    raw = RawTables(spark, data_dir)
    return CL.ordinal_quarantine({"train_base": raw.train_base, "testb_base": raw.testb_base})


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense codes of the eleven nominal profile columns over all users."""
    raw = RawTables(spark, data_dir)
    stacked = CL.stacked_profiles(raw.train_label, raw.train_base, raw.testb_base)
    return CL.label_encode(stacked.select(C.KEY, *C.NOMINAL_COLUMNS), C.NOMINAL_COLUMNS)


def encode_string_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense codes for every text column of both profile tables."""
    df = _bases(RawTables(spark, data_dir))
    cols = CL.string_columns(df)
    return CL.encode_string_columns(df).select(C.KEY, *cols)


def segment_users(spark: SparkSession, data_dir: str, balance: str = SEGMENT_BALANCE,
                  service: str = SEGMENT_SERVICE) -> DataFrame:
    """Test users in one raw balance_avg and service3 segment."""
    return CL.segment_users(RawTables(spark, data_dir).testb_base, {"balance_avg": balance, "service3": service})


def column_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, \\N sentinels and blanks per column of every raw table."""
    raw = RawTables(spark, data_dir)
    return CL.column_missing_report({n: getattr(raw, n) for n in C.RAW_TABLES})


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test users stacked, labels attached to training users."""
    raw = RawTables(spark, data_dir)
    return CL.union_splits(raw.train_label, raw.train_base, raw.testb_base)


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels joined to training profiles, labels leading."""
    raw = RawTables(spark, data_dir)
    prof = raw.train_base.select(C.KEY, "province", "city", "balance_avg")
    return CL.attach_labels(raw.train_label.select(C.KEY, F.col(C.LABEL).cast("int").alias(C.LABEL)), prof)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, labelled users, positives and users with a profile per split."""
    raw = RawTables(spark, data_dir)
    u = CL.union_splits(raw.train_label, raw.train_base, raw.testb_base)
    return u.groupBy("split").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(C.LABEL).alias("labelled"),
        F.count_if(F.col(C.LABEL) == 1).alias("positives"),
        F.count_if(F.col("has_profile")).alias("with_profile"),
    )


def prepare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """First stage: write the clean profile and both timed logs; return the written profile."""
    return prepare_stage(spark, data_dir, work_dir(spark, "prepared"))


def cross_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine city / province cross keys per user."""
    prof = clean_profile(RawTables(spark, data_dir))
    return prof.select(C.KEY, *[c.alias(n) for n, c in PR.cross_key_columns(C.CROSS_KEY_PAIRS).items()])


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nineteen pairwise products of profile values."""
    prof = clean_profile(RawTables(spark, data_dir))
    return prof.select(C.KEY, *[c.alias(n) for n, c in PR.product_columns(prof, C.PRODUCT_PAIRS).items()])


def profile_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve ratios of profile counters."""
    prof = clean_profile(RawTables(spark, data_dir))
    return prof.select(C.KEY, *[c.alias(n) for n, c in PR.ratio_columns(C.PROFILE_RATIO_PAIRS).items()])


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users sharing each user's city and province code."""
    prof = clean_profile(RawTables(spark, data_dir)).select(C.KEY, *C.FREQUENCY_COLUMNS)
    return PR.frequency_encode(prof, C.FREQUENCY_COLUMNS).select(
        C.KEY, *[f"{c}_count" for c in C.FREQUENCY_COLUMNS])


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the seven raw tables, write good rows and a quarantine, report counts."""
    return validate_tables(spark, data_dir, work_dir(spark, "validated"))


# ----------------------------------------------------------------------------- SQL

FILL_MISSING_SQL = "SELECT user, " + ", ".join(
    f"coalesce({c}, '\\N') AS {c}" for c in C.FILLED_PROFILE_COLUMNS
) + " FROM (SELECT * FROM train_base UNION ALL SELECT * FROM testb_base)"

REPLACE_SENTINEL_SQL = "SELECT user, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} = '\\N' THEN '-1' ELSE {c} END AS {c}" for c in C.SENTINEL_ORDINALS
) + " FROM (SELECT * FROM train_base UNION ALL SELECT * FROM testb_base)"

_ORD_OK = r"regexp_full_match({c}, '(category|level) (0|[1-9]\d?)') AND CAST(regexp_extract({c}, ' (\d+)$', 1) AS INTEGER) <= 49"


def _decode(c: str) -> str:
    missing = "-1" if c in C.SENTINEL_ORDINALS else "NULL"
    ok = _ORD_OK.format(c=c)
    return (f"CASE WHEN {c} IS NULL OR {c} = '\\N' THEN {missing} WHEN {ok} "
            rf"THEN CAST(regexp_extract({c}, ' (\d+)$', 1) AS INTEGER) ELSE NULL END AS {c}")


DECODE_ORDINALS_SQL = "SELECT user, " + ", ".join(_decode(c) for c in C.ORDINAL_COLUMNS) + \
    " FROM (SELECT * FROM train_base UNION ALL SELECT * FROM testb_base)"

ORDINAL_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT user, '{t}' AS source, '{c}' AS \"column\", {c} AS value FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} <> '\\N' AND NOT ({_ORD_OK.format(c=c)})"
    for t in ("train_base", "testb_base") for c in C.ORDINAL_COLUMNS
)


def _nominal(c: str) -> str:
    if c in C.NOMINAL_MISSING_AS_TEXT:
        return f"CASE WHEN {c} IS NULL OR {c} = '\\N' THEN '\\N' ELSE {c} END"
    return f"coalesce({c}, 'nan')"


LABEL_ENCODE_SQL = f"""
WITH s AS (
  SELECT l.user, b.* EXCLUDE (user) FROM train_label l LEFT JOIN train_base b ON l.user = b.user
  UNION ALL SELECT * FROM testb_base
), f AS (SELECT user, {", ".join(f"{_nominal(c)} AS {c}" for c in C.NOMINAL_COLUMNS)} FROM s)
SELECT user, {", ".join(f"CAST(dense_rank() OVER (ORDER BY {c}) - 1 AS INTEGER) AS {c}" for c in C.NOMINAL_COLUMNS)}
FROM f
"""

_STRING_COLS = ("sex", "provider", "level", "verified", "regist_type", "agreement1", "agreement2", "agreement3",
                "agreement4", "province", "city", "balance", "balance_avg", "balance1", "balance1_avg", "balance2",
                "balance2_avg", "service3", "service3_level", "product1_amount", "product2_amount",
                "product3_amount", "product4_amount", "product5_amount", "product6_amount")

ENCODE_STRING_COLUMNS_SQL = f"""
WITH s AS (SELECT * FROM train_base UNION ALL SELECT * FROM testb_base)
SELECT user, {", ".join(f"CAST(dense_rank() OVER (ORDER BY coalesce({c}, '-1')) - 1 AS INTEGER) AS {c}"
                        for c in _STRING_COLS)}
FROM s
"""

SEGMENT_USERS_SQL = f"""
SELECT user FROM testb_base WHERE balance_avg = '{SEGMENT_BALANCE}' AND service3 = '{SEGMENT_SERVICE}'
"""

_BLANK = r"regexp_full_match({c}, '[ \t\n\r\f\x0B]*')"

UNION_SPLITS_SQL = """
SELECT l.user, CAST(l.label AS INTEGER) AS label, 'train' AS split, b.user IS NOT NULL AS has_profile
FROM train_label l LEFT JOIN train_base b ON l.user = b.user
UNION ALL
SELECT user, CAST(NULL AS INTEGER), 'test', true FROM testb_base
"""

ATTACH_LABELS_SQL = """
SELECT l.user, CAST(l.label AS INTEGER) AS label, b.province, b.city, b.balance_avg
FROM train_label l LEFT JOIN train_base b ON l.user = b.user
"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT split, count(*) AS users, count(label) AS labelled,
       CAST(coalesce(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS positives,
       CAST(sum(CASE WHEN has_profile THEN 1 ELSE 0 END) AS BIGINT) AS with_profile
FROM ({UNION_SPLITS_SQL}) GROUP BY split
"""

PREPARE_TABLES_SQL = PROFILE_SQL


def _num(c: str) -> str:
    return f"coalesce(CAST(CAST({c} AS BIGINT) AS VARCHAR), 'nan')"


CROSS_KEYS_SQL = f"""
WITH p AS ({PROFILE_SQL})
SELECT user, {", ".join(f"{_num(a)} || '_' || {_num(b)} AS {a}_{b}" for a, b in C.CROSS_KEY_PAIRS)} FROM p
"""

_FRACTIONAL = {"login_cnt_avg", "service1_amt"}

PRODUCT_FEATURES_SQL = f"""
WITH p AS ({PROFILE_SQL})
SELECT user, {", ".join(
    (f"CAST({a} AS DOUBLE) * CAST({b} AS DOUBLE) AS {a}_x_{b}" if a in _FRACTIONAL or b in _FRACTIONAL
     else f"CAST({a} AS BIGINT) * CAST({b} AS BIGINT) AS {a}_x_{b}")
    for a, b in C.PRODUCT_PAIRS)} FROM p
"""

PROFILE_RATIOS_SQL = f"""
WITH p AS ({PROFILE_SQL})
SELECT user, {", ".join(f"CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0) AS {a}_per_{b}"
                        for a, b in C.PROFILE_RATIO_PAIRS)} FROM p
"""

FREQUENCY_ENCODE_SQL = f"""
WITH p AS ({PROFILE_SQL})
SELECT user, count(*) OVER (PARTITION BY city) AS city_count, count(*) OVER (PARTITION BY province) AS province_count
FROM p
"""


def _missing_report_sql() -> str:
    from ..sources.tables import SCHEMAS
    from pyspark.sql import types as T

    parts = []
    for t in C.RAW_TABLES:
        for f in SCHEMAS[t].fields:
            c = f'"{f.name}"'
            if isinstance(f.dataType, T.StringType):
                s = f"CAST(count_if({c} = '\\N') AS BIGINT)"
                b = f"CAST(count_if({_BLANK.format(c=c)}) AS BIGINT)"
            else:
                s = b = "CAST(0 AS BIGINT)"
            parts.append(f"SELECT '{t}' AS \"table\", '{f.name}' AS \"column\", count(*) AS rows, "
                         f"CAST(count_if({c} IS NULL) AS BIGINT) AS nulls, {s} AS sentinels, {b} AS blanks FROM {t}")
    return " UNION ALL ".join(parts)


COLUMN_MISSING_REPORT_SQL = _missing_report_sql()

LOAD_RAW_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", count(*) AS rows_read,
    CAST(count_if({{ok}}) AS BIGINT) AS rows_kept, CAST(count_if(NOT ({{ok}})) AS BIGINT) AS rows_quarantined FROM {t}"""
    .replace("{ok}", "user IS NOT NULL AND NOT regexp_full_match(user, '[ \\t\\n\\r\\f\\x0B]*')"
             + (" AND coalesce(label IN (0, 1), false)" if t.endswith("_label") else "")
             + (r" AND coalesce(regexp_full_match(tm_diff, '(\d+) days? ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d+)?'), false)"
                if t.endswith("_op") or t.endswith("_trans") else ""))
    for t in C.RAW_TABLES
)
