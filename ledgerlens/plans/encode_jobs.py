"""Fold, target-encoding and evaluation jobs taking ``(spark, data_dir)``.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import encoding as E
from ..operators import evaluation as EV
from ..operators import profile as PR
from ..session import stored
from ..sources.tables import RawTables
from .prepare import PROFILE_SQL, clean_profile


def profile_with_cross_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = clean_profile(RawTables(spark, data_dir))
    return prof.withColumns(PR.cross_key_columns(C.CROSS_KEY_PAIRS))


def encoding_frame(profile: DataFrame, cfg: C.PipelineConfig = C.PipelineConfig()) -> DataFrame:
    """Target-encoding block: user, fold (null when unlabelled) and twelve encoded columns."""
    enc_cols = list(C.TARGET_ENCODED)
    base = stored(profile.select(C.KEY, C.LABEL, *enc_cols), "encoding-input")
    labelled = stored(E.stratified_folds(base.where(F.col(C.LABEL).isNotNull()), cfg.encode_folds, cfg.encode_seed), "encoding-folds")
    scored = base.where(F.col(C.LABEL).isNull())
    prior = E.global_mean(labelled)
    oof = E.target_encode_oof(labelled, enc_cols, prior=prior)
    hold = E.target_encode_holdout(labelled, scored, enc_cols, prior=prior)
    long = oof.drop("fold").unionByName(hold)
    wide = E.encoding_wide(long, enc_cols)
    folds = labelled.select(C.KEY, "fold").unionByName(scored.select(C.KEY, F.lit(None).cast("int").alias("fold")))
    return folds.join(wide, C.KEY, "left").select(
        C.KEY, "fold", *[f"{f}_label_kfold_mean" for f in enc_cols])


# ----------------------------------------------------------------------------- jobs

def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded folds of labelled users, balanced per label."""
    prof = clean_profile(RawTables(spark, data_dir)).select(C.KEY, C.LABEL)
    return E.stratified_folds(prof.where(F.col(C.LABEL).isNotNull()), 5, 44)


def target_encode_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold mean label per category for labelled users."""
    prof = profile_with_cross_keys(spark, data_dir)
    labelled = E.stratified_folds(prof.where(F.col(C.LABEL).isNotNull()), 5, 44)
    return E.target_encode_oof(labelled, C.TARGET_ENCODED)


def target_encode_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean label per category over labelled users, applied to users to be scored."""
    prof = profile_with_cross_keys(spark, data_dir)
    return E.target_encode_holdout(prof.where(F.col(C.LABEL).isNotNull()), prof.where(F.col(C.LABEL).isNull()),
                                   C.TARGET_ENCODED)


def cross_key_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve encoded columns per user: out of fold for labelled users, hold-out for the rest."""
    return encoding_frame(profile_with_cross_keys(spark, data_dir))


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the stand-in score minus decoded balance_avg on labelled users."""
    prof = clean_profile(RawTables(spark, data_dir))
    scored = prof.where(F.col(C.LABEL).isNotNull()).select(C.LABEL, (-F.col("balance_avg")).alias("s"))
    return EV.auc_table(scored, "s")


# ----------------------------------------------------------------------------- SQL

def _num(c: str) -> str:
    return f"coalesce(CAST(CAST({c} AS BIGINT) AS VARCHAR), 'nan')"


PROFILE_KEYS_SQL = f"""
SELECT *, {", ".join(f"{_num(a)} || '_' || {_num(b)} AS {a}_{b}" for a, b in C.CROSS_KEY_PAIRS)}
FROM ({PROFILE_SQL})
"""

STRATIFIED_FOLDS_SQL = f"""
SELECT user, label,
       CAST((row_number() OVER (PARTITION BY label ORDER BY md5('44:' || user), user) - 1) % 5 AS INTEGER) AS fold
FROM ({PROFILE_SQL}) WHERE label IS NOT NULL
"""

_FEATURE_ROWS = " UNION ALL ".join(
    f"SELECT user, fold, label, '{f}' AS feature, CAST({f} AS VARCHAR) AS value FROM lf" for f in C.TARGET_ENCODED)

TARGET_ENCODE_OOF_SQL = f"""
WITH p AS ({PROFILE_KEYS_SQL}),
f AS ({STRATIFIED_FOLDS_SQL}),
lf AS (SELECT p.*, f.fold FROM p JOIN f USING (user)),
g AS (SELECT avg(label) AS m FROM lf),
l AS ({_FEATURE_ROWS}),
o AS (SELECT a.user, a.fold, a.feature, avg(b.label) AS enc
      FROM l a JOIN l b ON a.feature = b.feature AND a.value = b.value AND a.fold <> b.fold
      GROUP BY a.user, a.fold, a.feature)
SELECT l.user, l.fold, l.feature, CAST(coalesce(o.enc, g.m) AS DOUBLE) AS encoding
FROM l CROSS JOIN g LEFT JOIN o ON o.user = l.user AND o.feature = l.feature
"""

_HOLD_ROWS = " UNION ALL ".join(
    f"SELECT user, label, '{f}' AS feature, CAST({f} AS VARCHAR) AS value FROM p" for f in C.TARGET_ENCODED)

TARGET_ENCODE_HOLDOUT_SQL = f"""
WITH p AS ({PROFILE_KEYS_SQL}),
l AS ({_HOLD_ROWS}),
g AS (SELECT avg(label) AS m FROM p WHERE label IS NOT NULL),
s AS (SELECT feature, value, avg(label) AS m FROM l WHERE label IS NOT NULL AND value IS NOT NULL GROUP BY feature, value)
SELECT l.user, l.feature, CAST(coalesce(s.m, g.m) AS DOUBLE) AS encoding
FROM l CROSS JOIN g LEFT JOIN s ON s.feature = l.feature AND s.value = l.value
WHERE l.label IS NULL
"""

CROSS_KEY_TARGET_ENCODING_SQL = f"""
WITH o AS ({TARGET_ENCODE_OOF_SQL}),
h AS ({TARGET_ENCODE_HOLDOUT_SQL}),
a AS (SELECT user, fold, feature, encoding FROM o UNION ALL SELECT user, NULL, feature, encoding FROM h)
SELECT user, CAST(max(fold) AS INTEGER) AS fold,
  {", ".join(f"max(CASE WHEN feature = '{f}' THEN encoding END) AS {f}_label_kfold_mean" for f in C.TARGET_ENCODED)}
FROM a GROUP BY user
"""

SCORE_AUC_SQL = f"""
WITH p AS (SELECT label, -balance_avg AS s FROM ({PROFILE_SQL}) WHERE label IS NOT NULL AND balance_avg IS NOT NULL),
pos AS (SELECT s FROM p WHERE label = 1), neg AS (SELECT s FROM p WHERE label <> 1),
c AS (SELECT (SELECT count(*) FROM pos) AS np, (SELECT count(*) FROM neg) AS nn),
u AS (SELECT sum(CASE WHEN pos.s > neg.s THEN 1.0 WHEN pos.s = neg.s THEN 0.5 ELSE 0.0 END) AS u FROM pos, neg)
SELECT CASE WHEN np > 0 AND nn > 0 THEN u / (np * nn) END AS auc, np AS n_pos, nn AS n_neg FROM u, c
"""
