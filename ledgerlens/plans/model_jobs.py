"""Feature-matrix and model jobs taking ``(spark, data_dir)``.

The model jobs share one resumable run: its folder under the session's
checkpoint folder is named by a fingerprint of the raw tables and the
settings, every fold stores its model, scores and importances as it
finishes, and a job that finds finished folds for the same inputs reads
them instead of training again.  ``fresh=True`` forces a new run.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..session import stored, work_dir
from ..sources.tables import RawTables
from ..operators import drift
from ..operators import logs as L
from ..operators.clean import stacked_profiles
from . import fitted
from .features import behaviour_embeddings_wide, feature_matrix, log_ratio_columns, pivot_block, trans_block
from .prepare import prepare_tables as prepare_stage
from .scoring import average_over_seeds, run_features, run_scoring, state_folders, write_model_sets, write_outputs, written_scores
from ..operators import aggregates as A


def feature_matrix_job(spark: SparkSession, data_dir: str, with_embeddings: bool = True) -> DataFrame:
    """One wide feature row per user (profile arithmetic, log aggregates, pivots, embeddings).

    The clean profile and the timed logs are written once first, so the
    training-log deduplication and the time parsing are not repeated by
    every block that reads the logs.
    """
    root = work_dir(spark, "feature-matrix")
    profile = prepare_stage(spark, data_dir, f"{root}/prepared")
    trans = spark.read.parquet(f"{root}/prepared/trans")
    op = spark.read.parquet(f"{root}/prepared/op")
    return feature_matrix(spark, profile, trans, op, with_embeddings=with_embeddings).drop("split")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features are distributed differently among labelled users and users to be scored.

    Embeddings are left out, since their axes have no meaning of their own.
    """
    features = feature_matrix_job(spark, data_dir, with_embeddings=False)
    columns = [c for c in features.columns if c not in (C.KEY, C.LABEL, "pivots")]
    return drift.feature_drift(features, F.col(C.LABEL).isNotNull(), columns, "pivots")


def _profile_users(raw: RawTables) -> DataFrame:
    """All users with their raw profile columns."""
    return stacked_profiles(raw.train_label, raw.train_base, raw.testb_base)


def trans_feature_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction features per profile user; null for users without transactions."""
    raw = RawTables(spark, data_dir)
    users = _profile_users(raw).select(C.KEY)
    block = trans_block(stored(L.timed_trans_log(raw.train_trans, raw.testb_trans), "timed-trans"))
    return users.join(block, C.KEY, "left")


def log_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios of transaction and operation volumes to each other and to profile counters."""
    raw = RawTables(spark, data_dir)
    prof = _profile_users(raw).select(C.KEY, "op1_cnt", "op2_cnt", "acc_count")
    trans = L.timed_trans_log(raw.train_trans, raw.testb_trans)
    t = trans.groupBy(C.KEY).agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("user_amount_sum"),
                                 F.count("amount").alias("user_amount_cnt"),
                                 F.count_distinct("days_diff").alias("user_trans_days_diff_nuniq"))
    o = A.activity_profile(L.timed_op_log(raw.train_op, raw.testb_op)).select(C.KEY, "op_count")
    joined = prof.join(t, C.KEY, "left").join(o, C.KEY, "left")
    cols = log_ratio_columns()
    return joined.select(C.KEY, *[cols[n].alias(n) for n in cols])


def op_behaviour_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forty embedding columns per profile user; null for users without operations."""
    raw = RawTables(spark, data_dir)
    users = _profile_users(raw).select(C.KEY)
    emb = behaviour_embeddings_wide(spark, L.timed_op_log(raw.train_op, raw.testb_op))
    return users.join(emb, C.KEY, "left")


def boosted_cv(spark: SparkSession, data_dir: str, fresh: bool = False) -> DataFrame:
    """One early-stopped boosted-tree model per fold: best round, held-out AUC, sizes."""
    return run_scoring(spark, data_dir, resume=not fresh).fold_table()


def oof_scores(spark: SparkSession, data_dir: str, fresh: bool = False) -> DataFrame:
    """Out-of-fold probability per labelled user, also written as the validation score file."""
    run = run_scoring(spark, data_dir, resume=not fresh)
    write_outputs(run)
    return run.oof_scores()


def ensemble_scores(spark: SparkSession, data_dir: str, fresh: bool = False) -> DataFrame:
    """Mean fold-model probability per unlabelled user."""
    return run_scoring(spark, data_dir, resume=not fresh).ensemble_scores()


def fold_auc(spark: SparkSession, data_dir: str, fresh: bool = False) -> DataFrame:
    """Held-out AUC per fold with mean and population standard deviation.

    The rounded mean names the score files that this writes.
    """
    run = run_scoring(spark, data_dir, resume=not fresh)
    write_outputs(run)
    return run.fold_auc()


def feature_importance(spark: SparkSession, data_dir: str, fresh: bool = False) -> DataFrame:
    """Gain importance of every input feature in every fold model."""
    return run_scoring(spark, data_dir, resume=not fresh).importances()


def top_features(spark: SparkSession, data_dir: str, k: int = 457, fresh: bool = False) -> DataFrame:
    """Features ranked by mean importance, top k, written as a CSV file."""
    run = run_scoring(spark, data_dir, resume=not fresh)
    ranking = run.top_features(k)
    path = f"{run.root.rstrip('/')}/importance-{uuid.uuid4().hex[:12]}"
    ranking.coalesce(1).write.csv(path, header=True)
    return spark.read.schema(ranking.schema).csv(path, header=True)


def risk_cutoffs(spark: SparkSession, data_dir: str, fresh: bool = False) -> DataFrame:
    """How many users each score cutoff flags, how many of them rightly, and which share of the risky ones it finds."""
    return run_scoring(spark, data_dir, resume=not fresh).cutoffs()


def score_reasons(spark: SparkSession, data_dir: str, fresh: bool = False) -> DataFrame:
    """The five features that raise each unlabelled user's score most, in log-odds."""
    return run_scoring(spark, data_dir, resume=not fresh).reasons()


def risk_scores(spark: SparkSession, data_dir: str, fresh: bool = False, run_date: datetime.date | None = None) -> DataFrame:
    """The whole run: a risk probability per unlabelled user, with all outputs written."""
    return fold_scores_sink(spark, data_dir, fresh, run_date).where("file = 'sub'").select(C.KEY, "prob")


def resume_cv_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``risk_scores``, always on the stored run: finished folds and final files are used again."""
    return risk_scores(spark, data_dir)


def fold_scores_sink(spark: SparkSession, data_dir: str, fresh: bool = False, run_date: datetime.date | None = None) -> DataFrame:
    """Scores of unlabelled and labelled users, written as CSV in folders named by AUC and run date, and read back.

    ``run_date`` is today by default.
    """
    return written_scores(run_scoring(spark, data_dir, resume=not fresh), run_date)


def seed_averaged_scores(spark: SparkSession, data_dir: str, seeds: tuple[int, ...] = (2020, 2021)) -> DataFrame:
    """Steadier scores: the mean over fold models of several seeds, for labelled and unlabelled users."""
    return average_over_seeds(spark, data_dir, seeds)


def _learned_state(spark: SparkSession, data_dir: str) -> str:
    """The folder of the state learned from the ``train_*`` tables alone.

    It is kept under the checkpoint folder and used again for the same tables, settings and code.
    """
    raw, states = RawTables(spark, data_dir), state_folders(spark, data_dir)
    if states.finished("state") is None:
        folder = states.new("state")
        fitted.fit(spark, raw.train_label, raw.train_base, raw.train_trans, raw.train_op, folder)
        states.finish(folder, spark.range(1))
    return states.finished("state")


def score_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the users in ``testb_*`` from the stored state."""
    raw = RawTables(spark, data_dir)
    scores = stored(fitted.score(spark, _learned_state(spark, data_dir), raw.testb_base, raw.testb_trans, raw.testb_op), "new-user-scores")
    return scores.select(C.KEY, "prob")


def daily_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days of the ``testb_*`` logs in turn: users who were active get a new score from the stored state."""
    raw, state = RawTables(spark, data_dir), _learned_state(spark, data_dir)
    return fitted.rescore(spark, state, raw.testb_base, raw.testb_trans, raw.testb_op, f"{state}/daily-scores")


def pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amount and last-seen pivots as one list of named cells per user."""
    raw = RawTables(spark, data_dir)
    return pivot_block(L.timed_trans_log(raw.train_trans, raw.testb_trans))


def export_model_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model inputs written as a training and a scoring table, with a manifest of both."""
    _, features = run_features(spark, data_dir, resume=True)
    return write_model_sets(features, work_dir(spark, "model-sets"))


# ----------------------------------------------------------------------------- SQL

def _trans_feature_block_sql() -> str:
    from .prepare import PROFILE_SQL
    from .trans_jobs import (AMOUNT_PROFILE_SQL, DISTINCT_COUNTS_SQL, FIRST_DAY_OF_CATEGORY_SQL,
                             LAST_EVENT_TIME_SQL, NULL_PROFILE_SQL)

    return f"""
WITH p AS ({PROFILE_SQL}), a AS ({AMOUNT_PROFILE_SQL}), d AS ({DISTINCT_COUNTS_SQL}),
n AS ({NULL_PROFILE_SQL}), l AS ({LAST_EVENT_TIME_SQL}), f AS ({FIRST_DAY_OF_CATEGORY_SQL})
SELECT p.user, a.* EXCLUDE (user), d.* EXCLUDE (user), n.* EXCLUDE (user), l.user_max_time, f.user_type1_min_day
FROM p LEFT JOIN a ON a.user = p.user LEFT JOIN d ON d.user = p.user LEFT JOIN n ON n.user = p.user
LEFT JOIN l ON l.user = p.user LEFT JOIN f ON f.user = p.user
"""


TRANS_FEATURE_BLOCK_SQL = _trans_feature_block_sql()


def _log_ratios_sql() -> str:
    from .op_jobs import ACTIVITY_PROFILE_SQL
    from .prepare import PROFILE_SQL
    from .trans_jobs import TIMED_TRANS_SQL

    def r(a, b):
        return f"CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0)"

    return f"""
WITH p AS ({PROFILE_SQL}), tt AS ({TIMED_TRANS_SQL}),
t AS (SELECT user, coalesce(sum(amount), 0.0) AS s, count(amount) AS c, count(DISTINCT days_diff) AS d
      FROM tt GROUP BY user),
o AS ({ACTIVITY_PROFILE_SQL})
SELECT p.user, {r('t.s', 't.d')} AS user_amount_per_days, {r('t.s', 't.c')} AS user_amount_per_cnt,
       {r('p.op1_cnt', 't.c')} AS op1_cnt_per_user_amount_cnt, {r('p.op2_cnt', 't.c')} AS op2_cnt_per_user_amount_cnt,
       {r('o.op_count', 't.c')} AS ctr, {r('t.c', 'p.acc_count')} AS user_amount_cnt_per_acc_count
FROM p LEFT JOIN t ON t.user = p.user LEFT JOIN o ON o.user = p.user
"""


LOG_RATIOS_SQL = _log_ratios_sql()
