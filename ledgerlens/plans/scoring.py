"""The whole scoring run: raw tables to risk scores, validation scores, AUCs, importances.

Stages write their outputs under one run folder, which also cuts the
lineage between stages: the feature matrix is read back from Parquet before
the folds, so each fold's fit starts from stored columns instead of
recomputing the aggregates.
"""

from __future__ import annotations

import datetime
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import boosting as B
from ..operators import encoding as E
from ..operators import evaluation as EV
from ..operators import profile as PR
from ..operators import reasons as RE
from ..operators import vectors as V
from ..session import ensure_checkpoint_dir, work_dir
from ..sources.tables import table_path
from .encode_jobs import encoding_frame
from .features import feature_matrix
from .prepare import prepare_tables

NON_FEATURES = (C.KEY, C.LABEL, "split", "fold", "model_fold", "service3_level")
# The column of named cells; every name is a model input of its own.
CELLS = "pivots"
# Labelled rows that a task holds while trees are fitted.
ROWS_IN_TASK = 50_000

# Stored features and folds are used again only by the same code in these folders.
CODE_FOLDERS = ("functions", "operators", "plans", "sources")


@dataclass
class ScoringRun:
    """Handles to the outputs of one run (all DataFrames read from the run folder)."""

    root: str
    features: DataFrame
    folds: list[B.FoldResult]
    store: B.FoldStore

    def fold_table(self) -> DataFrame:
        spark = self.features.sparkSession
        rows = [(r.fold, r.best_iteration, r.valid_auc, r.n_train, r.n_valid) for r in self.folds]
        return spark.createDataFrame(rows, B.FOLD_RESULT_SCHEMA)

    def oof_scores(self) -> DataFrame:
        return _union([self.store.read(r.fold, "oof") for r in self.folds]).select(
            C.KEY, F.col("fold").cast("int").alias("fold"), "prob")

    def ensemble_scores(self) -> DataFrame:
        tests = _union([self.store.read(r.fold, "test") for r in self.folds])
        return tests.groupBy(C.KEY).agg(F.avg("prob").alias("prob"))

    def fold_auc(self) -> DataFrame:
        """AUC of each fold's held-out scores, with the mean and population std of the folds."""
        scored = self.oof_scores().join(self.features.select(C.KEY, C.LABEL), C.KEY)
        per = EV.auc_table(scored, "prob", C.LABEL, ["fold"]).select("fold", "auc")
        return per.select("fold", "auc", F.avg("auc").over(_all()).alias("mean_auc"),
                          F.stddev_pop("auc").over(_all()).alias("std_auc"))

    def cutoffs(self) -> DataFrame:
        """What each score cutoff would flag, by the held-out scores of labelled users."""
        return EV.cutoff_table(self.oof_scores().join(self.features.select(C.KEY, C.LABEL), C.KEY), self.ensemble_scores())

    def reasons(self, top: int = 5) -> DataFrame:
        """The inputs that raise each unlabelled user's risk most, over all fold models."""
        columns, names = input_names(self.features)
        new = V.written_inputs(self.features.where(F.col(C.LABEL).isNull()), columns, CELLS, names, [C.KEY])
        return RE.score_reasons(new.rows, [self.store.model(r.fold) for r in self.folds], new.names, C.KEY, top)

    def importances(self) -> DataFrame:
        parts = [self.store.read(r.fold, "importance").withColumn("fold", F.lit(r.fold)) for r in self.folds]
        return _union(parts).select("feature", F.col("fold").cast("int").alias("fold"), "importance")

    def top_features(self, k: int | None = None) -> DataFrame:
        """Features by mean importance over folds, highest first (ties by name): the top k, or all."""
        ranked = self.importances().groupBy("feature").agg(F.avg("importance").alias("importance"))
        if k is not None:
            ranked = ranked.orderBy(F.desc("importance"), F.asc("feature")).limit(k)
        from pyspark.sql import Window

        w = Window.orderBy(F.desc("importance"), F.asc("feature"))
        return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def _all():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(1))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def input_fingerprint(spark: SparkSession, data_dir: str, cfg: C.PipelineConfig) -> str:
    """Hash of the raw tables' paths, sizes and modification times, the feature settings and this package's code."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [repr(replace(cfg, boost=C.BoostSettings())), Path(C.__file__).read_text(),
             *(p.read_text() for p in sorted(Path(C.__file__).parent.glob("*/*.py")) if p.parent.name in CODE_FOLDERS)]
    for name in C.RAW_TABLES:
        p = jvm.org.apache.hadoop.fs.Path(table_path(spark, data_dir, name))
        fs = p.getFileSystem(conf)
        summary = fs.getContentSummary(p)
        status = fs.getFileStatus(p)
        parts.append(f"{p.toString()}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def build_features(spark: SparkSession, data_dir: str, root: str, cfg: C.PipelineConfig) -> DataFrame:
    """Stages one and two plus the target-encoding block, written to ``root/features``."""
    path = f"{root.rstrip('/')}/features"
    profile = prepare_tables(spark, data_dir, f"{root.rstrip('/')}/prepared")
    trans = spark.read.parquet(f"{root.rstrip('/')}/prepared/trans")
    op = spark.read.parquet(f"{root.rstrip('/')}/prepared/op")
    keyed = profile.withColumns(PR.cross_key_columns(C.CROSS_KEY_PAIRS))
    enc = encoding_frame(keyed, cfg).drop("fold")
    matrix = feature_matrix(spark, profile, trans, op).join(enc, C.KEY, "left")
    matrix.write.parquet(path)
    return spark.read.parquet(path)


def _features_for_run(spark: SparkSession, data_dir: str, root: str, cfg: C.PipelineConfig) -> DataFrame:
    """The run's feature matrix: a finished one if there is any, else a new build."""
    builds = B.MarkedFolders(spark, root)
    if builds.finished("features") is None:
        folder = builds.new("features")
        build_features(spark, data_dir, folder, cfg)
        builds.finish(folder, spark.range(1))
    return spark.read.parquet(f"{builds.finished('features')}/features")


def run_features(spark: SparkSession, data_dir: str, root: str | None = None, cfg: C.PipelineConfig = C.PipelineConfig(),
                 resume: bool = False) -> tuple[str, DataFrame]:
    """The run's folder and feature matrix.

    With ``resume`` the folder is derived from the inputs and settings, so a
    restarted run finds what its predecessor finished.
    """
    if root is None:
        if resume:
            root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/ledgerlens-run-{input_fingerprint(spark, data_dir, cfg)}"
        else:
            root = work_dir(spark, "ledgerlens-run")
    return root.rstrip("/"), _features_for_run(spark, data_dir, root.rstrip("/"), cfg)


def state_folders(spark: SparkSession, data_dir: str, cfg: C.PipelineConfig = C.PipelineConfig()) -> B.MarkedFolders:
    """Where what was learned from these tables with these settings is kept."""
    return B.MarkedFolders(spark, f"{ensure_checkpoint_dir(spark).rstrip('/')}/ledgerlens-state-{input_fingerprint(spark, data_dir, cfg)}")


def model_inputs(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in NON_FEATURES]


def input_names(features: DataFrame) -> tuple[list[str], list[str]]:
    """The model's inputs in order: plain columns, then named cells."""
    return [c for c in model_inputs(features) if c != CELLS], V.cell_names(features, CELLS)


def run_scoring(spark: SparkSession, data_dir: str, root: str | None = None,
                cfg: C.PipelineConfig = C.PipelineConfig(), resume: bool = False, on_fold_done=None) -> ScoringRun:
    """Run (or resume) the scoring job; returns handles to its outputs.

    Models of other settings or seeds share the features but have a folder of
    their own.
    """
    root, features = run_features(spark, data_dir, root, cfg, resume)
    root = f"{root}/model-{hashlib.sha1(repr(cfg.boost).encode()).hexdigest()[:12]}"
    store = B.FoldStore(spark, f"{root}/cv")
    return ScoringRun(root, features, train_folds(features, cfg.boost, store, features.where(F.col(C.LABEL).isNull()), on_fold_done), store)


def train_folds(features: DataFrame, settings: C.BoostSettings, store: B.FoldStore, scored: DataFrame | None = None,
                on_fold_done=None) -> list[B.FoldResult]:
    """Fit the missing folds on the labelled rows of a feature matrix; ``scored`` rows get scores of every model."""
    if all(store.done(k + 1) for k in range(settings.folds)):
        return [store.result(k + 1) for k in range(settings.folds)]
    labelled = features.where(F.col(C.LABEL).isNotNull())
    columns, names = input_names(features)
    # Vectors are much shorter than the rows they are made of, so they are made before users are dealt out to folds.
    vectors = V.with_vector(labelled, columns, CELLS, names, [C.KEY, C.LABEL])
    dealt = E.stratified_folds(vectors, settings.folds, settings.seed, out="model_fold", counted=labelled.select(C.KEY, C.LABEL))
    # Every level of a tree is a pass over the rows, in which each task sends sums of one size, so tasks should be few and full.
    inputs = V.written(dealt.coalesce(labelled.count() // ROWS_IN_TASK + 1), [*columns, *names])
    others = V.written_inputs(scored, columns, CELLS, names, [C.KEY]) if scored is not None else None
    return B.cross_validate(inputs, others, settings, store, on_fold_done=on_fold_done)


def write_outputs(run: ScoringRun, run_date: datetime.date | None = None) -> DataFrame:
    """Write the run's final files under the date (today by default); returns where they are: ``name`` and ``mean_auc``.

    Scores go to ``<A>_<MM-DD>sub.csv`` and validation scores to
    ``<A>_<MM-DD>subVal.csv``, where A is the mean fold AUC to 5 places.  Beside
    them stand ``importance.csv`` (every feature) and ``fold_auc.csv``.  Each call
    writes a new folder, so files of an earlier call are never read half replaced.
    """
    outputs = B.MarkedFolders(run.features.sparkSession, run.root)
    day = (run_date or datetime.date.today()).strftime("%m-%d")
    folder, auc = outputs.new(f"submission-{day}"), run.fold_auc().first()["mean_auc"]
    name = f"{folder}/{round(auc, 5)}_{day}"
    run.ensemble_scores().write.csv(f"{name}sub.csv", header=True)
    run.oof_scores().select(C.KEY, "prob").write.csv(f"{name}subVal.csv", header=True)
    run.top_features().write.csv(f"{folder}/importance.csv", header=True)
    run.fold_auc().write.csv(f"{folder}/fold_auc.csv", header=True)
    outputs.finish(folder, run.features.sparkSession.createDataFrame([(name, auc)], "name string, mean_auc double"))
    return run.features.sparkSession.read.parquet(f"{folder}/done")


def average_over_seeds(spark: SparkSession, data_dir: str, seeds: Sequence[int], resume: bool = True) -> DataFrame:
    """Mean probability per user over the models of several fold seeds, and how many models that are.

    A labelled user is scored only by models whose training left the user out.
    """
    parts = []
    for seed in sorted(set(seeds)):
        run = run_scoring(spark, data_dir, cfg=C.PipelineConfig(boost=C.BoostSettings(seed=seed)), resume=resume)
        parts += [run.store.read(r.fold, part).select(C.KEY, "prob") for r in run.folds for part in ("oof", "test")]
    means = _union(parts).groupBy(C.KEY).agg(F.count("prob").cast("int").alias("models"), F.avg("prob").alias("prob"))
    return run.features.select(C.KEY, C.LABEL).join(means, C.KEY).select(C.KEY, C.LABEL, "models", "prob")


def write_model_sets(features: DataFrame, out_dir: str) -> DataFrame:
    """Write the labelled users to ``out_dir/train`` and the others to ``out_dir/score``, and list what was written.

    One row per set and input column: the set's rows and the column's nulls.
    """
    names, parts, label = model_inputs(features), [], F.col(C.LABEL)
    for name, rows, columns in (("train", label.isNotNull(), [C.KEY, *names, C.LABEL]), ("score", label.isNull(), [C.KEY, *names])):
        features.where(rows).select(*columns).write.parquet(f"{out_dir}/{name}")
        table = features.sparkSession.read.parquet(f"{out_dir}/{name}")
        counts = table.agg(F.count(F.lit(1)).alias("rows"), F.array(*[
            F.struct(F.lit(c).alias("feature"), F.count_if(F.col(c).isNull()).alias("nulls")) for c in names]).alias("columns"))
        parts.append(counts.select(F.lit(name).alias("set"), "rows", F.inline("columns")))
    return _union(parts).select("set", "feature", "rows", "nulls")


def written_scores(run: ScoringRun, run_date: datetime.date | None = None) -> DataFrame:
    """Write the scores and read them back: file ('sub' or 'subVal'), folder name, mean AUC, user and probability."""
    spark, done = run.features.sparkSession, write_outputs(run, run_date).first()
    parts = [spark.read.schema("user string, prob double").csv(f"{done['name']}{file}.csv", header=True, enforceSchema=False).select(
        F.lit(file).alias("file"), F.lit(f"{done['name'].rsplit('/', 1)[1]}{file}.csv").alias("folder"),
        F.lit(done["mean_auc"]).alias("mean_auc"), C.KEY, "prob") for file in ("sub", "subVal")]
    return _union(parts)
