"""Incremental per-user aggregates over arriving log files.

The logs are read with Structured Streaming file sources (one input file
per table here; on a cluster, new files landing in the table folders).
Aggregates carry no event-time watermark, because a late row must still be
counted toward its own user and day whenever it arrives.  Results are
written with ``foreachBatch`` as a full overwrite of the result table, which
is idempotent per micro-batch: with the query's checkpoint, a restarted query
resumes from the last committed batch, and replaying a batch rewrites the
same table instead of adding its rows twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import KEY
from ..functions.timeparse import time_columns
from ..session import work_dir
from ..sources.tables import OP_SCHEMA, TRANS_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


#: Every batch costs a few seconds besides its rows, so one takes as many waiting files as make up this many bytes.
BATCH_SIZE = 1 << 30


def _stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A file stream over a table folder, or over one table file inside its folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_SIZE)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def _timed(df: DataFrame, with_week: bool) -> DataFrame:
    return df.withColumns(time_columns("tm_diff", with_week)).where(F.col("timestamp").isNotNull())


def amount_profile_stream(train: DataFrame, test: DataFrame) -> DataFrame:
    """Running per-user totals; training rows equal in every column count once across the stream."""
    rows = _timed(train.dropDuplicates(), True).unionByName(_timed(test, True))
    agg = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("txn_rows"),
        F.count("amount").alias("amount_cnt"),
        F.sum("amount").alias("_sum"),
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return agg.select(KEY, "txn_rows", "amount_cnt", F.coalesce(F.col("_sum"), F.lit(0.0)).alias("amount_sum"),
                      "amount_min", "amount_max", "last_timestamp")


def daily_activity_stream(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per-(user, day) operation counts and first/last times; repeats kept."""
    rows = _timed(train, False).unionByName(_timed(test, False))
    return rows.groupBy(KEY, "days_diff").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("op_type").alias("op_rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def run_to_table(spark: SparkSession, result: DataFrame, keys: list[str], output: str, checkpoint: str, name: str) -> DataFrame:
    """Run a streaming aggregate until its sources are drained and return the current row of every key.

    A batch writes only the keys it changed, to a folder of its own that a
    repeated batch writes again.  The row of a key's latest batch is current.
    """
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ROCKSDB_PROVIDER)

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={epoch}")

    try:  # the session gets its own setting back
        query = (result.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(setting, before)
    changes = spark.read.schema(T.StructType([*result.schema, T.StructField("batch", T.LongType())])).parquet(output)
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in result.columns if c not in keys]), "batch").alias("row"))
    return latest.select(*keys, "row.*")


def streaming_amount_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-user transaction totals maintained from streamed transaction files."""
    root = root or work_dir(spark, "stream-amount")
    train = _stream(spark, os.path.join(data_dir, "train_trans.parquet"), TRANS_SCHEMA)
    test = _stream(spark, os.path.join(data_dir, "testb_trans.parquet"), TRANS_SCHEMA)
    return run_to_table(spark, amount_profile_stream(train, test), [KEY], f"{root}/result", f"{root}/checkpoint",
                        "streaming_amount_profile")


def streaming_daily_activity(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-user, per-day operation counts maintained from streamed operation files."""
    root = root or work_dir(spark, "stream-activity")
    train = _stream(spark, os.path.join(data_dir, "train_op.parquet"), OP_SCHEMA)
    test = _stream(spark, os.path.join(data_dir, "testb_op.parquet"), OP_SCHEMA)
    return run_to_table(spark, daily_activity_stream(train, test), [KEY, "days_diff"], f"{root}/result", f"{root}/checkpoint",
                        "streaming_daily_activity")


def _sql() -> tuple[str, str]:
    from ..plans.op_jobs import TIMED_OP_SQL
    from ..plans.trans_jobs import TIMED_TRANS_SQL

    amount = f"""
WITH t AS ({TIMED_TRANS_SQL})
SELECT user, count(*) AS txn_rows, count(amount) AS amount_cnt, coalesce(sum(amount), 0.0) AS amount_sum,
       min(amount) AS amount_min, max(amount) AS amount_max, max(timestamp) AS last_timestamp
FROM t GROUP BY user
"""
    daily = f"""
WITH o AS ({TIMED_OP_SQL})
SELECT user, days_diff, count(*) AS rows, count(op_type) AS op_rows, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp
FROM o GROUP BY user, days_diff
"""
    return amount, daily


STREAMING_AMOUNT_PROFILE_SQL, STREAMING_DAILY_ACTIVITY_SQL = _sql()
