"""Reading inputs, written intermediate tables, and global running totals."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import ensure_checkpoint_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table to a fresh folder beside the checkpoints and read it back.

    This cuts the lineage: later jobs read files that every executor can see.
    """
    folder = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def id_remainder(doc_id, n: int):
    """crc32 of the id's decimal text, modulo n: a split that any tool can repeat.  Null ids count as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % n


def running_totals(df: DataFrame, order: list, value: str, name: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all rows that sort earlier.

    Rows are dealt to tasks by ranges of ``order``, each task adds up its own
    range, and the range totals (one number per task) are then summed up in
    front.  No task sees more than its range, however large one key is.
    """
    schema = T.StructType([*df.schema, T.StructField("__range", T.IntegerType()), T.StructField("before", T.LongType())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            values = batch.column(value).to_numpy(zero_copy_only=False).astype(np.int64)
            sums = np.cumsum(values)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(values), part, np.int32)), pa.array(total + sums - values)],
                names=[*batch.schema.names, "__range", "before"])
            total += int(sums[-1]) if len(sums) else 0

    # Finding the ranges reads the table once more, so whatever made it is written first.
    ranged = written(df, name).repartitionByRange(*order).sortWithinPartitions(*order)
    local = written(ranged.mapInArrow(add_up, schema), name)
    totals = local.groupBy("__range").agg(F.sum(value).alias("t")).orderBy("__range").collect()
    starts = np.concatenate([[0], np.cumsum([r["t"] for r in totals])]).tolist()
    offsets = local.sparkSession.createDataFrame([(r["__range"], s) for r, s in zip(totals, starts)], "__range int, __start long")
    return (local.join(F.broadcast(offsets), "__range")
            .withColumn("before", F.col("before") + F.col("__start")).drop("__range", "__start"))
