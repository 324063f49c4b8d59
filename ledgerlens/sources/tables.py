"""Declared schemas and readers for the seven raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LABEL_SCHEMA = _schema(("user", _S), ("label", _I))

BASE_SCHEMA = _schema(
    ("user", _S),
    ("sex", _S),
    ("age", _L),
    ("provider", _S),
    ("level", _S),
    ("verified", _S),
    ("using_time", _L),
    ("regist_type", _S),
    ("card_a_cnt", _L),
    ("card_b_cnt", _L),
    ("card_c_cnt", _L),
    ("card_d_cnt", _L),
    ("agreement1", _S),
    ("op1_cnt", _L),
    ("op2_cnt", _L),
    ("agreement_total", _L),
    ("service1_cnt", _L),
    ("service1_amt", _D),
    ("agreement2", _S),
    ("agreement3", _S),
    ("agreement4", _S),
    ("acc_count", _L),
    ("login_cnt_period1", _L),
    ("login_cnt_period2", _L),
    ("ip_cnt", _L),
    ("login_cnt_avg", _D),
    ("login_days_cnt", _L),
    ("province", _S),
    ("city", _S),
    ("balance", _S),
    ("balance_avg", _S),
    ("balance1", _S),
    ("balance1_avg", _S),
    ("balance2", _S),
    ("balance2_avg", _S),
    ("service3", _S),
    ("service3_level", _S),
    ("product1_amount", _S),
    ("product2_amount", _S),
    ("product3_amount", _S),
    ("product4_amount", _S),
    ("product5_amount", _S),
    ("product6_amount", _S),
    ("product7_cnt", _L),
    ("product7_fail_cnt", _L),
)

OP_SCHEMA = _schema(
    ("user", _S),
    ("op_type", _S),
    ("op_mode", _S),
    ("op_device", _S),
    ("ip", _S),
    ("net_type", _S),
    ("channel", _S),
    ("ip_3", _S),
    ("tm_diff", _S),
)

TRANS_SCHEMA = _schema(
    ("user", _S),
    ("platform", _S),
    ("tunnel_in", _S),
    ("tunnel_out", _S),
    ("amount", _D),
    ("type1", _S),
    ("type2", _S),
    ("ip", _S),
    ("ip_3", _S),
    ("tm_diff", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "train_label": LABEL_SCHEMA,
    "train_base": BASE_SCHEMA,
    "testb_base": BASE_SCHEMA,
    "train_op": OP_SCHEMA,
    "testb_op": OP_SCHEMA,
    "train_trans": TRANS_SCHEMA,
    "testb_trans": TRANS_SCHEMA,
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a table lies: ``<name>.parquet``, or ``<name>.csv`` if there is no such file."""
    paths = [f"{data_dir.rstrip('/')}/{name}.{fmt}" for fmt in ("parquet", "csv")]
    for path in paths:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            return path
    return paths[0]


def _breaks_in_quotes(spark: SparkSession, path: str) -> bool:
    """Whether a CSV file has quoted line breaks: some line then holds an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared columns and types.

    Columns are found by name in any order, others are ignored, and a missing
    one fails the read.  In CSV files an empty field is null; other text stays
    exact, line breaks in quotes included.  Only files that have such line breaks
    are read in one piece; others are split between tasks.  A value that doesn't have its
    declared type fails the job.
    """
    schema, path = SCHEMAS[name], table_path(spark, data_dir, name)
    if path.endswith(".csv"):
        found = spark.read.csv(path, header=True, escape='"', multiLine=_breaks_in_quotes(spark, path))
        found = found.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in found.columns])
    else:
        found = spark.read.parquet(path)
    if missing := [f.name for f in schema if f.name not in found.columns]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


class RawTables:
    """Lazy accessors for the seven raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def import_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write all raw tables to ``out_dir`` as Parquet, whatever format they come in, and describe them.

    One row per table and column: rows, nulls and different non-null values.
    """
    out = None
    for name, schema in SCHEMAS.items():
        read_table(spark, data_dir, name).write.parquet(f"{out_dir}/{name}.parquet")
        table = spark.read.schema(schema).parquet(f"{out_dir}/{name}.parquet")
        values = table.select(F.inline(F.array(*[
            F.struct(F.lit(f.name).alias("column"), F.col(f.name).cast("string").alias("value")) for f in schema])))
        counted = values.groupBy("column", "value").count().groupBy("column").agg(
            F.sum("count").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("nulls"),
            F.count("value").alias("distinct_values"))
        part = counted.select(F.lit(name).alias("table"), "column", "rows", "nulls", "distinct_values")
        out = part if out is None else out.unionByName(part)
    return out
