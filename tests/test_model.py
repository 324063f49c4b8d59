"""Boosted trees, fold stores, stored scoring states and codes that must follow the data, on small rows made up for the test."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.config import BoostSettings, PipelineConfig
from ledgerlens.functions.timeparse import time_columns
from ledgerlens.functions.values import ordinal_number
from ledgerlens.operators import clean, pivots, svd
from ledgerlens.plans import scoring
from ledgerlens.session import stored
from ledgerlens.sources.tables import SCHEMAS, import_tables

NAMES = [f"f{j}" for j in range(4)]


@pytest.fixture(scope="module")
def people(spark):
    """Labelled rows with missing values, and named cells that often are missing."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 6))
    x[rng.random(x.shape) < 0.1] = np.nan
    y = np.nan_to_num(x[:, 0]) + 0.5 * np.nan_to_num(x[:, 4]) ** 2 + rng.normal(size=300) * 0.3 > 0.3
    rows = []
    for i, v in enumerate(x.tolist()):
        cells = [{"name": n, "value": c} for n, c in zip("ab", v[4:]) if c == c]
        rows.append((f"u{i:03d}", int(y[i]), i % 3, *(None if c != c and i % 2 else c for c in v[:4]), cells or None))
    return stored(spark.createDataFrame(rows, "user string, label int, model_fold int, " + ", ".join(f"{n} double" for n in NAMES)
                                        + ", cells array<struct<name: string, value: double>>"), "people")


def test_exported_sets_hold_every_row_and_value(spark, people, tmp_path):
    some = people.withColumn("label", F.when(F.col("model_fold") > 0, F.col("label")))
    listed = {(r["set"], r["feature"]): (r["rows"], r["nulls"]) for r in scoring.write_model_sets(some, str(tmp_path)).collect()}
    for name, rows in (("train", some.where("label is not null")), ("score", some.where("label is null"))):
        columns = ["user", *NAMES, "cells", *(["label"] if name == "train" else [])]
        written = spark.read.parquet(str(tmp_path / name))
        assert written.columns == columns and repr(sorted(written.collect())) == repr(sorted(rows.select(columns).collect()))
        for c in [*NAMES, "cells"]:
            assert listed[name, c] == (rows.count(), rows.where(F.col(c).isNull()).count())
    assert len(listed) == 2 * 5


@pytest.mark.parametrize("odd_value", ["plain", 'a "quoted"\nline break, and a comma'])
def test_tables_come_back_from_csv(spark, tmp_path, odd_value):
    tables = {}
    for name, schema in SCHEMAS.items():
        value = {"string": odd_value, "integer": 3, "long": 4, "double": 0.5}
        rows = [tuple(value[f.dataType.typeName()] for f in schema), tuple("key" if i == 0 else None for i in range(len(schema)))]
        if schema[0].dataType.typeName() != "string":
            rows.pop()
        tables[name] = spark.createDataFrame(rows, schema)
        tables[name].select(*reversed(schema.names)).coalesce(1).write.csv(str(tmp_path / "in" / f"{name}.csv"), header=True, escape='"')
    found = {(r["table"], r["column"]): r["nulls"] for r in import_tables(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    for name, table in tables.items():
        back = spark.read.parquet(str(tmp_path / "out" / f"{name}.parquet"))
        assert back.columns == table.columns and {tuple(r) for r in back.collect()} == {tuple(r) for r in table.collect()}
        assert all(found[name, c] == table.where(F.col(c).isNull()).count() for c in table.columns)


def test_codes_follow_new_files(spark, tmp_path):
    path = str(tmp_path / "t")
    for values, codes in ((["b", "c"], [0, 1]), (["a"], [0, 1, 2])):
        spark.createDataFrame([(v, v) for v in values], "user string, city string").write.mode("append").parquet(path)
        found = clean.dense_codes(spark.read.parquet(path), ["city"]).orderBy("user").collect()
        assert [r["city"] for r in found] == codes


def test_a_line_break_after_a_value_does_not_count(spark):
    frame = spark.createDataFrame([("level 3\n", "1 days 00:00:01\n"), ("level 3", "99999999999 days 00:00:01"), ("level 50", "2 days 03:04:05.9")],
                                  "o string, tm_diff string")
    found = frame.select(ordinal_number(F.col("o")).alias("n"), *[c.alias(n) for n, c in time_columns().items()]).collect()
    assert [r["n"] for r in found] == [None, 3, None]
    assert [r["days_diff"] for r in found] == [None, None, 2] and found[2]["timestamp"] == 2 * 86400 + 3 * 3600 + 4 * 60 + 5


def test_pivot_cells_hold_only_what_a_user_has(spark):
    rows = [("u1", "A b", 5.0, 10), ("u1", "A b", None, 30), ("u1", "c", None, 20), ("u2", "a_b", 1.5, 5)]
    log = spark.createDataFrame(rows, "user string, type1 string, amount double, timestamp long").withColumn("platform", F.lit("p"))
    found = {r["user"]: [tuple(c) for c in r["pivots"]] for r in pivots.pivot_cells(log, ["type1"], ["type1", "platform"]).collect()}
    assert found["u2"] == [("user_platform_p_timestamp_max", 5.0), *((f"user_type1_a_b_amount_{m}", v) for m, v in (("count", 1.0), ("max", 1.5), ("min", 1.5), ("sum", 1.5))),
                           ("user_type1_a_b_timestamp_max", 5.0)]
    cells = dict(found["u1"])
    assert cells["user_type1_A b_amount_count"] == 1 and cells["user_type1_c_amount_sum"] == 0 and cells["user_type1_A b_timestamp_max"] == 30
    assert found["u1"] == sorted(found["u1"]) and len(found["u1"]) == 11


def test_twenty_thousand_categories_make_no_columns(spark):
    log = spark.range(20_000).select(F.concat(F.lit("u"), F.col("id") % 50).alias("user"), F.concat(F.lit("c"), "id").alias("type1"),
                                     F.lit(1.0).alias("amount"), F.col("id").alias("timestamp"))
    found = pivots.pivot_cells(log, ["type1"], [])
    assert found.columns == ["user", "pivots"] and {r["n"] for r in found.select(F.size("pivots").alias("n")).collect()} == {1600}


def test_dimensions_beyond_the_rank_are_zero(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(40, 4)) @ rng.normal(size=(4, 12))  # rank 4
    long = spark.createDataFrame([(f"u{i}", j, float(x[i, j])) for i in range(40) for j in range(12)], "user string, token_index int, value double")
    v = svd.right_singular_vectors(svd.sparse_rows(long), 12, 10)
    assert np.allclose(v[:, 4:], 0, atol=0) and np.allclose(v[:, :4].T @ v[:, :4], np.eye(4))
