"""Laws of the jobs whose results are estimates, or that write files."""

import os

import pytest

from pyspark.sql import functions as F

from ledgerlens.plans import op_jobs
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.sources.validate import validate_tables


def test_approx_distinct_counts_within_bound(spark, sf001):
    est = {r["user"]: r for r in op_jobs.approx_distinct_counts(spark, sf001).collect()}
    trans = op_jobs.trans_log(spark, sf001).groupBy("user").agg(F.count_distinct("ip").alias("e"))
    op = op_jobs.op_log(spark, sf001).groupBy("user").agg(
        F.count_distinct("ip").alias("ip"), F.count_distinct("op_mode").alias("mode"))
    exact_t = {r["user"]: r["e"] for r in trans.collect()}
    exact_o = {r["user"]: (r["ip"], r["mode"]) for r in op.collect()}
    assert set(est) == set(exact_t) | set(exact_o)
    for col, exact in (("ip_trans_approx", lambda u: exact_t.get(u, 0)),
                       ("ip_op_approx", lambda u: exact_o.get(u, (0, 0))[0]),
                       ("mode_op_approx", lambda u: exact_o.get(u, (0, 0))[1])):
        good = 0
        for u, r in est.items():
            e = exact(u)
            if e == 0:
                assert r[col] == 0
            good += abs(r[col] - e) <= 0.1 * e
        assert good >= 0.95 * len(est)


def test_validation_quarantines_bad_rows(spark, tmp_path):
    """Made-up raw tables with a blank user, a label of 2 and an unreadable time."""
    src = str(tmp_path / "raw")
    rows = {
        "train_label": [("a", 1), (" ", 0), ("b", 2)],
        "train_base": [("a",) + (None,) * (len(SCHEMAS["train_base"]) - 1)],
        "testb_base": [("t",) + (None,) * (len(SCHEMAS["testb_base"]) - 1)],
        "train_op": [("a",) + (None,) * 7 + ("1 days 00:00:01",), ("a",) + (None,) * 7 + ("1 days 25:00:00",)],
        "testb_op": [("t",) + (None,) * 7 + ("2 day 10:00:00.5",)],
        "train_trans": [("a",) + (None,) * 8 + ("bad",)],
        "testb_trans": [("t",) + (None,) * 8 + ("0 days 00:00:00",)],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(src, f"{name}.parquet"))
    out = str(tmp_path / "validated")
    got = {r["table"]: (r["rows_read"], r["rows_kept"], r["rows_quarantined"])
           for r in validate_tables(spark, src, out).collect()}
    assert got["train_label"] == (3, 1, 2)
    assert got["train_op"] == (2, 1, 1)
    assert got["testb_op"] == (1, 1, 0)
    assert got["train_trans"] == (1, 0, 1)
    assert all(r == k + q for r, k, q in got.values())
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    assert q.count() == 4
    assert spark.read.parquet(os.path.join(out, "train_label")).count() == 1


def test_csv_columns_are_found_by_name(spark, sf0001, tmp_path):
    """A CSV with its columns in another order gives the same typed rows; text with signs stays exact."""
    from pyspark.sql import functions as F

    from ledgerlens.sources.tables import RawTables, read_table

    # Made-up codes with quotes, commas, backslashes, spaces and line breaks.
    src = read_table(spark, sf0001, "train_trans").withColumn("type2", F.when(F.col("amount") > 50, F.lit(' a,"b"\\\n c ')).otherwise(F.col("type2")))
    folder = str(tmp_path / "csv")
    src.select(*reversed(src.columns)).write.csv(os.path.join(folder, "train_trans.csv"), header=True, escape='"', emptyValue="",
                                                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    back = RawTables(spark, folder).train_trans
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_a_missing_column_fails_the_read(spark, tmp_path, fmt):
    from ledgerlens.sources.tables import read_table

    spark.createDataFrame([("u", 1.0)], "user string, amount double").write.option("header", True).format(fmt).save(str(tmp_path / f"train_trans.{fmt}"))
    with pytest.raises(ValueError, match="tm_diff"):
        read_table(spark, str(tmp_path), "train_trans")


def test_an_empty_table_is_valid(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["train_op"]).write.parquet(str(tmp_path / "train_op.parquet"))
    rows = validate_tables(spark, str(tmp_path), str(tmp_path / "out"), ["train_op"]).collect()
    assert [tuple(r) for r in rows] == [("train_op", 0, 0, 0)]


def test_prepare_writes_its_tables(spark, sf0001):
    from ledgerlens.plans import profile_jobs

    prof = profile_jobs.prepare_tables(spark, sf0001)
    root = prof.inputFiles()[0].rsplit("/profile/", 1)[0]
    for part in ("trans", "op"):
        assert spark.read.parquet(f"{root}/{part}").count() > 0
    assert prof.count() == prof.select("user").distinct().count()


def test_feature_matrix_one_row_per_user(spark, sf0001):
    from pyspark.sql import types as T

    from ledgerlens.plans import model_jobs

    fm = model_jobs.feature_matrix_job(spark, sf0001)
    users = spark.read.parquet(os.path.join(sf0001, "train_label.parquet")).count() + \
        spark.read.parquet(os.path.join(sf0001, "testb_base.parquet")).count()
    assert fm.count() == fm.select("user").distinct().count() == users
    text = [f.name for f in fm.schema.fields if isinstance(f.dataType, T.StringType)]
    assert text == ["user"]
    assert len(fm.columns) == len(set(fm.columns)) > 200
    no_trans = fm.where(F.col("user_amount_cnt").isNull())
    assert no_trans.where("user_trans_ip_null_cnt is not null or pivots is not null").count() == 0
    assert fm.select(F.explode("pivots.name")).distinct().count() > 200
