"""Streamed logs, on small made-up files."""

from ledgerlens.sources.tables import OP_SCHEMA
from ledgerlens.streaming import jobs as S


def test_a_stream_takes_waiting_files_together(spark, tmp_path):
    rows = [(f"u{i}", "a", "b", "c", "d", "e", "f", "g", f"{i} days 00:00:01") for i in range(9)]
    for name in ("train_op", "testb_op"):
        spark.createDataFrame(rows, OP_SCHEMA).repartition(9, "user").write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / f"{name}.parquet"))
    days = S.streaming_daily_activity(spark, str(tmp_path), str(tmp_path / "out"))
    assert days.count() == 9 and days.where("rows = 2").count() == 9
    assert len(list((tmp_path / "out" / "result").glob("batch=*"))) == 1
