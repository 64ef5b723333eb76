"""Every job of the command line on a topic dump and stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import submit
from sensorlake.plans import storage
from sensorlake.schemas import READING_COLUMNS, READING_SCHEMA
from sensorlake.session import work_path
from sensorlake.sinks.chunked import ChunkedTable
from sensorlake.sources.tables import readings


@pytest.fixture(scope="module")
def stream(spark, small_dir):
    """Arguments of a streaming job that reads the dump to its end."""
    dump = work_path(spark, "dump")
    spark.read.parquet(f"{small_dir}/sensor_messages.parquet").write.parquet(dump)

    def arguments(tables: str) -> list[str]:
        return ["--dump", dump, "--tables", tables, "--checkpoint", f"{tables}-checkpoint", "--once"]

    return arguments


def test_batch_jobs(spark, small_dir, tmp_path):
    source, target = f"{small_dir}/sensor_readings.parquet", work_path(spark, "lake")
    (tmp_path / "storage").write_text("# made up for the test\nfs.example.account.key = a=b\n")
    submit.main(["export", "--source", source, "--target", target, "--storage", str(tmp_path / "storage")])
    assert spark.sparkContext._jsc.hadoopConfiguration().get("fs.example.account.key") == "a=b"
    assert spark.read.parquet(target).count() == spark.read.parquet(source).count()
    submit.main(["curate", "--source", source, "--target", f"{target}-clean"])
    assert spark.read.parquet(f"{target}-clean").agg(F.sum("copies")).first()[0] == spark.read.parquet(source).count()
    submit.main(["publish", "--source", source, "--dump", f"{target}-topic"])
    assert spark.read.parquet(f"{target}-topic").count() == spark.read.parquet(source).count()


def test_stored_chunks_are_read_in_place(spark, small_dir, monkeypatch):
    path = work_path(spark, "stored-chunks")
    ChunkedTable(spark, path, READING_SCHEMA).write(readings(spark, small_dir).select(*READING_COLUMNS))
    monkeypatch.setattr(ChunkedTable, "write", lambda *_: pytest.fail("a range read writes nothing"))
    assert storage.time_range_read(spark, "", stored=path).count() > 0
    submit.main(["expire", "--tables", path, "--as-of", storage.AS_OF])
    assert str(ChunkedTable(spark, path, READING_SCHEMA).chunk_starts()[0]) >= "2025-02-27"


def test_a_topic_needs_a_place():
    with pytest.raises(SystemExit):
        submit.main(["append", "--tables", "t", "--checkpoint", "c"])
