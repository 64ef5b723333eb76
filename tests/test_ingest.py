from __future__ import annotations

import os

import pytest

from made_up import messages
from oracle import spark_frame, assert_same_rows
from sensorlake.session import work_path
from sensorlake.streaming.event_time import EventTimeIngest


def test_replayed_batch_changes_nothing(spark, small_dir):
    from sensorlake.sources.tables import messages

    base = work_path(spark, "ingest-replay")
    job = EventTimeIngest(spark, base, console=False)
    batch = messages(spark, small_dir)
    job.process(batch, 0)
    raw, late = job.raw.read().count(), job.late.read().count()
    job.process(batch, 0)
    assert job.raw.read().count() == raw and job.late.read().count() == late


def _split_by_arrival(spark, tables_dir, parts):
    """Write the topic dump as ``parts`` files, each a contiguous range of arrival order."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from sensorlake.sources.tables import read_table

    rows = read_table(spark, tables_dir, "sensor_messages").withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset"))
    )
    folder = work_path(spark, "split-topic")
    files = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        files.append(path)
    return folder, files


def _windows_of(job):
    return spark_frame(job.windows(include_open=True))


@pytest.fixture(scope="module")
def split_topic(spark, small_dir):
    """The topic in two halves by arrival, and the job's tables after one undisturbed run over both."""
    _, files = _split_by_arrival(spark, small_dir, 2)
    job = EventTimeIngest(spark, work_path(spark, "undisturbed"), console=False)
    for i, file in enumerate(files):
        job.process(spark.read.parquet(file), i)
    return files, _windows_of(job), spark_frame(job.raw.read())


def _assert_undisturbed(job, split_topic):
    assert_same_rows(_windows_of(job), split_topic[1])
    assert_same_rows(spark_frame(job.raw.read()), split_topic[2])


def test_failed_raw_write_is_repeated(spark, split_topic, monkeypatch):
    first, second = (spark.read.parquet(f) for f in split_topic[0])
    base = work_path(spark, "raw-fails")
    job = EventTimeIngest(spark, base, console=False)
    job.process(first, 0)

    def fail(*args):
        raise OSError("the raw table cannot be written")

    monkeypatch.setattr(job.raw, "append_first_arrivals", fail)
    with pytest.raises(OSError):
        job.process(second, 1)
    restarted = EventTimeIngest(spark, base, console=False)
    restarted.process(second, 1)
    _assert_undisturbed(restarted, split_topic)


def test_half_written_folders_do_not_count(spark, split_topic):
    base = work_path(spark, "half-written")
    job = EventTimeIngest(spark, base, console=False)
    job.process(spark.read.parquet(split_topic[0][0]), 0)
    # What a job killed while it wrote batch 1 leaves behind: some rows and no end marker.
    for folder in ("window_state", "watermark_state", "raw_readings"):
        os.makedirs(f"{base}/{folder}/batch=1/_temporary".removeprefix("file:"))
    part = f"{base}/raw_readings/batch=1/date=2025-01-01"
    spark.read.parquet(split_topic[0][1]).limit(0).select("topic").write.parquet(part)
    before = job.raw.read().count()
    restarted = EventTimeIngest(spark, base, console=False)
    assert restarted.raw.read().count() == before
    restarted.process(spark.read.parquet(split_topic[0][1]), 1)
    _assert_undisturbed(restarted, split_topic)


def test_batches_of_another_checkpoint_are_refused(spark, split_topic):
    job = EventTimeIngest(spark, work_path(spark, "other-checkpoint"), console=False)
    batch = spark.read.parquet(split_topic[0][0])
    job.process(batch, 3)
    with pytest.raises(ValueError):
        job.process(batch, 0)
