from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql, assert_same_rows, spark_frame
from sensorlake.plans import storage as plans
from sensorlake.schemas import READING_COLUMNS, READING_SCHEMA
from sensorlake.session import work_path
from sensorlake.sinks.chunked import ChunkedTable
from sensorlake.sinks.lake import ExportVerificationError, compare_checksums
from sensorlake.functions.timebuckets import utc_date
from sensorlake.sources.scan import time_sliced
from sensorlake.sources.tables import readings

CASES = [
    (plans.time_partitioned_table, plans.TIME_PARTITIONED_TABLE_SQL),
    (plans.time_range_read, plans.TIME_RANGE_READ_SQL),
    (plans.device_range_stats, plans.DEVICE_RANGE_STATS_SQL),
    (plans.retention_chunk_mode, plans.RETENTION_CHUNK_MODE_SQL),
    (plans.retention_exact_mode, plans.RETENTION_EXACT_MODE_SQL),
    (plans.aggregates_retention, plans.AGGREGATES_RETENTION_SQL),
    (plans.raw_table_scan, plans.RAW_TABLE_SCAN_SQL),
    (plans.nightly_lake_export, plans.NIGHTLY_LAKE_EXPORT_SQL),
    (plans.aggregates_lake_export, plans.AGGREGATES_LAKE_EXPORT_SQL),
    (plans.lake_snapshot_write, plans.LAKE_SNAPSHOT_WRITE_SQL),
    (plans.lake_incremental_export, plans.LAKE_INCREMENTAL_EXPORT_SQL),
    (plans.verify_export, plans.VERIFY_EXPORT_SQL),
    (plans.export_diff_rows, plans.EXPORT_DIFF_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_range_read_prunes_chunks(spark, small_dir):
    df = plans.time_range_read(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(chunk_start" in plan


def test_scan_result_independent_of_slices(spark, small_dir):
    base = readings(spark, small_dir).select(*READING_COLUMNS)
    expected = spark_frame(base)
    for slices in (1, 3, 16):
        assert_same_rows(spark_frame(time_sliced(base, "2025-03-01T00:00:00", "2025-04-01T00:00:00", slices)), expected)


def test_export_twice_gives_same_table(spark, small_dir):
    target = work_path(spark, "lake-twice")
    src = readings(spark, small_dir)
    first = spark_frame(plans.export_readings(spark, src, target))
    second = spark_frame(plans.export_readings(spark, src, target))
    assert_same_rows(first, second)


def test_verify_catches_damaged_copy(spark):
    rows = [
        ("2024-01-11 10:00:00", 1, "Press", "temperature", 1.0, "A"),
        ("2024-01-11 11:00:00", 1, "Press", "temperature", 2.0, "A"),
        ("2024-01-12 10:00:00", 1, "Press", "temperature", 3.0, None),
        ("2024-01-13 10:00:00", 1, None, "temperature", 4.0, "B"),
    ]
    src = spark.createDataFrame(rows, "t string, device_id int, device_type string, sensor_type string, sensor_val double, location string").select(
        F.to_timestamp("t").alias("time"), *READING_COLUMNS[1:]
    )
    # One row missing on the 11th, one value changed on the 12th, two fields swapped on the 13th.
    copy = src.where(F.col("sensor_val") != 2.0).withColumn(
        "sensor_val", F.when(F.col("sensor_val") == 3.0, F.lit(3.5)).otherwise(F.col("sensor_val"))
    ).withColumn("device_type", F.when(F.col("sensor_val") == 4.0, F.lit("B")).otherwise(F.col("device_type"))).withColumn(
        "location", F.when(F.col("sensor_val") == 4.0, F.lit(None).cast("string")).otherwise(F.col("location"))
    )
    report = {str(r.date): (r.source_rows, r.lake_rows, r.status) for r in compare_checksums(src, copy, utc_date("time"), READING_COLUMNS, "date").collect()}
    assert report["2024-01-11"] == (2, 1, "count_mismatch")
    assert report["2024-01-12"] == (1, 1, "content_mismatch")
    assert report["2024-01-13"] == (1, 1, "content_mismatch")


def test_export_fails_on_mismatch(spark, small_dir, monkeypatch):
    import sensorlake.plans.storage as storage

    real = storage.write_partitioned

    def lossy(df, path, col, **kw):
        real(df.where(F.col("device_id") != 7), path, col, **kw)

    monkeypatch.setattr(storage, "write_partitioned", lossy)
    with pytest.raises(ExportVerificationError):
        storage.export_readings(spark, readings(spark, small_dir), work_path(spark, "lake-bad"))


def test_expiry_holds_for_every_reader(spark, small_dir):
    stored = readings(spark, small_dir).select(*READING_COLUMNS)
    path = work_path(spark, "chunks")
    first = ChunkedTable(spark, path, READING_SCHEMA).write(stored)
    second = ChunkedTable(spark, path, READING_SCHEMA)  # as a later run opens the table
    before = second.chunk_starts()
    dropped = second.expire("2025-06-01T00:00:00", 90)
    assert dropped and all(str(d) < "2025-03-03" for d in dropped)
    assert set(before) - set(dropped) == set(first.chunk_starts()) == set(second.chunk_starts())
    kept = spark_frame(plans.retention.retain_chunks(stored, "2025-06-01T00:00:00"))
    for table in (first, second, ChunkedTable(spark, path, READING_SCHEMA)):
        assert_same_rows(spark_frame(table.read().select(*READING_COLUMNS)), kept)
        assert table.expire("2025-06-01T00:00:00", 90) == []
        assert table.read_range("2025-02-01T00:00:00", dropped[-1].isoformat()).count() == 0
    assert len(first.write(stored).chunk_starts()) == len(before)  # a new table starts without a mark


def test_retention_hand_case(spark):
    import datetime as dt

    from sensorlake.operators.retention import retain_chunks, retain_exact

    start = dt.datetime(2024, 1, 11, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(hours=h), 1, "Press", "temperature", float(h), "A") for h in (0, 6, 11, 12, 18, 30)]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    as_of = "2024-04-10T12:00:00"  # cutoff 90 days earlier: 2024-01-11 12:00
    chunk_kept = sorted(r.sensor_val for r in retain_chunks(df, as_of, 90, chunk_days=1).collect())
    exact_kept = sorted(r.sensor_val for r in retain_exact(df, as_of, 90).collect())
    assert chunk_kept == [0.0, 6.0, 11.0, 12.0, 18.0, 30.0]
    assert exact_kept == [12.0, 18.0, 30.0]
    later = "2024-04-11T00:00:00"  # cutoff 2024-01-12 00:00: the chunk of January 11 has ended
    assert sorted(r.sensor_val for r in retain_chunks(df, later, 90, chunk_days=1).collect()) == [30.0]


def test_upsert_statement_shape():
    from sensorlake.sinks.jdbc import upsert_statement

    sql = upsert_statement("sensor_aggregates", "staging", ["window_start", "device_id", "count"], ["window_start", "device_id"])
    assert sql == (
        'INSERT INTO sensor_aggregates ("window_start", "device_id", "count") SELECT "window_start", "device_id", "count" '
        'FROM staging ON CONFLICT ("window_start", "device_id") DO UPDATE SET "count" = EXCLUDED."count"'
    )


def test_busy_date_is_written_as_several_files(spark):
    from sensorlake.sinks.lake import write_partitioned

    rows = spark.range(200_000).select(F.lit("2025-03-01").alias("date"), F.xxhash64("id").alias("value"))
    path = work_path(spark, "busy-date")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256k")
    try:
        write_partitioned(rows, path, "date")
    finally:
        spark.conf.set(size, before)
    written = spark.read.parquet(path)
    assert len(written.inputFiles()) > 1
    assert written.select("value").distinct().count() == 200_000
