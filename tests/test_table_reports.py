from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

import made_up
from oracle import assert_matches_sql, run_sql, spark_frame
from sensorlake.plans import table_reports as plans
from sensorlake.schemas import READING_COLUMNS, READING_KEY
from sensorlake.sources.tables import readings

CASES = [
    (plans.sensor_stats, plans.SENSOR_STATS_SQL),
    (plans.sensor_stats_zero_seeded, plans.SENSOR_STATS_ZERO_SEEDED_SQL),
    (plans.daily_device_stats, plans.DAILY_DEVICE_STATS_SQL),
    (plans.machine_run_stats, plans.MACHINE_RUN_STATS_SQL),
    (plans.hourly_gapfilled_series, plans.HOURLY_GAPFILLED_SERIES_SQL),
    (plans.sensor_pair_correlation, plans.SENSOR_PAIR_CORRELATION_SQL),
    (plans.latest_readings, plans.LATEST_READINGS_SQL),
    (plans.latest_aggregates, plans.LATEST_AGGREGATES_SQL),
    (plans.latest_value_per_series, plans.LATEST_VALUE_PER_SERIES_SQL),
    (plans.latest_round_per_device, plans.LATEST_ROUND_PER_DEVICE_SQL),
    (plans.latest_aggregate_per_series, plans.LATEST_AGGREGATE_PER_SERIES_SQL),
    (plans.silent_devices, plans.SILENT_DEVICES_SQL),
    (plans.hourly_rollup_from_aggregates, plans.HOURLY_ROLLUP_FROM_AGGREGATES_SQL),
    (plans.constraint_report, plans.CONSTRAINT_REPORT_SQL),
    (plans.aggregate_constraint_report, plans.AGGREGATE_CONSTRAINT_REPORT_SQL),
    (plans.label_variant_report, plans.LABEL_VARIANT_REPORT_SQL),
    (plans.device_uptime_report, plans.DEVICE_UPTIME_REPORT_SQL),
    (plans.sensor_gap_report, plans.SENSOR_GAP_REPORT_SQL),
    (plans.sensor_drift_report, plans.SENSOR_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def _multiset(frame):
    return collections.Counter(tuple(r) for r in frame.itertuples(index=False))


def test_extract_preview_returns_stored_rows(spark, tables_dir):
    got = spark_frame(plans.extract_preview(spark, tables_dir))
    stored = spark_frame(readings(spark, tables_dir).select(*READING_COLUMNS))
    assert len(got) == min(20, len(stored))
    have, pool = _multiset(got), _multiset(stored)
    assert all(pool[row] >= n for row, n in have.items())


def test_readings_key_dedupe(spark, tables_dir):
    out = plans.readings_key_dedupe(spark, tables_dir)
    keys = run_sql(tables_dir, "SELECT count(*) AS n FROM (SELECT DISTINCT time, device_id, sensor_type FROM sensor_readings)")
    assert out.count() == keys["n"][0]
    assert out.groupBy(*READING_KEY).count().where(F.col("count") > 1).count() == 0
    # Every output row is a whole stored row.
    stored = _multiset(spark_frame(readings(spark, tables_dir).select(*out.columns)))
    assert all(stored[row] >= 1 for row in _multiset(spark_frame(out)))
    # Deduplicating again changes nothing.
    again = plans.quality.dedupe_readings_by_key(out.select(*READING_COLUMNS))
    assert again.count() == out.count()


def test_uptime_gaps_count_from_midnight(spark):
    import datetime as dt

    from sensorlake.operators.series import device_uptime
    from sensorlake.schemas import READING_SCHEMA

    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Readings at 00:10, 00:10:30 and 12:00: silent from 00:11 to 11:59 and from 12:01 to midnight.
    times = [day + dt.timedelta(minutes=10), day + dt.timedelta(minutes=10, seconds=30), day + dt.timedelta(hours=12)]
    rows = [(t, 1, "Press", "temperature", 1.0, "A") for t in times]
    out = device_uptime(spark.createDataFrame(rows, READING_SCHEMA)).collect()[0]
    assert out.active_minutes == 2
    assert out.longest_gap_minutes == 719


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_gaps_independent_of_slicing(spark, small_dir, slices):
    from oracle import assert_same_rows
    from sensorlake.operators.gaps import consecutive_gaps

    base = spark_frame(consecutive_gaps(readings(spark, small_dir), 10**16))
    assert_same_rows(spark_frame(consecutive_gaps(readings(spark, small_dir), 10**13 // slices)), base)


def test_seasonality_matches_sql(spark, tables_dir):
    assert_matches_sql(plans.series_seasonality_report(spark, tables_dir), tables_dir, plans.SERIES_SEASONALITY_REPORT_SQL)


def test_runs_go_on_over_days_and_end_after_a_minute(spark):
    rows = [(60 * i, 1, "current", float(i)) for i in range(4000)]  # a gap of exactly 60 s ends nothing
    rows += [(60 * 3999 + 61, 1, "current", None), (60 * 3999 + 61, 1, "pressure", 2.0), (0, 2, "current", 1.0), rows[5]]
    found = plans.run_stats(made_up.readings(spark, rows)).orderBy("device_id", "run_start", "sensor_type").collect()
    second = made_up.at(60 * 3999 + 61).replace(tzinfo=None)
    assert [(r.device_id, r.sensor_type, r["count"], r.average_val) for r in found] == [
        (1, "current", 4000, 1999.5), (1, "current", 1, None), (1, "pressure", 1, 2.0), (2, "current", 1, 1.0)
    ]
    assert [r.run_end for r in found[1:3]] == [second, second]
    assert (found[0].run_end - found[0].run_start).total_seconds() == 60 * 3999


def test_a_month_without_values_repeats_the_last_mean(spark):
    hour, month = 3600, 30 * 24
    rows = [(0, 1, " Current", 1.0), (10, 1, "current\t", 3.0), (hour * month, 1, "current", 8.0), (hour * 2, 1, "current", None)]
    found = plans.gaps.hourly_gapfilled(made_up.readings(spark, rows)).orderBy("hour").collect()
    assert len(found) == month + 1 and {r.sensor_type for r in found} == {"current"}
    assert {(r.average_val, r.readings, r.filled) for r in found[1:-1]} == {(2.0, 0, True)}
    assert (found[0].readings, found[-1].average_val, found[-1].filled) == (2, 8.0, False)


def test_a_sensor_that_never_changes_correlates_with_nothing(spark):
    rows = [(i, 1, sensor, value) for i in range(30) for sensor, value in (("a", float(i)), ("b", 0.1), ("c", -2.0 * i), ("d", None if i else 1.0))]
    found = {(r.sensor_a, r.sensor_b): r.correlation for r in plans.pair_correlation(made_up.readings(spark, rows + rows[:9])).collect()}
    assert found.keys() == {("a", "b"), ("a", "c"), ("b", "c")} and found["a", "b"] is None and found["b", "c"] is None
    assert found["a", "c"] == pytest.approx(-1)
