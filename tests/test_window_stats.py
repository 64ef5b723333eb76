from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from oracle import assert_matches_sql
from sensorlake.plans import window_stats as plans
from sensorlake.schemas import READING_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _readings(spark, rows):
    data = [
        (T0 + dt.timedelta(seconds=s), 1, "Press", "temperature", v, "Floor 1") for s, v in rows
    ]
    return spark.createDataFrame(data, READING_SCHEMA)


def _by_start(df):
    return {
        (r.window_start - T0.replace(tzinfo=None)).total_seconds()
        if r.window_start.tzinfo is None
        else (r.window_start - T0).total_seconds(): (r["count"], r.average_val, r.min_val, r.max_val)
        for r in df.collect()
    }


def test_sliding_matches_sql(spark, tables_dir):
    assert_matches_sql(plans.sliding_window_stats(spark, tables_dir), tables_dir, plans.SLIDING_WINDOW_STATS_SQL)


def test_sliding_counts_sum_to_six_times_rows(spark, tables_dir):
    from sensorlake.sources.tables import readings

    keys = ["device_id", "device_type", "sensor_type"]
    rows = readings(spark, tables_dir).groupBy(*keys).count().alias("r")
    sums = plans.sliding_window_stats(spark, tables_dir).groupBy(*keys).agg(F.sum("count").alias("total")).alias("s")
    # NULL device_type is a group of its own, so the series match null-safely.
    cond = F.col("r.device_id").eqNullSafe(F.col("s.device_id"))
    for c in keys[1:]:
        cond = cond & F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}"))
    joined = rows.join(sums, cond, "full_outer")
    assert joined.count() == rows.count()
    assert joined.where(~F.coalesce(F.col("total") == F.col("count") * 6, F.lit(False))).count() == 0


def test_zero_seeded_matches_sql(spark, tables_dir):
    assert_matches_sql(
        plans.sliding_window_stats_zero_seeded(spark, tables_dir), tables_dir, plans.SLIDING_WINDOW_STATS_ZERO_SEEDED_SQL
    )


def test_tumbling_matches_sql(spark, tables_dir):
    assert_matches_sql(plans.tumbling_window_stats(spark, tables_dir), tables_dir, plans.TUMBLING_WINDOW_STATS_SQL)


def test_merge_partial_matches_sql(spark, tables_dir):
    assert_matches_sql(plans.merge_partial_stats(spark, tables_dir), tables_dir, plans.MERGE_PARTIAL_STATS_SQL)


def test_sliding_plan_is_one_shuffle_with_pruned_scan(spark, small_dir):
    plan = plans.sliding_window_stats(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan and "Expand" in plan
    assert "ReadSchema: struct<time:timestamp,device_id:int,device_type:string,sensor_type:string,sensor_val:double>" in plan
