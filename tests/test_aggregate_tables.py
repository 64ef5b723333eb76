from __future__ import annotations

import datetime as dt

import pytest

from oracle import assert_matches_sql
from sensorlake.plans import aggregate_tables as plans
from sensorlake.schemas import AGGREGATE_SCHEMA
from sensorlake.sources.tables import readings

CASES = [
    (plans.upsert_aggregates, plans.UPSERT_AGGREGATES_SQL),
    (plans.append_closed_windows, plans.APPEND_CLOSED_WINDOWS_SQL),
    (plans.history_backfill, plans.HISTORY_BACKFILL_SQL),
    (plans.aggregate_backfill, plans.AGGREGATE_BACKFILL_SQL),
    (plans.aggregate_reconciliation, plans.AGGREGATE_RECONCILIATION_SQL),
    (plans.fan_out_window_stats, plans.FAN_OUT_WINDOW_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _agg(spark, rows):
    return spark.createDataFrame(
        [(T0, "tumbling", 1, "Press", s, a, a, a, n) for s, a, n in rows], AGGREGATE_SCHEMA
    )
