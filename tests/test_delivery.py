from __future__ import annotations

import pytest

import made_up
from oracle import assert_matches_sql
from sensorlake.operators.delivery import ingest_losses, repaired_readings
from sensorlake.operators.messages import strict_readings
from sensorlake.plans import delivery as plans
from sensorlake.session import work_path
from sensorlake.sinks.raw import RawReadingsTable

CASES = [(plans.quarantine_recovery, plans.QUARANTINE_RECOVERY_SQL), (plans.ingest_loss_audit, plans.INGEST_LOSS_AUDIT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_only_harmless_faults_are_repaired(spark):
    changes = [
        {},
        {"sensor_val": None, "location": None},
        {"sensor_val": "null"},
        {"time": "2025-05-20 10:00:03.5Z"},
        {"time": "2025-05-20  10:00:04"},
        {"time": "2025-13-20T10:00:05Z"},
        {"sensor_val": "x"},
        {"device_type": None},
        {"device_type": 5},
        {"location": 5, "sensor_val": "null"},
        {"device_id": 1.5, "sensor_val": "null"},
    ]
    source = made_up.messages(spark, [(i, i, c) for i, c in enumerate(changes)])
    repaired = repaired_readings(source.union(source))
    assert {(r.offset, r.reason) for r in repaired.collect()} == {(1, "missing_field"), (2, "bad_sensor_val"), (3, "bad_time")}
    assert repaired.count() == 3 and [r.offset for r in strict_readings(source).collect()] == [0]


def test_a_second_repair_adds_only_what_is_new(spark):
    table = RawReadingsTable(spark, work_path(spark, "repair")).create(made_up.readings(spark, [(0, 1, "current", 7.0)]))
    first = made_up.messages(spark, [(i, i // 2, {"sensor_val": "null"}) for i in range(6)])
    for _ in range(2):
        plans.recover(first, table)
        assert table.read().count() == 3
    plans.recover(first.union(made_up.messages(spark, [(9, 9, {"location": None})])), table)
    assert table.read().count() == 4


def test_losses_are_counted_by_key(spark):
    sent = strict_readings(made_up.messages(spark, [(i, s, {"sensor_val": v}) for i, (s, v) in enumerate([(0, 1.0), (0, 1.0), (1, 1.0), (2, 1.0), (2, 2.0), (3, 1.0)])]))
    stored = made_up.readings(spark, [(0, 1, "current", 1.0), (0, 1, "current", 9.0), (1, 1, "current", None), (1, 1, "current", None), (2, 1, "current", 2.0), (8, 1, "current", 2.0)])
    assert [tuple(r)[1:] for r in ingest_losses(sent, stored).collect()] == [(1, 4, 1, 1)]
    assert [r.time for r in plans.missing_readings(sent, stored).collect()] == [made_up.at(3).replace(tzinfo=None)]
