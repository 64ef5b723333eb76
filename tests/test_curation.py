from __future__ import annotations

import made_up
from oracle import assert_matches_sql
from sensorlake.plans import curation as plans
from sensorlake.session import work_path


def test_matches_sql(spark, tables_dir):
    assert_matches_sql(plans.curated_readings(spark, tables_dir), tables_dir, plans.CURATED_READINGS_SQL)


def test_copies_spellings_and_conflicts(spark):
    rows = [
        (0, 1, "Current ", 1.0, "Pump", "Hall  A"),
        (0, 1, "current", 1.0, "Pump", "hall a"),
        (0, 2, "current", None, "Pump", "HALL A"),
        (0, 2, "current", 5.0, None, "Hall A\n"),
        (9, 2, "current", 5.0, None, None),
        (9, 2, "current", 5.0, "Pump", None),
    ]
    stored, target, conflicts = made_up.readings(spark, rows), work_path(spark, "curated"), work_path(spark, "conflicts")
    for _ in range(2):  # a rerun replaces both tables
        found = plans.export_curated(stored, target, conflicts).orderBy("time", "device_id").collect()
    assert [(r.copies, r.conflict, r.sensor_val, r.device_type, r.location) for r in found] == [
        (2, False, 1.0, "Pump", "Hall A"), (2, True, 5.0, None, "Hall A"), (2, False, 5.0, "Pump", None)
    ]
    assert sorted(r.location for r in spark.read.parquet(conflicts).collect()) == ["HALL A", "Hall A\n"]
