"""Print rows where they are computed, so that any number of them can be printed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row


def _print_partition(rows: Iterable[Row]) -> None:
    for row in rows:
        print(row.json, flush=True)


def print_rows(rows: DataFrame) -> None:
    """Print every row as one JSON line to the output of the executor that holds it."""
    rows.selectExpr("to_json(struct(*)) AS json").foreachPartition(_print_partition)
