"""A join for keys of which a few may belong to a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if more than one in so many rows has it; so at most this many keys are.
SHARE = 10_000


def join_counted(rows: DataFrame, table: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which holds each key once and, as ``count``, how many rows have it.

    ``total`` is the sum of those counts.  Hot keys are joined where their rows lie; only
    the rows of other keys are shuffled.  Both inputs are read twice and should be written
    tables.
    """
    hot = F.col(count) * SHARE > total
    few = F.broadcast(table.where(hot))
    rest = rows.join(F.broadcast(table.where(hot).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(table.where(~hot), key))
