"""A raw table laid out in time chunks, with range reads and chunk expiry.

``ChunkedTable`` writes rows partitioned by ``chunk_start`` (the start of
their 7-day chunk).  A range read filters on ``chunk_start`` as well as on
time, so Spark lists and scans only the chunk folders that overlap the range
(``PartitionFilters`` in the plan).

Expiry marks the table: chunks that start before the newest mark are gone for
every reader, whoever wrote them and when, since readers turn the mark into a
filter on ``chunk_start``.  Folders are removed at once only if this object wrote
them itself; others can be cleared at any time without readers noticing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.timebuckets import MICROS_PER_SECOND, chunk_start, ts_lit, utc
from sensorlake.operators.retention import expired_chunk_starts
from sensorlake.sinks.raw import path_exists

MARK_SCHEMA = T.StructType([T.StructField("first_kept", T.LongType())])


class ChunkedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        time_col: str = "time",
        chunk_days: int = 7,
        partition_col: str = "chunk_start",
        fmt: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.time_col = time_col
        self.chunk_days = chunk_days
        self.partition_col = partition_col
        self.fmt = fmt
        self.schema = T.StructType([*schema.fields, T.StructField(partition_col, T.TimestampType(), True)])
        self.mark_path = f"{self.path}/_expired"
        self._written: set[str] = set()

    def write(self, df: DataFrame) -> "ChunkedTable":
        """Replace the table with ``df``; one folder per chunk."""
        rows = df.withColumn(self.partition_col, chunk_start(self.time_col, self.chunk_days))
        (
            rows.hint("rebalance", F.col(self.partition_col))
            .write.format(self.fmt)
            .mode("overwrite")
            .partitionBy(self.partition_col)
            .save(self.path)
        )
        self._written = set(self._chunk_folders())
        return self

    def read(self) -> DataFrame:
        rows = self.spark.read.format(self.fmt).schema(self.schema).load(self.path)
        first_kept = self._first_kept()
        return rows if first_kept is None else rows.where(F.col(self.partition_col) >= F.timestamp_micros(F.lit(first_kept)))

    def _first_kept(self) -> int | None:
        """Start of the first chunk that no expiry has dropped, in epoch microseconds; None before any expiry."""
        if not path_exists(self.spark, self.mark_path):
            return None
        return self.spark.read.schema(MARK_SCHEMA).parquet(self.mark_path).agg(F.max("first_kept")).first()[0]

    def read_range(self, start, end) -> DataFrame:
        """Rows with time in ``[start, end)``, scanning only overlapping chunks."""
        start_ts, end_ts = ts_lit(start), ts_lit(end)
        first_chunk = chunk_start(start_ts, self.chunk_days)
        return self.read().where(
            (F.col(self.partition_col) >= first_chunk)
            & (F.col(self.partition_col) < end_ts)
            & (F.col(self.time_col) >= start_ts)
            & (F.col(self.time_col) < end_ts)
        )

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _chunk_folders(self) -> list[str]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        prefix = f"{self.partition_col}="
        return [s.getPath().toString() for s in fs.listStatus(root) if s.isDirectory() and s.getPath().getName().startswith(prefix)]

    def chunk_starts(self) -> list[dt.datetime]:
        """Starts of the chunks that readers see."""
        first_kept = self._first_kept()
        starts = (self._parse_chunk(p) for p in self._chunk_folders())
        return sorted(s for s in starts if first_kept is None or s.timestamp() * MICROS_PER_SECOND >= first_kept)

    def _parse_chunk(self, folder: str) -> dt.datetime:
        from urllib.parse import unquote

        text = unquote(folder.rsplit("/", 1)[-1].split("=", 1)[1])
        return utc(text.replace(" ", "T"))

    def expire(self, as_of, interval_days: int = 90) -> list[dt.datetime]:
        """Drop the chunks that ended at or before ``as_of - interval``; returns their starts."""
        first_kept = expired_chunk_starts(as_of, interval_days, self.chunk_days)
        dropped = [start for start in self.chunk_starts() if start < first_kept]
        if not dropped:
            return []
        mark = self.spark.createDataFrame([(int(first_kept.timestamp()) * MICROS_PER_SECOND,)], MARK_SCHEMA)
        mark.coalesce(1).write.mode("append").parquet(self.mark_path)
        fs, jvm = self._fs()
        for folder in sorted(self._written):
            if self._parse_chunk(folder) < first_kept:
                fs.delete(jvm.org.apache.hadoop.fs.Path(folder), True)
                self._written.discard(folder)
        return dropped
