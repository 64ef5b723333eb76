"""The raw readings table as an append target keyed by (time, device_id, sensor_type).

Every micro-batch has a folder of its own, partitioned by UTC date of ``time``.
Appending a batch keeps only readings whose key is not yet stored: the
earliest arrival inside the batch wins, and an anti-join against the keys
already stored on the dates the batch touches (partition pruning on
``date``) removes the rest.  A batch counts as written once its folder holds
the marker that Spark adds last; then a replay is skipped.  A folder left half
written is not read, and a replay replaces it.  Writes are retried.

Several jobs may append to one table.  Each numbers its batches from 0, so a
batch is known by the name of its writer and its number.
"""

from __future__ import annotations

import logging
import time as _time
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.timebuckets import utc_date
from sensorlake.operators.messages import first_arrival_per_key
from sensorlake.schemas import READING_COLUMNS, READING_KEY, READING_SCHEMA

log = logging.getLogger(__name__)

INITIAL_BATCH = "-1"


def with_retries(action, retries: int = 5, pause_seconds: float = 1.0):
    """Run ``action``, and again up to ``retries`` times while it fails."""
    for attempt in range(1, retries + 2):
        try:
            return action()
        except Exception:
            if attempt > retries:
                raise
            log.warning("write failed, retry %d of %d", attempt, retries, exc_info=True)
            _time.sleep(pause_seconds * attempt)


def _file_system(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, location = _file_system(spark, path)
    return bool(fs.exists(location))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote earlier in this run."""
    fs, location = _file_system(spark, path)
    fs.delete(location, True)


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether the Spark job that writes ``folder`` came to its end."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def batch_name(batch_id: int, writer: str = "") -> str:
    """The folder value of a writer's batch; writers go by a digest, since their names are often paths."""
    return f"{sha256(writer.encode()).hexdigest()[:16]}-{batch_id}" if writer else str(batch_id)


def batch_folders(spark: SparkSession, path: str, written: bool = True) -> list[str]:
    """Names of the ``batch=<name>`` folders under ``path``: the completely written ones, or all."""
    fs, pattern = _file_system(spark, f"{path}/batch=*/_SUCCESS" if written else f"{path}/batch=*")
    found = [s.getPath() for s in fs.globStatus(pattern) or []]
    return sorted((p.getParent() if written else p).getName().split("=", 1)[1] for p in found)


class RawReadingsTable:
    def __init__(self, spark: SparkSession, path: str, retries: int = 5):
        self.spark = spark
        self.path = path.rstrip("/")
        self.retries = retries
        self.schema = T.StructType(
            [*READING_SCHEMA.fields, T.StructField("batch", T.StringType()), T.StructField("date", T.DateType())]
        )

    def _write(self, rows: DataFrame, batch: str) -> None:
        out = rows.select(*READING_COLUMNS).withColumn("date", utc_date("time")).hint("rebalance", F.col("date"))
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date")
        with_retries(lambda: writer.parquet(f"{self.path}/batch={batch}"), self.retries)

    def create(self, rows: DataFrame | None = None) -> "RawReadingsTable":
        """Start the table, optionally with stored rows (kept as they are, repeats included)."""
        if rows is not None:
            self._write(rows, INITIAL_BATCH)
        return self

    def batches(self) -> list[str]:
        return batch_folders(self.spark, self.path)

    def next_batch(self, writer: str) -> int:
        """The first batch number that ``writer`` has not finished, for writers that keep no count of their own."""
        finished, number = set(self.batches()), 0
        while batch_name(number, writer) in finished:
            number += 1
        return number

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], READING_SCHEMA)
        # At most the batch of a stopped or running job.
        unfinished = set(batch_folders(self.spark, self.path, written=False)) - set(self.batches())
        return self._stored().where(~F.col("batch").isin(list(unfinished))).select(*READING_COLUMNS)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(self.path)

    def append_first_arrivals(self, readings: DataFrame, batch_id: int, writer: str = "") -> bool:
        """Append readings (with ``timestamp, partition, offset``) whose key is new.

        Returns False when this batch of ``writer`` was already appended.
        """
        batch = batch_name(batch_id, writer)
        if is_written(self.spark, f"{self.path}/batch={batch}"):
            return False
        first = first_arrival_per_key(readings, READING_KEY).withColumn("date", utc_date("time"))
        first = first.persist()
        try:
            touched = [r[0] for r in first.select("date").distinct().collect()]
            if not touched:
                return True
            if path_exists(self.spark, self.path):
                # What an interrupted attempt left of this batch is about to be replaced.
                others = self._stored().where((F.col("batch") != batch) & F.col("date").isin(touched))
                stored = others.select(*READING_KEY, "date").alias("s")
                cond = reduce(lambda a, b: a & b, [F.col(f"n.{c}") == F.col(f"s.{c}") for c in READING_KEY])
                cond = cond & (F.col("n.date") == F.col("s.date"))
                fresh = first.alias("n").join(stored, cond, "left_anti")
            else:
                fresh = first
            self._write(fresh.select(*READING_COLUMNS), batch)
        finally:
            first.unpersist()
        return True
