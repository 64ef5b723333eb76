"""Readers for the stored tables of a telemetry deployment.

A *tables folder* holds one Parquet table per name (``<name>.parquet``):
``sensor_messages`` (topic dump), ``sensor_readings`` (raw readings),
``lake_readings`` (lake copy), ``sensor_aggregates`` (window statistics) and
``aggregate_updates`` (upsert micro-batches).  Reads go through
``spark.read.parquet`` so that column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import prepare
from sensorlake.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def lake_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lake_readings")


def aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_aggregates")


def aggregate_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "aggregate_updates")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its files give fewer splits than cores.

    A small table stored as one Parquet row group is read by one task; the
    CPU-heavy JSON decoding that follows would then run on one core.  Large
    tables already yield more splits than cores, and are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    # The split id is non-deterministic, so the optimizer keeps later filters
    # (e.g. on decoded fields) above the repartition instead of pushing them
    # back into the single scan task.
    return df.repartition(cores).withColumn("_split", F.spark_partition_id())


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "sensor_messages"))
