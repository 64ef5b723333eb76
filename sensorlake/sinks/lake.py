"""Lake tables: partitioned snapshot writes and their verification.

``write_partitioned`` replaces a lake table (or, with ``dynamic=True``, only
the partitions present in the new data) and is the nightly export's load step.
The format is a parameter (``parquet`` offline; ``delta`` where the Delta
package is installed), and storage credentials are passed as Hadoop options.

Verification compares source and copy per partition value with one
aggregation on each side: row count plus two independent 64-bit row hashes
summed as decimals.  Nothing but one small row per date is shuffled, so it
stays cheap however large the tables grow; ``row_diff`` lists the exact rows
when a date fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def configure_storage(spark: SparkSession, options: dict[str, str] | None) -> None:
    """Set storage credentials (e.g. ``fs.azure.account.key.<account>...``) on the session."""
    for key, value in (options or {}).items():
        spark.conf.set(key if key.startswith("spark.") else f"spark.hadoop.{key}", value)
        spark.sparkContext._jsc.hadoopConfiguration().set(key.removeprefix("spark.hadoop."), value)


def path_reachable(spark: SparkSession, path: str, must_exist: bool = True) -> bool:
    """Whether ``path`` (or, for a target, its parent folder) is reachable on its file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if must_exist:
        return bool(fs.exists(p))
    parent = p.getParent()
    return parent is None or bool(fs.exists(parent)) or bool(fs.mkdirs(parent))


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    fmt: str = "parquet",
    dynamic: bool = False,
    options: dict[str, str] | None = None,
) -> None:
    """Overwrite ``path`` with ``df`` partitioned by ``partition_col``.

    Rows are clustered by the partition value first, so that each task writes
    few partition folders; a value with many rows is split over several tasks.
    """
    writer = (
        df.hint("rebalance", F.col(partition_col))
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(partition_col)
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)


def _null_mask(columns: list[str]) -> Column:
    # Hashes skip NULL fields, so (NULL, "a") and ("a", NULL) would collide without this.
    mask = F.lit(0)
    for i, c in enumerate(columns):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return mask


def content_checksums(df: DataFrame, group_col: Column, columns: list[str]) -> DataFrame:
    """Per group: rows and two order-independent multiset checksums of the rows."""
    mask = _null_mask(columns)
    cols = [F.col(c) for c in columns]
    h1 = F.xxhash64(mask, *cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), mask, *cols).cast("decimal(38,0)")
    return df.groupBy(group_col.alias("group")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(h1).alias("sum1"), F.sum(h2).alias("sum2")
    )


def compare_checksums(source: DataFrame, copy: DataFrame, group_col: Column, columns: list[str], group_name: str) -> DataFrame:
    """One row per group on either side: counts and a status.

    status is ``missing_in_lake``, ``missing_in_source``, ``count_mismatch``,
    ``content_mismatch`` or ``ok``.
    """
    s = content_checksums(source, group_col, columns).alias("s")
    c = content_checksums(copy, group_col, columns).alias("c")
    joined = s.join(c, F.col("s.group") == F.col("c.group"), "full_outer")
    src_rows = F.coalesce(F.col("s.rows"), F.lit(0))
    lake_rows = F.coalesce(F.col("c.rows"), F.lit(0))
    status = (
        F.when(F.col("c.rows").isNull(), F.lit("missing_in_lake"))
        .when(F.col("s.rows").isNull(), F.lit("missing_in_source"))
        .when(F.col("s.rows") != F.col("c.rows"), F.lit("count_mismatch"))
        .when((F.col("s.sum1") != F.col("c.sum1")) | (F.col("s.sum2") != F.col("c.sum2")), F.lit("content_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        F.coalesce(F.col("s.group"), F.col("c.group")).alias(group_name),
        src_rows.cast("bigint").alias("source_rows"),
        lake_rows.cast("bigint").alias("lake_rows"),
        status.alias("status"),
    )


def row_diff(source: DataFrame, copy: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose multiplicity differs between two tables (NULL equals NULL).

    One signed aggregation over the union (no join): +1 per source row, -1
    per copy row, grouped by the whole row.
    """
    signed = source.select(*columns, F.lit(1).alias("_sign")).unionByName(
        copy.select(*columns, F.lit(-1).alias("_sign"))
    )
    net = signed.groupBy(*columns).agg(F.sum("_sign").alias("_net")).where(F.col("_net") != 0)
    return net.select(
        *columns,
        F.when(F.col("_net") > 0, F.lit("source_only")).otherwise(F.lit("lake_only")).alias("side"),
        F.abs("_net").cast("bigint").alias("copies"),
    )


class ExportVerificationError(RuntimeError):
    """Raised when a lake copy does not match its source on some partition."""
