"""Event-time streaming ingest: decode, store raw readings, window statistics.

One streaming query reads the topic and hands every micro-batch to
``EventTimeIngest.process`` (``foreachBatch``), which

1. decodes the batch once, strictly; refused records go to a quarantine
   table with their reason instead of failing the job;
2. appends every valid reading to the raw table, late ones included, one row
   per key (first arrival wins across and within batches);
3. computes the watermark each reading arrived under -- the greatest earlier
   event time minus the delay, carried from batch to batch -- and adds every
   reading to each of its windows that is still open; pairs the watermark
   dropped go to a late-data table;
4. merges the batch's partial window states into the open-window state,
   emits the windows the new watermark closes to the aggregates table
   (once each) and prints them;
5. writes the watermark as the last step, which commits the batch.

Every output is keyed by the micro-batch id, and each batch starts from the
state of the last committed one, so a batch repeated after a failure at any
step completes what is missing and adds no row twice.  At the end of a bounded
input the last windows stay open for the next run to continue;
``windows(include_open=True)`` lists them with their present values.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.stats import finish_state, merge_state, partial_state
from sensorlake.functions.timebuckets import MICROS_PER_SECOND
from sensorlake.functions import decode
from sensorlake.operators.messages import DECODED_COLUMNS, with_decoded
from sensorlake.operators.watermark import arrival_watermark, lateness_seconds, window_pairs
from sensorlake.schemas import AGGREGATE_COLUMNS, SERIES
from sensorlake.sinks.console import print_rows
from sensorlake.sinks.jdbc import JdbcTable
from sensorlake.sinks.keyed import AppendTable
from sensorlake.sinks.raw import RawReadingsTable, batch_folders, remove_folder, with_retries
from sensorlake.sources.tables import spread
from sensorlake.sources.topic import TopicSource
from sensorlake.streaming.topic_jobs import positions_once

log = logging.getLogger(__name__)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("device_id", T.IntegerType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("val_sum", T.DoubleType()),
        T.StructField("val_count", T.LongType()),
        T.StructField("val_min", T.DoubleType()),
        T.StructField("val_max", T.DoubleType()),
        T.StructField("rows", T.LongType()),
    ]
)
MARK_SCHEMA = T.StructType([T.StructField("max_micros", T.LongType()), T.StructField("checkpoint", T.StringType())])
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
QUARANTINE_COLUMNS = QUARANTINE_SCHEMA.names
LATE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("device_id", T.IntegerType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("lateness", T.DoubleType()),
    ]
)
LATE_COLUMNS = LATE_SCHEMA.names


class EventTimeIngest:
    """The job's tables under ``base_path``, which belongs to one streaming checkpoint.

    Closed windows also go to ``database``, if one is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        length_seconds: int = 60,
        slide_seconds: int = 10,
        label: str = "sliding",
        delay_seconds: float = 5.0,
        console: bool = True,
        raw_table: RawReadingsTable | None = None,
        retries: int = 5,
        database: JdbcTable | None = None,
    ):
        self.spark = spark
        self.base = base_path.rstrip("/")
        self.length = length_seconds
        self.slide = slide_seconds
        self.label = label
        self.delay = delay_seconds
        self.console = console
        self.database = database
        self.retries = retries
        self.raw = raw_table or RawReadingsTable(spark, f"{self.base}/raw_readings", retries)
        self.aggregates = AppendTable(spark, f"{self.base}/aggregates")
        self.quarantine = AppendTable(
            spark, f"{self.base}/quarantine", columns=QUARANTINE_COLUMNS, time_col="timestamp", schema=QUARANTINE_SCHEMA
        )
        self.late = AppendTable(spark, f"{self.base}/late_pairs", columns=LATE_COLUMNS, time_col="time", schema=LATE_SCHEMA)
        self.state_path = f"{self.base}/window_state"
        self.mark_path = f"{self.base}/watermark_state"
        self.checkpoint: str | None = None
        self._own_versions: list[int] = []

    # -- state ---------------------------------------------------------------
    def _last_committed(self) -> int | None:
        return max(map(int, batch_folders(self.spark, self.mark_path)), default=None)

    def _check_owner(self, batch_id: int, last: int) -> None:
        """Refuse a batch of another checkpoint: batch numbers say nothing across checkpoints."""
        owner = self.spark.read.schema(MARK_SCHEMA).parquet(f"{self.mark_path}/batch={last}").first()["checkpoint"]
        if batch_id < last or (owner and self.checkpoint and owner != self.checkpoint):
            raise ValueError(f"batch {batch_id} of {self.checkpoint} after batch {last}: {self.base} belongs to the checkpoint {owner}")

    def _load_state(self, batch_id: int | None) -> tuple[DataFrame, int | None]:
        """Open windows and greatest event time (epoch microseconds) after a committed batch."""
        if batch_id is None:
            return self.spark.createDataFrame([], STATE_SCHEMA), None
        state = self.spark.read.schema(STATE_SCHEMA).parquet(f"{self.state_path}/batch={batch_id}")
        mark = self.spark.read.schema(MARK_SCHEMA).parquet(f"{self.mark_path}/batch={batch_id}").first()
        return state, mark["max_micros"]

    def _commit(self, batch_id: int, max_micros: int | None) -> None:
        mark = self.spark.createDataFrame([(max_micros, self.checkpoint)], MARK_SCHEMA).coalesce(1)
        with_retries(lambda: mark.write.mode("overwrite").parquet(f"{self.mark_path}/batch={batch_id}"), self.retries)
        # Readers may still use the version before this one; older ones of this run can go.
        self._own_versions.append(batch_id)
        while len(self._own_versions) > 2:
            old = self._own_versions.pop(0)
            for path in (self.mark_path, self.state_path):
                remove_folder(self.spark, f"{path}/batch={old}")

    # -- one micro-batch -----------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        last = self._last_committed()
        if last is not None:
            self._check_owner(batch_id, last)
        if batch_id == last:
            log.info("batch %d already processed", batch_id)
            return
        refused_text = F.when(F.col("reason").isNotNull(), decode.lossy_text("value")).alias("value_text")
        decoded = with_decoded(spread(batch)).select(*DECODED_COLUMNS, refused_text, "reason")
        # Decoded once, before the concurrent writers below start reading it.
        decoded = decoded.persist()
        decoded.count()
        valid = decoded.where(F.col("reason").isNull()).select(*DECODED_COLUMNS)
        refused = decoded.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).dropDuplicates(["partition", "offset"])
        try:
            # The quarantine and the raw table do not depend on the window
            # state; they are written by concurrent Spark jobs.
            with ThreadPoolExecutor(max_workers=2) as pool:
                side = [
                    pool.submit(self.quarantine.write_batch, refused, batch_id),
                    pool.submit(self.raw.append_first_arrivals, valid, batch_id),
                ]
                max_micros = self._windows(valid, batch_id, last)
                for future in side:
                    future.result()
            self._commit(batch_id, max_micros)
        finally:
            decoded.unpersist()

    def _windows(self, valid: DataFrame, batch_id: int, last: int | None) -> int | None:
        """Write the batch's late pairs, closed windows and open-window state; returns the greatest event time."""
        state, prior_max = self._load_state(last)
        # Used three times below (late pairs, partial states, batch maximum).
        initial = None if prior_max is None else F.timestamp_micros(F.lit(prior_max))
        watermarked = arrival_watermark(valid, self.delay, initial_max=initial).persist()
        pairs = window_pairs(watermarked, self.length, self.slide)
        late = pairs.where(F.col("dropped")).select(*LATE_COLUMNS[:-1], lateness_seconds().alias("lateness"))
        # One row per (record, window): positions are already distinct.
        self.late.write_batch(late, batch_id, distinct=False)
        partials = pairs.where(~F.col("dropped")).groupBy("window_start", *SERIES).agg(*partial_state()).select(*STATE_SCHEMA.names)
        merged = state.unionByName(partials).groupBy("window_start", *SERIES).agg(*merge_state()).persist()
        try:
            batch_max = watermarked.agg(F.max(F.unix_micros("time"))).first()[0]
            max_micros = max((t for t in (prior_max, batch_max) if t is not None), default=None)
            closed, still_open = self._split(merged, max_micros)
            self._emit(closed, batch_id)
            with_retries(lambda: still_open.write.mode("overwrite").parquet(f"{self.state_path}/batch={batch_id}"), self.retries)
            return max_micros
        finally:
            merged.unpersist()
            watermarked.unpersist()

    def _split(self, merged: DataFrame, max_micros: int | None) -> tuple[DataFrame, DataFrame]:
        if max_micros is None:
            return merged.limit(0), merged
        end = F.unix_micros("window_start") + F.lit(self.length * MICROS_PER_SECOND)
        watermark = F.lit(max_micros - int(self.delay * MICROS_PER_SECOND))
        return merged.where(end <= watermark), merged.where(end > watermark)

    def _stats(self, state: DataFrame) -> DataFrame:
        return state.select("window_start", F.lit(self.label).alias("window_type"), *SERIES, *finish_state()).select(
            *AGGREGATE_COLUMNS
        )

    def _emit(self, closed: DataFrame, batch_id: int) -> None:
        # One row per window and series, from the merged state.
        self.aggregates.write_batch(self._stats(closed), batch_id, distinct=False)
        if self.database:
            self.database.upsert(self._stats(closed))
        if self.console:
            print_rows(self._stats(closed))

    # -- the streaming query -------------------------------------------------
    def start(self, source: TopicSource, checkpoint: str, trigger: dict | None = None):
        """Start the query.  A topic position that the source holds several times counts once, whatever batches its copies are in."""
        self.checkpoint = checkpoint.rstrip("/")
        writer = positions_once(self.spark, source, checkpoint).writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        writer = writer.trigger(**(trigger or {"processingTime": "1 second"}))
        return writer.start()

    def run_to_end(self, source: TopicSource, checkpoint: str) -> None:
        """Process everything available now and print the windows that stay open."""
        self.start(source, checkpoint, {"availableNow": True}).awaitTermination()
        if self.console:
            print_rows(self.open_windows())

    def open_windows(self) -> DataFrame:
        """Present values of the windows that the watermark has not closed yet."""
        return self._stats(self._load_state(self._last_committed())[0])

    def windows(self, include_open: bool = False) -> DataFrame:
        """The stored rows of closed windows, with ``include_open`` also those still open."""
        closed = self.aggregates.read()
        return closed.unionByName(self.open_windows()) if include_open else closed
