"""Spark's own watermarked window aggregation over a stream of readings.

``watermarked_window_stream`` is the plain Structured Streaming form: an
event-time watermark (``withWatermark``) and a windowed ``groupBy`` in append
mode, so each window row is emitted once, after the watermark passes its end,
and its state is then dropped.  Spark advances the watermark between
micro-batches (the largest event time of earlier batches minus the delay), so
lateness is judged per micro-batch; ``EventTimeIngest`` judges it per record
in arrival order instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorlake.operators.windows import window_stats


def watermarked_window_stream(
    readings: DataFrame,
    length: str = "60 seconds",
    slide: str | None = "10 seconds",
    label: str = "sliding",
    delay: str = "5 seconds",
    time_col: str = "time",
) -> DataFrame:
    """Streaming window statistics in the aggregate layout, for ``outputMode("append")``."""
    return window_stats(readings.withWatermark(time_col, delay), length, slide, label, time_col=time_col)


def console_sink(rows: DataFrame, checkpoint: str, output_mode: str = "append", trigger: dict | None = None):
    """Print a streaming result to the console."""
    writer = rows.writeStream.format("console").option("truncate", "false").option("checkpointLocation", checkpoint)
    return writer.outputMode(output_mode).trigger(**(trigger or {"processingTime": "1 second"})).start()
