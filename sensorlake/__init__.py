"""sensorlake: machine-telemetry analytics on Spark.

Decodes JSON sensor readings from a keyed topic, computes per-device and
per-sensor statistics over sliding and tumbling windows (event time with a
watermark, or arrival time), keeps readings and statistics in keyed,
time-chunked tables with retention, answers latest-value queries and exports
verified snapshots to a lake.  Everything is expressed with the DataFrame,
SQL and Structured Streaming APIs.

Layout:

* ``schemas``      -- record schemas, keys and column lists.
* ``functions``    -- column expressions (JSON decoding, time buckets, statistics).
* ``sources``      -- table, topic and JDBC readers.
* ``operators``    -- DataFrame -> DataFrame building blocks.
* ``sinks``        -- idempotent writers (append, upsert, lake overwrite, topic).
* ``streaming``    -- Structured Streaming jobs.
* ``plans``        -- the named jobs: each takes ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
