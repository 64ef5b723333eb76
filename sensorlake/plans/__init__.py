"""The named jobs.  Each job is a function ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the deployment's tables as
``<name>.parquet``.  Jobs that write (lake copies, upserted tables, streaming
sinks) write under the session's shared checkpoint folder and return what the
written table holds.
"""
