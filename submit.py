"""Run a telemetry job with ``spark-submit submit.py JOB [options]``; ``--help`` lists the jobs.

Streaming jobs read a Kafka topic (``--broker``) or a folder of dumped records (``--dump``) and go on
until they are stopped; with ``--once`` they end with the input.  Restarted with the same
checkpoint they go on where they stopped.  Batch jobs read a stored table or, with ``--jdbc``, a database.

Files named by ``--storage`` and ``--jdbc-properties`` hold ``key=value`` lines, such as storage
keys or a database password, which have no place on a command line.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import encode
from sensorlake.plans.curation import export_curated
from sensorlake.plans.delivery import recover
from sensorlake.plans.storage import export_readings
from sensorlake.schemas import AGGREGATE_KEY, READING_SCHEMA
from sensorlake.session import build_session
from sensorlake.sinks.chunked import ChunkedTable
from sensorlake.sinks.jdbc import JdbcTable
from sensorlake.sinks.keyed import KeyedTable
from sensorlake.sinks.lake import configure_storage
from sensorlake.sinks.raw import RawReadingsTable
from sensorlake.sources.scan import jdbc_time_sliced
from sensorlake.sources.topic import TopicSource, kafka_topic, read_topic_batch
from sensorlake.streaming import topic_jobs
from sensorlake.streaming.alerts import SensorAlerts, sensor_baselines
from sensorlake.streaming.event_time import EventTimeIngest


def properties(path: str | None) -> dict[str, str]:
    """The ``key=value`` lines of a file; blank lines and those that start with # are skipped."""
    if not path:
        return {}
    with open(path, encoding="utf-8") as lines:
        pairs = [line.strip().split("=", 1) for line in lines if line.strip() and not line.startswith("#")]
    return {key.strip(): value.strip() for key, value in pairs}


def _topic(args: argparse.Namespace) -> TopicSource:
    if args.dump:
        return TopicSource("parquet", topic=args.topic, path=args.dump, options={"recursiveFileLookup": "true"})
    source = kafka_topic(args.broker, args.topic, starting=args.starting)
    source.max_records_per_batch = args.max_records
    return source


def _trigger(args: argparse.Namespace) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": args.every}


def _database(args: argparse.Namespace) -> JdbcTable | None:
    return JdbcTable(args.jdbc, args.jdbc_table, AGGREGATE_KEY, properties(args.jdbc_properties)) if args.jdbc else None


def _readings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.jdbc:
        return jdbc_time_sliced(spark, args.jdbc, args.jdbc_table, args.since, args.until, args.slices, properties=properties(args.jdbc_properties))
    return spark.read.format(args.format).load(args.source)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store raw readings and event-time window statistics of a topic."""
    job = EventTimeIngest(spark, args.tables, args.length, args.slide, args.label, database=_database(args))
    job.start(_topic(args), args.checkpoint, _trigger(args)).awaitTermination()


def arrival_stats(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the statistics of each minute of arrival up to date."""
    table = _database(args) or KeyedTable(spark, args.tables)
    topic_jobs.arrival_minute_upsert(spark, _topic(args), table, args.checkpoint, trigger=_trigger(args)).awaitTermination()


def append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the readings of a topic to the raw table."""
    topic_jobs.append_readings(spark, _topic(args), RawReadingsTable(spark, args.tables), args.checkpoint, _trigger(args)).awaitTermination()


def alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Raise alerts for readings far from their sensor's stored history."""
    baselines = sensor_baselines(spark.read.parquet(args.history), args.until).persist()
    SensorAlerts(spark, args.tables, baselines).start(_topic(args), args.checkpoint, _trigger(args)).awaitTermination()


def recover_refused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair refused topic messages and add them to the raw table."""
    recover(read_topic_batch(spark, _topic(args)), RawReadingsTable(spark, args.tables))


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the raw readings to the lake by date and verify the copy."""
    export_readings(spark, _readings(spark, args), args.target, fmt=args.format)


def curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write clean readings to the lake by date, and conflicting rows to a table beside it."""
    export_curated(_readings(spark, args), args.target, args.conflicts or f"{args.target.rstrip('/')}_conflicts", fmt=args.format)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send stored readings to a topic, keyed by device."""
    keyed = encode.assign_partitions(encode.encode_messages(_readings(spark, args)), args.partitions)
    if args.dump:
        encode.publish(keyed, args.topic, fmt="parquet", path=args.dump)
    else:
        encode.publish(keyed, args.topic, options={"kafka.bootstrap.servers": args.broker})


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the chunks of a chunked readings table that are too old."""
    ChunkedTable(spark, args.tables, READING_SCHEMA).expire(args.as_of, args.days)


def _parser() -> argparse.ArgumentParser:
    now = dt.datetime.now(dt.timezone.utc).isoformat()

    def group() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    common, topic, stream, tables, database, source, target = (group() for _ in range(7))
    common.add_argument("--storage", help="file with storage options")
    place = topic.add_mutually_exclusive_group(required=True)
    place.add_argument("--broker", help="Kafka servers, as host:port,...")
    place.add_argument("--dump", help="folder of dumped records")
    topic.add_argument("--topic", default="plant-telemetry")
    topic.add_argument("--starting", choices=["earliest", "latest"], default="earliest", help="where a new checkpoint starts in a Kafka topic")
    topic.add_argument("--max-records", type=int, help="most records that a micro-batch takes from Kafka")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--every", default="10 seconds", help="time between micro-batches")
    stream.add_argument("--once", action="store_true", help="end with the input")
    tables.add_argument("--tables", required=True, help="folder of the job's tables")
    database.add_argument("--jdbc", help="URL of a database")
    database.add_argument("--jdbc-table", help="table in the database")
    database.add_argument("--jdbc-properties", help="file with the database user, password and driver")
    source.add_argument("--source", help="folder of stored readings")
    source.add_argument("--format", default="parquet", help="format of the tables read and written, such as delta")
    source.add_argument("--since", default="2020-01-01", help="start of the time slices in which a database is read; older rows join the first")
    source.add_argument("--until", default=now, help="their end; newer rows join the last")
    source.add_argument("--slices", type=int, default=8)
    target.add_argument("--target", required=True, help="folder of the lake table")

    parser = argparse.ArgumentParser(prog="submit.py", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def job(name: str, run, *groups: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = jobs.add_parser(name, help=run.__doc__, description=run.__doc__, parents=[common, *groups])
        added.set_defaults(run=run)
        return added

    windows = job("ingest", ingest, topic, stream, tables, database)
    windows.add_argument("--length", type=int, default=60, help="seconds of a window")
    windows.add_argument("--slide", type=int, default=10, help="seconds between window starts")
    windows.add_argument("--label", default="sliding", help="window_type of the rows")
    job("arrival-stats", arrival_stats, topic, stream, tables, database)
    job("append", append, topic, stream, tables)
    history = job("alerts", alerts, topic, stream, tables)
    history.add_argument("--history", required=True, help="folder of stored readings")
    history.add_argument("--until", default=now, help="end of the history that counts")
    job("recover", recover_refused, topic, tables)
    job("export", export, source, database, target)
    job("curate", curate, source, database, target).add_argument("--conflicts", help="folder of the conflicting rows")
    job("publish", publish, topic, source, database).add_argument("--partitions", type=int, default=12)
    old = job("expire", expire, tables)
    old.add_argument("--as-of", default=now)
    old.add_argument("--days", type=int, default=90)
    return parser


def main(arguments: list[str] | None = None) -> None:
    args = _parser().parse_args(arguments)
    spark = build_session("sensorlake")
    configure_storage(spark, properties(args.storage))
    args.run(spark, args)


if __name__ == "__main__":
    main()
