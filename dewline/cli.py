"""Command-line interface. An option `--some-name` can also be set via DEWLINE_SOME_NAME."""

import argparse
import json
import logging
import os
import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline import catalog, schemas
from dewline.failures import SPARK_ERRORS, extract_root_cause
from dewline.plans.outputs import consume_aggregates
from dewline.session import build_session
from dewline.sources.lines import print_lines
from dewline.sources.tables import Tables
from dewline.sources.topics import FolderTopic, KafkaTopic, Topic
from dewline.sources.type_stores import (
    STANDARD_TYPES,
    DatabaseTypeStore,
    FolderTypeStore,
    TypeStore,
)
from dewline.streaming import runner
from dewline.streaming.event_windows import WATERMARK_SECONDS
from dewline.streaming.publisher import Publisher
from dewline.streaming.window_job import JobSettings, WindowJob

log = logging.getLogger(__name__)

_TOPIC_HELP = "kafka://host:port/topic, or a folder"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dewline").setLevel(logging.INFO)
    try:
        options.command(build_session(options.master), options)
    except (ConnectionError, ValueError) as error:
        log.error("%s", error)
        return 1
    except SPARK_ERRORS as error:
        log.error("%s", extract_root_cause(error), exc_info=options.verbose)
        return 1
    return 0


def topic(address: str) -> Topic:
    """Parse a Kafka URL or folder path into a topic."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise argparse.ArgumentTypeError(f"expected {_TOPIC_HELP}, got {address!r}")
    return KafkaTopic(servers, name)


def _run_window_job(spark: SparkSession, options: argparse.Namespace) -> None:
    readings = None
    if options.with_publisher:
        if not options.data_dir:
            raise ValueError(
                "--with-publisher needs --data-dir, whose readings it publishes"
            )
        readings = Tables(spark, options.data_dir).reading_stream()
    initial_types, type_loads = _get_types_and_loads(spark, options)
    settings = JobSettings(
        source=_configure_topic(options.input, options),
        output=_configure_topic(options.output, options),
        types=_create_type_store(spark, options),
        folder=options.folder,
        initial_types=initial_types,
        type_loads=type_loads,
        publish=readings,
        window_minutes=options.window_minutes,
        watermark_seconds=options.watermark_seconds,
        start=options.start,
        trigger_seconds=options.trigger_seconds,
        strict=options.strict,
        console=not options.quiet,
        one_delivery=options.one_delivery,
        delivery_limit=options.delivery_limit,
        stop_deadline_seconds=options.stop_deadline_seconds,
    )
    with _stop_on_signal() as stop_event:
        WindowJob(spark, settings).run(stop_event, until_idle=options.once)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = Tables(spark, options.data_dir)
    destination = _configure_topic(options.input, options)
    folder = f"{options.folder}/publisher"
    publisher = Publisher(
        tables.reading_stream(), destination, tables.device_types(), folder
    )
    with _stop_on_signal() as stop_event, runner.stopping(publisher.query):
        runner.await_idle(publisher.query, stop_event)
    if error := publisher.query.exception():
        raise error
    publisher.report()


def _consume(spark: SparkSession, options: argparse.Namespace) -> None:
    source = _configure_topic(options.output, options)
    source.require_reachable(spark)
    aggregates = consume_aggregates(source.read(spark))
    if options.save:
        aggregates.write.parquet(options.save)
    else:
        sorted_df = aggregates.orderBy(*schemas.WINDOW_KEY)
        print_lines(sorted_df.select(F.to_json(F.struct("*")).alias("line")))


def _configure_topic(base_topic: Topic, options: argparse.Namespace) -> Topic:
    if isinstance(base_topic, FolderTopic):
        return replace(base_topic, max_batch_bytes=options.max_batch_bytes)
    limit = options.max_batch_messages or base_topic.max_batch_messages
    return replace(base_topic, options=options.kafka_options, max_batch_messages=limit)


def _run_batch_job(spark: SparkSession, options: argparse.Namespace) -> None:
    result = catalog.discover_jobs()[options.name](
        spark, options.data_dir, **options.settings
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _create_type_store(spark: SparkSession, options: argparse.Namespace) -> TypeStore:
    if not options.types.startswith("jdbc:"):
        return FolderTypeStore(spark, options.types)
    # Read the password from the environment; a CLI option would expose it in the process list.
    password = os.environ.get("DEWLINE_DB_PASSWORD")
    return DatabaseTypeStore(
        spark, options.types, options.db_user, password, options.db_table
    )


def _get_types_and_loads(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return initial device types and loads from the standard types or data directory, if set."""
    if options.standard_types:
        types_df = spark.createDataFrame(
            list(STANDARD_TYPES.items()), schemas.DEVICE_TYPE_SCHEMA
        )
        load_df = types_df.withColumns(
            {"load_id": F.lit(0), "loaded_at": F.current_timestamp()}
        )
        return types_df, load_df
    if options.data_dir:
        tables = Tables(spark, options.data_dir)
        return tables.device_types(), tables.type_loads()
    return None, None


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    stop_event = threading.Event()
    signals = signal.SIGINT, signal.SIGTERM
    old_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in old_handlers.items():
            signal.signal(signum, handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dewline", description=__doc__)
    _add_option(
        parser, "master", "Spark master, unless spark-submit sets it", default=None
    )
    _add_option(
        parser,
        "kafka-options",
        "connector options, as JSON",
        type=json.loads,
        default="{}",
    )
    _add_option(
        parser,
        "max-batch-messages",
        "limit of a batch from Kafka",
        type=int,
        default=None,
    )
    _add_option(
        parser,
        "max-batch-bytes",
        "limit of a batch from a folder",
        type=int,
        default=None,
    )
    parser.add_argument(
        "--verbose", action="store_true", help="show the trace of a failure"
    )
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser("run", help="aggregate the input topic until stopped")
    run.set_defaults(command=_run_window_job)
    _add_option(run, "input", _TOPIC_HELP, type=topic)
    _add_option(run, "output", _TOPIC_HELP, type=topic)
    _add_option(run, "types", "JDBC URL or folder of the device types")
    _add_option(run, "folder", "shared folder for the job's progress and stored output")
    _add_option(
        run,
        "data-dir",
        "tables with types and loads to apply at the start",
        default=None,
    )
    _add_option(
        run,
        "db-user",
        "database user; the password is DEWLINE_DB_PASSWORD",
        default=None,
    )
    _add_option(run, "db-table", "database table of the types", default="device_types")
    _add_option(run, "window-minutes", "window length", type=int, default=1)
    _add_option(
        run,
        "watermark-seconds",
        "wait for stragglers",
        type=int,
        default=WATERMARK_SECONDS,
    )
    _add_option(
        run, "trigger-seconds", "time between micro-batches", type=float, default=1
    )
    _add_option(
        run, "start", "where a first run begins: latest or earliest", default="latest"
    )
    _add_option(
        run,
        "delivery-limit",
        "read so many at a time, in arrival order",
        type=int,
        default=None,
    )
    _add_option(
        run,
        "stop-deadline-seconds",
        "cut a batch short at a stop",
        type=float,
        default=None,
    )
    run.add_argument(
        "--one-delivery", action="store_true", help="read all that waits at once"
    )
    run.add_argument(
        "--standard-types", action="store_true", help="upsert the five standard types"
    )
    run.add_argument(
        "--with-publisher", action="store_true", help="also publish the readings"
    )
    run.add_argument("--once", action="store_true", help="stop when nothing is waiting")
    run.add_argument("--strict", action="store_true", help="fail on an unfit field")
    run.add_argument(
        "--quiet", action="store_true", help="do not print the report lines"
    )

    publish = commands.add_parser(
        "publish", help="send readings not yet sent to the input topic"
    )
    publish.set_defaults(command=_publish)
    _add_option(publish, "input", _TOPIC_HELP, type=topic)
    _add_option(publish, "data-dir", "folder of the input tables")
    _add_option(publish, "folder", "shared folder for the publisher's progress")

    consume = commands.add_parser(
        "consume", help="print the output topic from its beginning"
    )
    consume.set_defaults(command=_consume)
    _add_option(consume, "output", _TOPIC_HELP, type=topic)
    _add_option(
        consume,
        "save",
        "new Parquet folder for the rows, instead of printing",
        default=None,
    )

    job = commands.add_parser("job", help="run a job over the input tables")
    job.set_defaults(command=_run_batch_job)
    job.add_argument(
        "name",
        choices=catalog.discover_jobs(),
        metavar="name",
        help="one of: %(choices)s",
    )
    _add_option(job, "data-dir", "folder of the input tables")
    _add_option(
        job,
        "settings",
        "the job's keyword arguments, as JSON",
        type=json.loads,
        default="{}",
    )
    _add_option(
        job,
        "save",
        "new Parquet folder for the result; else its start is shown",
        default=None,
    )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, help_text: str, **kwargs
) -> None:
    """Add an option, required unless it has a default or its environment variable is set."""
    env_var = f"DEWLINE_{name.upper().replace('-', '_')}"
    if env_var in os.environ:
        kwargs["default"] = os.environ[env_var]
    parser.add_argument(
        f"--{name}", help=help_text, required="default" not in kwargs, **kwargs
    )
