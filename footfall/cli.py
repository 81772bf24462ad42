"""Command-line interface for the branch, exit and landing jobs and the predefined queries."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from footfall.functions.prices import parse_threshold
from footfall.operators.branches import BranchRule
from footfall.operators.exits import IDLE_SECONDS, TICK_SECONDS, ExitRule
from footfall.plans.catalogue import get_all_queries
from footfall.plans.inputs import get_batch_bytes
from footfall.session import build_session
from footfall.sinks.database import DEFAULT_WRITERS, DatabaseTables
from footfall.sinks.destination import Destination
from footfall.sinks.tables import ParquetTables, TableSink
from footfall.sinks.topics import KafkaTopics
from footfall.sources.schemas import MESSAGES_SCHEMA, RECORDS_SCHEMA
from footfall.sources.streams import (
    DEFAULT_RECORDS_PER_BATCH,
    INPUT_TOPIC,
    FolderSource,
    JsonLinesSource,
    KafkaSource,
    Source,
)
from footfall.streaming.branching import BranchJob
from footfall.streaming.exits import ExitJob
from footfall.streaming.job import StreamJob
from footfall.streaming.landing import ExactlyOnceLandingJob, LandingJob
from footfall.streaming.wall_clock import WallClockExitJob


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, exiting with an error before Spark starts if they are invalid."""
    job_parser = argparse.ArgumentParser(add_help=False)
    source_group = job_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", help="a growing folder of Parquet files, read from its oldest file"
    )
    source_group.add_argument(
        "--json-lines", help="the same for text files that hold one event per line"
    )
    source_group.add_argument(
        "--broker",
        help="Kafka servers to read from their newest offsets, and to write topics to",
    )
    job_parser.add_argument(
        "--output", required=True, help="the folder for topics, tables and quarantine"
    )
    job_parser.add_argument(
        "--checkpoint",
        required=True,
        help="where progress is kept; a used one resumes its run",
    )
    job_parser.add_argument(
        "--database",
        metavar="CATALOG.SCHEMA",
        help="land tables in this JDBC catalog instead",
    )
    job_parser.add_argument(
        "--writers",
        type=int,
        default=DEFAULT_WRITERS,
        help="the most connections to the database",
    )
    job_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="bound a micro-batch by its files and not by their size",
    )
    job_parser.add_argument(
        "--records-per-batch",
        type=int,
        default=DEFAULT_RECORDS_PER_BATCH,
        help="the bound for a broker",
    )
    job_parser.add_argument(
        "--kafka-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option of Spark's Kafka reader and writer, such as kafka.security.protocol=SSL",
    )
    job_parser.add_argument(
        "--drain", action="store_true", help="stop once the present input is processed"
    )

    parser = argparse.ArgumentParser(
        prog="footfall", description="Split, watch and land web-log event streams."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    branch_parser = subparsers.add_parser(
        "branch", parents=[job_parser], help="split the stream by price or gender"
    )
    branch_parser.add_argument("criterion", choices=["price", "gender"])
    branch_parser.add_argument(
        "--threshold", help="the least price of the upper branch"
    )

    exit_parser = subparsers.add_parser(
        "exit", parents=[job_parser], help="detect the users who have left"
    )
    exit_parser.add_argument("--idle-seconds", type=int, default=IDLE_SECONDS)
    exit_parser.add_argument("--tick-seconds", type=int, default=TICK_SECONDS)
    exit_parser.add_argument(
        "--clock",
        choices=["real", "arrival"],
        default="real",
        help="'arrival' can be replayed",
    )
    exit_parser.add_argument(
        "--zone", help="the time zone of the senders' clocks, if not UTC"
    )
    exit_parser.add_argument(
        "--disorder-seconds",
        type=int,
        default=0,
        help="the lag that the arrival clock allows",
    )

    for subparser in (branch_parser, exit_parser):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail at a bad record instead of going on",
        )

    land_parser = subparsers.add_parser(
        "land", parents=[job_parser], help="append enveloped topics to one table each"
    )
    land_parser.add_argument(
        "topics", help="a regular expression for the whole names of the topics"
    )
    land_parser.add_argument(
        "--exactly-once",
        action="store_true",
        help="land a redelivered message only once",
    )

    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )

    subparsers.add_parser("list", help="list the ready-made queries")

    args = parser.parse_args(argv)
    if args.command == "land" and args.json_lines:
        parser.error(
            "the messages to land must be read with their topic, from --input or --broker"
        )
    try:
        if args.command == "branch" and args.criterion == "price":
            parse_threshold(args.threshold)
        if args.command == "exit":
            args.rule = ExitRule(args.idle_seconds, args.tick_seconds)
    except ValueError as error:
        parser.error(str(error))
    return args


def build_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    """Build the streaming job for a ``branch``, ``exit`` or ``land`` command without starting it."""
    tables = _build_tables(spark, args)
    if args.command == "land":
        job_factory = ExactlyOnceLandingJob if args.exactly_once else LandingJob
        source = _build_source(spark, args, args.topics, MESSAGES_SCHEMA)
        quarantine_path = f"{args.output}/refused"
        return job_factory(
            spark,
            source,
            args.checkpoint,
            tables=tables,
            topics=args.topics,
            quarantine_path=quarantine_path,
        )

    source = _build_source(spark, args, INPUT_TOPIC, RECORDS_SCHEMA)
    destination = replace(
        Destination.in_folder(spark, args.output), tables=tables, strict=args.strict
    )
    if args.broker:
        destination = replace(
            destination, topics=KafkaTopics(args.broker, dict(args.kafka_option))
        )
    if args.command == "branch":
        rule = BranchRule.of(args.criterion, args.threshold)
        return BranchJob(
            spark, source, args.checkpoint, destination=destination, rule=rule
        )
    job_factory = (
        WallClockExitJob
        if args.clock == "real"
        else partial(ExitJob, disorder_seconds=args.disorder_seconds)
    )
    return job_factory(
        spark,
        source,
        args.checkpoint,
        destination=destination,
        rule=args.rule,
        zone=args.zone,
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a command that requires a SparkSession."""
    if args.command == "query":
        result_df = get_all_queries()[args.name](spark, args.data)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=60)
    elif args.drain:
        build_job(spark, args).drain()
    else:
        _run_until_signalled(build_job(spark, args))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with ``argv``, which defaults to the process arguments."""
    args = parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:<26}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    with build_session(f"footfall-{args.command}") as spark:
        run(spark, args)


def _parse_key_value(option: str) -> tuple[str, str]:
    key, separator, value = option.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("must be KEY=VALUE")
    return key, value


def _build_source(
    spark: SparkSession, args: argparse.Namespace, topics: str, schema: str
) -> Source:
    if args.broker:
        return KafkaSource(
            args.broker,
            topics,
            options=dict(args.kafka_option),
            records_per_batch=args.records_per_batch,
        )
    batch_limits = (
        args.files_per_batch,
        None if args.files_per_batch else get_batch_bytes(spark),
    )
    if args.json_lines:
        return JsonLinesSource(args.json_lines, schema, *batch_limits)
    return FolderSource(args.input, schema, *batch_limits)


def _build_tables(spark: SparkSession, args: argparse.Namespace) -> TableSink:
    if args.database:
        return DatabaseTables(spark, args.database, args.writers)
    return ParquetTables(spark, f"{args.output}/tables")


def _run_until_signalled(job: StreamJob) -> None:
    """Run the job until SIGINT or SIGTERM, then stop after the current micro-batch. Job failures propagate."""
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    with job.start():
        while not (stop_event.is_set() or job.query.awaitTermination(1)):
            pass
