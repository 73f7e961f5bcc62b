"""Validate shop events and deliver them to the warehouse, the lake and the dead letters."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.times import epoch_micros
from eventlake.ingestion.backfill import backfill
from eventlake.ingestion.backlog import Backlog
from eventlake.ingestion.delivery import Outputs
from eventlake.ingestion.streams import ingest, ingest_once, replay
from eventlake.session import build_session
from eventlake.sinks.counters import CounterStore
from eventlake.sinks.dead_letters import open_dead_letters
from eventlake.sinks.lake import Lake
from eventlake.sinks.warehouse import Warehouse
from eventlake.sources.archives import Archive
from eventlake.sources.messages import BatchLimits, is_topic, stream_messages
from eventlake.storage import Location
from eventlake.streaming.runner import Runner

# Accepted values for boolean options (case-insensitive).
TRUE_VALUES = ("yes", "true", "t", "y", "1")
FALSE_VALUES = ("no", "false", "f", "n", "0")


def switch(text: str) -> bool:
    if text.lower() not in TRUE_VALUES + FALSE_VALUES:
        raise argparse.ArgumentTypeError(
            f"expected one of {', '.join(TRUE_VALUES + FALSE_VALUES)}"
        )
    return text.lower() in TRUE_VALUES


def positive(text: str) -> int:
    if int(text) <= 0:
        raise argparse.ArgumentTypeError("expected a positive number")
    return int(text)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=positive(text))


def parse_options(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, exiting with a usage message if they are invalid."""
    parser = argparse.ArgumentParser(prog="eventlake", description=__doc__)
    bool_kwargs = {
        "type": switch,
        "nargs": "?",
        "const": True,
        "default": False,
        "metavar": "YES/NO",
    }
    time_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}

    add = parser.add_argument_group("input and outputs").add_argument
    add(
        "--source",
        required=True,
        help="Parquet feed, kafka://SERVERS/TOPIC, or archive folder",
    )
    add("--lake", required=True, help="folder of the JSON Lines lake")
    add("--warehouse", required=True, help="folder of the typed tables")
    add(
        "--dead_letters",
        help="folder or topic (default: WAREHOUSE/dead_letters, or TOPIC-dlq)",
    )
    add(
        "--ledger",
        help="folder of counters shared by runs (default: WAREHOUSE/counters/FEED)",
    )
    add(
        "--window_size_seconds",
        type=seconds,
        default="60",
        help="of lake files (default: 60)",
    )

    add = parser.add_argument_group("the most that one increment takes").add_argument
    add(
        "--increment_bytes",
        type=positive,
        default=BatchLimits.file_bytes,
        help="from files",
    )
    add(
        "--increment_messages",
        type=positive,
        default=BatchLimits.messages,
        help="from a topic, and with --drain from files too",
    )

    add = parser.add_argument_group("backfill").add_argument
    add(
        "--is_backfill",
        **bool_kwargs,
        help="read text files below the source, then end",
    )
    add(
        "--path_pattern",
        default="data/*.json",
        help="the files to take (default: %(default)s)",
    )
    add(
        "--clock",
        **time_kwargs,
        help="time of events without a readable one (default: now)",
    )

    add = parser.add_argument_group("stream").add_argument
    add(
        "--checkpoint",
        help="folder of the saved progress (default: below the warehouse)",
    )
    add(
        "--trigger_seconds",
        type=seconds,
        help="keep running (default: end when caught up)",
    )
    add("--drop_redeliveries", **bool_kwargs, help="deliver each message_id only once")
    add(
        "--drain",
        **bool_kwargs,
        help="work off a backlog, reporting what still waits, then end",
    )
    add(
        "--replay_from",
        **time_kwargs,
        help="deliver what is missing from this publish time on",
    )
    options = parser.parse_args(argv)
    for option_name in (
        "is_backfill",
        "trigger_seconds",
        "drop_redeliveries",
        "replay_from",
    ):
        if options.drain and getattr(options, option_name):
            parser.error(f"--drain does not go with --{option_name}")
    return options


def launch(spark: SparkSession, options: argparse.Namespace) -> Outputs:
    """Run the job configured by ``options`` until it terminates, and return its outputs."""
    source = options.source
    warehouse_dir = Location.of(spark, options.warehouse)
    default_dlq = (
        f"{source}-dlq" if is_topic(source) else (warehouse_dir / "dead_letters").uri
    )
    outputs = Outputs(
        Warehouse(spark, warehouse_dir),
        Lake(spark, Location.of(spark, options.lake), options.window_size_seconds),
        open_dead_letters(spark, options.dead_letters or default_dlq),
        (
            CounterStore(spark, Location.of(spark, options.ledger))
            if options.ledger
            else None
        ),
    )
    backlog = Backlog(spark, source, _get_checkpoint_location(options, outputs))
    other_mode_runner = Runner(backlog.folder) if options.drain else backlog.runner
    if other_mode_runner.has_started and not options.is_backfill:
        raise ValueError(
            f"switching --drain on or off would repeat all of {backlog.folder.uri}"
        )
    if options.drain:
        backlog.drain(outputs, _get_batch_limits(options))
    else:
        _start_query(spark, options, outputs).awaitTermination()
    return outputs


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_options(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("eventlake").setLevel(logging.INFO)
    launch(build_session(), options)


def _start_query(
    spark: SparkSession, options: argparse.Namespace, outputs: Outputs
) -> StreamingQuery:
    if options.is_backfill:
        root = Location.of(spark, options.source)
        archive = Archive(spark, root, options.path_pattern, options.increment_bytes)
        return backfill(archive, outputs, options.clock)
    replay_from = options.replay_from
    limits = _get_batch_limits(options)
    runner = Runner(_get_checkpoint_location(options, outputs), options.trigger_seconds)
    if replay_from:
        now = datetime.now(timezone.utc)
        return replay(
            spark, options.source, outputs, runner, replay_from, now, increments=limits
        )
    ingest_fn = ingest_once if options.drop_redeliveries else ingest
    return ingest_fn(
        stream_messages(spark, options.source, increments=limits), outputs, runner
    )


def _get_checkpoint_location(options: argparse.Namespace, outputs: Outputs) -> Location:
    if options.checkpoint:
        return Location.of(outputs.warehouse.spark, options.checkpoint)
    replay_from = options.replay_from
    return outputs.warehouse.checkpoint(
        f"replay-{epoch_micros(replay_from)}" if replay_from else "stream"
    )


def _get_batch_limits(options: argparse.Namespace) -> BatchLimits:
    return BatchLimits(options.increment_bytes, options.increment_messages)
