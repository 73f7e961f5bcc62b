"""Streaming ingestion jobs. Each job resumes after a restart without data loss or duplicates."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.times import to_utc
from eventlake.ingestion.delivery import (
    METADATA_COLUMNS,
    Outputs,
    deliver,
    prepare_for_sinks,
    add_ingestion_timestamp,
    unrouted_payload,
)
from eventlake.operators.conformance import conform_valid_events
from eventlake.operators.routing import (
    route_counts,
    route_messages,
    with_errors,
    with_event_time,
)
from eventlake.schemas import KINDS, RETENTION_DAYS, EventKind
from eventlake.session import cached
from eventlake.sinks.counters import RunMode
from eventlake.sinks.dead_letters import DeadLetters
from eventlake.sinks.lake import Lake, to_lake_line
from eventlake.sinks.warehouse import Warehouse
from eventlake.sources.messages import BatchLimits, stream_messages
from eventlake.streaming.runner import Runner

STREAM_FEED = "stream"
ROUTE_METRICS_NAME = "routes"


def ingest(
    messages: DataFrame,
    outputs: Outputs,
    runner: Runner,
    feed: str = STREAM_FEED,
    mode: RunMode = RunMode.STREAM,
) -> StreamingQuery:
    """Write each row to its table and the lake, or to the dead-letter sink, and record a receipt.

    Per-route counts for each micro-batch are logged and stored in the warehouse counters. They also
    appear as the observed metric ``routes`` in the batch's progress report.
    """
    warehouse = outputs.warehouse
    kinds = outputs.warehouse.kinds()
    events = prepare_for_sinks(add_ingestion_timestamp(messages), kinds).observe(
        ROUTE_METRICS_NAME, *route_counts()
    )
    audit_sinks = warehouse.receipts(feed).append, outputs.counter(feed, mode)
    return runner.start(
        events, partial(deliver, sinks=[*outputs.sinks(kinds).values(), *audit_sinks])
    )


def ingest_once(
    messages: DataFrame,
    outputs: Outputs,
    runner: Runner,
    mode: RunMode = RunMode.EXACTLY_ONCE,
) -> StreamingQuery:
    """Like ``ingest``, but deduplicate by message_id, skipping messages already delivered.

    The receipts serve as the deduplication state. A redelivery keeps its publish_time, so only
    receipts for those times are read. Duplicates can arrive arbitrarily late without growing any
    streaming state.
    """
    kinds = outputs.warehouse.kinds()
    receipts = outputs.warehouse.receipts(STREAM_FEED)
    sinks = [*outputs.sinks(kinds).values(), outputs.counter(STREAM_FEED, mode)]

    def deliver_new_messages(batch_df: DataFrame, load_id: str) -> None:
        # With the session's fixed partition count, task size would grow with the micro-batch.
        num_partitions = max(
            batch_df.rdd.getNumPartitions(),
            batch_df.sparkSession.sparkContext.defaultParallelism,
        )
        partitioned_df = batch_df.repartition(num_partitions, "message_id")
        with cached(partitioned_df.dropDuplicates(["message_id"])) as deduplicated_df:
            events = prepare_for_sinks(
                receipts.lacking(deduplicated_df, ["message_id"]), kinds
            )
            deliver(events, load_id, sinks, last=receipts.append)

    return runner.start(add_ingestion_timestamp(messages), deliver_new_messages)


def replay(
    spark: SparkSession,
    source: str,
    outputs: Outputs,
    runner: Runner,
    seek_time: datetime,
    now: datetime,
    retention: timedelta = timedelta(days=RETENTION_DAYS),
    increments: BatchLimits = BatchLimits(),
) -> StreamingQuery:
    """Replay retained messages published since ``seek_time``, skipping any already in ``outputs``."""
    if to_utc(seek_time) < to_utc(now) - retention:
        raise ValueError(
            f"cannot replay from {seek_time}: messages are retained for only {retention}"
        )
    retained = stream_messages(spark, source, seek_time, increments=increments)
    return ingest_once(retained, outputs, runner, RunMode.REPLAY)


def load_tables(
    messages: DataFrame,
    warehouse: Warehouse,
    runner: Runner,
    kinds: Sequence[EventKind] = KINDS,
    merge: bool = False,
) -> StreamingQuery:
    """Write only to the tables for ``kinds`` and to the quarantine.

    With ``merge``, an event is inserted only if its table has no row with the same key, which makes
    replays and resent events idempotent.
    """
    kinds = [warehouse.current(kind) for kind in kinds]
    events = conform_valid_events(add_ingestion_timestamp(messages), kinds).select(
        *METADATA_COLUMNS,
        "route",
        "bad_field",
        *[kind.route for kind in kinds],
        unrouted_payload(),
    )
    return runner.start(
        events, partial(deliver, sinks=warehouse.sinks(kinds, merge).values())
    )


def publish_dead_letters(
    messages: DataFrame, dead_letters: DeadLetters, runner: Runner
) -> StreamingQuery:
    """Write only to the dead-letter sink."""
    annotated_df = with_errors(route_messages(add_ingestion_timestamp(messages)))
    events = annotated_df.select(
        *METADATA_COLUMNS, "route", "error_type", "error_message", "data"
    )
    return runner.start(events, dead_letters.publish)


def archive_valid(messages: DataFrame, lake: Lake, runner: Runner) -> StreamingQuery:
    """Archive valid events to the lake without writing to any other sink."""
    events = with_event_time(route_messages(add_ingestion_timestamp(messages)))
    return runner.start(
        events.select("route", "event_time", to_lake_line()), lake.append
    )
