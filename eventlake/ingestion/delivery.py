"""Message preparation and sink writes shared by streaming and file-based ingestion jobs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.times import MINUTE
from eventlake.operators.conformance import conform, is_storable
from eventlake.operators.routing import with_errors, with_event_time
from eventlake.schemas import INGESTION_TIME, ROUTES, EventKind
from eventlake.session import cached, run_in_parallel
from eventlake.sinks.counters import CounterStore, RunMode
from eventlake.sinks.dead_letters import DeadLetterFolder, DeadLetters
from eventlake.sinks.lake import Lake, to_lake_line
from eventlake.sinks.warehouse import Sink, Warehouse
from eventlake.storage import Location

METADATA_COLUMNS = ("message_id", "publish_time", "origin", INGESTION_TIME)


@dataclass(frozen=True)
class Outputs:
    """An ingestion job's three destinations, plus an optional counter store shared across jobs."""

    warehouse: Warehouse
    lake: Lake
    dead_letters: DeadLetters
    ledger: CounterStore | None = None

    @classmethod
    def below(
        cls, spark: SparkSession, root: Location, window: timedelta = MINUTE
    ) -> "Outputs":
        """Configure all three outputs as subdirectories of ``root``."""
        return cls(
            Warehouse(spark, root / "warehouse"),
            Lake(spark, root / "lake", window),
            DeadLetterFolder(spark, root / "dead_letters"),
        )

    def sinks(self, kinds: Sequence[EventKind]) -> dict[str, Sink]:
        """Return all sinks for prepared events, keyed by name."""
        other_sinks = {
            "lake": self.lake.append,
            "dead_letters": self.dead_letters.publish,
        }
        return self.warehouse.sinks(kinds) | other_sinks

    def counter(self, feed: str, mode: RunMode) -> Sink:
        """Return a sink recording batch counts in the ledger, or else the warehouse under ``feed``."""
        return partial((self.ledger or self.warehouse.counters(feed)).record, mode=mode)


def add_ingestion_timestamp(
    messages: DataFrame, now: Column | None = None
) -> DataFrame:
    """Add the ``ingestion_timestamp`` shared by all outputs.

    For streams this is the micro-batch timestamp, which Spark stores in the checkpoint. A
    micro-batch retried after a restart therefore gets the same timestamp.
    """
    now = F.current_timestamp() if now is None else now
    origin = F.col("producer").alias("origin")
    return messages.select(
        "message_id", "publish_time", origin, now.alias(INGESTION_TIME), "data"
    )


def prepare_for_sinks(
    timestamped_df: DataFrame, kinds: Sequence[EventKind]
) -> DataFrame:
    """Compute the columns for all sinks in one pass, keeping raw payloads only where stored."""
    return with_errors(with_event_time(conform(timestamped_df, kinds))).select(
        *METADATA_COLUMNS,
        *(
            "route",
            "bad_field",
            "event_time",
            "time_source",
            "error_type",
            "error_message",
        ),
        *ROUTES,
        to_lake_line(),
        unrouted_payload(),
    )


def unrouted_payload() -> Column:
    """Return the raw payload for messages not routed to a table; null otherwise."""
    return F.when(~is_storable(), F.col("data")).alias("data")


def deliver(
    events: DataFrame, load: str, sinks: Iterable[Sink], last: Sink | None = None
) -> None:
    """Cache ``events``, write them to all ``sinks`` in parallel, and then write them to ``last``.

    Sinks are idempotent per ``load`` ID, so an interrupted write can safely be retried.
    """
    with cached(events):
        run_in_parallel(events.sparkSession, lambda sink: sink(events, load), sinks)
        if last:
            last(events, load)
