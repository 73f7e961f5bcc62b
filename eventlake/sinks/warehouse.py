"""Warehouse sink: one typed table per event kind, plus a quarantine for nonconforming events."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.conformance import is_nonconforming, to_table_rows
from eventlake.operators.routing import table_name
from eventlake.schemas import (
    INGESTION_TIME,
    KINDS,
    RECEIPT_SCHEMA,
    REJECT_SCHEMA,
    EventKind,
)
from eventlake.session import run_in_parallel
from eventlake.sinks.counters import CounterStore
from eventlake.sinks.tables import DayTable
from eventlake.storage import Location

# Called with a load's conformed events and its load ID; writes the events routed to this sink.
Sink = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Warehouse:
    """A set of tables under one folder. Multiple ingestion jobs may append to them."""

    spark: SparkSession
    folder: Location

    def table(self, kind: EventKind) -> DayTable:
        folder = self.folder / kind.table
        layout = kind.time_field, kind.day_column, kind.cluster_by
        return DayTable(self.spark, folder, kind.schema, *layout, followed=True)

    def current(self, kind: EventKind) -> EventKind:
        """Return ``kind`` with its table's current schema, including any added columns."""
        return replace(kind, schema=self.table(kind).schema)

    def kinds(self) -> list[EventKind]:
        """Return all event kinds with their current table schemas."""
        return [self.current(kind) for kind in KINDS]

    @property
    def rejects(self) -> DayTable:
        """The quarantine table, partitioned by ingestion date."""
        folder = self.folder / "rejects"
        cluster_by = ("table_name", "bad_field")
        return DayTable(
            self.spark, folder, REJECT_SCHEMA, INGESTION_TIME, cluster_by=cluster_by
        )

    def receipts(self, feed: str) -> DayTable:
        """Return the audit table that records the outcome of each message from ``feed``."""
        folder = self.folder / "receipts" / feed
        cluster_by = ("publish_time",)
        return DayTable(
            self.spark, folder, RECEIPT_SCHEMA, "publish_time", cluster_by=cluster_by
        )

    def counters(self, feed: str) -> CounterStore:
        """Return the store of message counts per micro-batch and route for ``feed``."""
        return CounterStore(self.spark, self.folder / "counters" / feed)

    def checkpoint(self, job: str) -> Location:
        """Return the default checkpoint location for a job that writes to this warehouse."""
        return self.folder / "_checkpoints" / job

    def import_tables(self, tables: Mapping[EventKind, DataFrame]) -> "Warehouse":
        """Import existing tables without modifying their rows. Repeated imports are no-ops."""

        def import_table(kind: EventKind) -> None:
            self.table(kind).append(tables[kind], "import")

        run_in_parallel(self.spark, import_table, tables)
        return self

    def sinks(
        self, kinds: Sequence[EventKind] = KINDS, merge: bool = False
    ) -> dict[str, Sink]:
        """Return the table and quarantine sinks. With ``merge``, tables only get missing rows."""
        write = self._merge if merge else self._append
        return {kind.table: partial(write, kind) for kind in kinds} | {
            "rejects": self.quarantine
        }

    def quarantine(self, events: DataFrame, load_id: str | None = None) -> None:
        """Store valid events that violate their table schema, with raw data and failing field."""
        columns = {"table_name": table_name(), "raw_data": F.col("data").cast("string")}
        self.rejects.append(
            events.filter(is_nonconforming()).withColumns(columns), load_id
        )

    def _append(self, kind: EventKind, events: DataFrame, load_id: str) -> None:
        self.table(kind).append(to_table_rows(events, kind), load_id)

    def _merge(self, kind: EventKind, events: DataFrame, load_id: str) -> None:
        self.table(kind).insert_missing(
            to_table_rows(events, kind), kind.identity, load_id
        )
