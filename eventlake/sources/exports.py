"""Read Parquet exports of the feed, warehouse, lake and dead-letter queue from a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventlake.schemas import (
    KINDS,
    MESSAGE_SCHEMA,
    PACKED_LINES_SCHEMA,
    DLQ_MESSAGE_SCHEMA,
    EventKind,
)
from eventlake.session import spread
from eventlake.sources.files import read_parquet, stream_parquet
from eventlake.sources.messages import stream_messages


@dataclass(frozen=True)
class Exports:
    """Readers with explicit schemas. Data that needs parsing is repartitioned across all cores."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def feed(self) -> str:
        return self.path("bus_messages")

    def messages(self) -> DataFrame:
        return spread(read_parquet(self.spark, self.feed, MESSAGE_SCHEMA))

    def message_stream(self) -> DataFrame:
        return stream_messages(self.spark, self.feed)

    def table(self, kind: EventKind) -> DataFrame:
        return read_parquet(self.spark, self.path(kind.export), kind.schema)

    def tables(self) -> dict[EventKind, DataFrame]:
        return {kind: self.table(kind) for kind in KINDS}

    def table_stream(self, kind: EventKind) -> DataFrame:
        return stream_parquet(self.spark, self.path(kind.export), kind.schema)

    def dead_letters(self) -> DataFrame:
        return read_parquet(self.spark, self.path("dead_letters"), DLQ_MESSAGE_SCHEMA)

    def dead_letter_stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.path("dead_letters"), DLQ_MESSAGE_SCHEMA)

    def archive_lines(self) -> DataFrame:
        return spread(
            read_parquet(self.spark, self.path("archive_lines"), PACKED_LINES_SCHEMA)
        )

    def lake_lines(self) -> DataFrame:
        return spread(
            read_parquet(self.spark, self.path("lake_lines"), PACKED_LINES_SCHEMA)
        )
