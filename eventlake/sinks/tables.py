"""Append-only tables, partitioned by UTC day and sorted by their clustering columns."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial
from math import inf
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from eventlake.functions.times import timestamp_lit
from eventlake.operators.spans import TimeSpans
from eventlake.session import cached, configure
from eventlake.sinks.loads import WITHDRAWN, append_idempotent, finish_swaps, swap_files
from eventlake.sources.files import JOURNAL, stream_parquet
from eventlake.storage import Location, RemoveFn, unique_name

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

# Rewrites batch whole partitions until they reach this many files, then swap the batch.
FILES_PER_SWAP = 2000

_SCHEMAS = "_schemas"
_FILE = "_file"


@dataclass(frozen=True)
class DayTable:
    """A table of ``DAY_COLUMN=YYYY-MM-DD`` partitions, readable by any Parquet or JSON reader.

    If ``followed`` is set, the table also keeps a journal: a copy of each appended file that is
    never rewritten. Streaming queries read the journal so that they see each row exactly once.
    """

    spark: SparkSession
    folder: Location
    declared: StructType
    time_field: str
    day_column: str = "day"
    cluster_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    followed: bool = False

    @property
    def journal(self) -> "DayTable":
        """The journal of appended files. Partitions no stream still needs can be expired early."""
        return replace(
            self, folder=self.folder / JOURNAL, declared=self.schema, followed=False
        )

    @property
    def withdrawn(self) -> "DayTable":
        """The quarantine table for rows removed by ``withdraw``."""
        return replace(
            self, folder=self.folder / WITHDRAWN, declared=self.schema, followed=False
        )

    @property
    def schema(self) -> StructType:
        """The latest stored schema, or the declared schema if the table doesn't exist yet."""
        versions = (self.folder / _SCHEMAS).children()
        if not versions:
            return self.declared
        return StructType.fromJson((self.folder / _SCHEMAS / versions[-1]).read_json())

    def create(self) -> None:
        """Create the table with the declared schema if it doesn't exist."""
        if not (self.folder / _SCHEMAS).children():
            if self.followed:
                self.journal.folder.create()
            self._store_schema(self.declared)

    def evolve(self, schema: StructType) -> None:
        """Evolve the schema without rewriting data. Added fields are null for existing rows."""
        if schema != self.schema:
            self._store_schema(schema)

    def read(self) -> DataFrame:
        """Read all rows with the partition column. The result is empty before the first append."""
        return self._reader().load(self.folder.create().uri)

    def read_refreshable(self) -> DataFrame:
        """Like ``read``, but for a view that is refreshed as the table grows.

        Spark fixes a view's partition columns during initial partition discovery, so a table with
        no partitions gets a placeholder partition containing an empty file.
        """
        if not self.partitions():
            self.create()
            empty_df = self.spark.createDataFrame([], self.schema).coalesce(1)
            placeholder_partition = self.folder / f"{self.day_column}=1970-01-01"
            empty_df.write.format(self.file_format).mode("append").save(
                placeholder_partition.uri
            )
        return self.read()

    def follow(self) -> DataFrame:
        """Return a streaming DataFrame of the rows as originally appended."""
        self.create()
        if not self.journal.folder.exists():
            raise ValueError(f"{self.folder.uri} was created without a journal")
        return stream_parquet(self.spark, self.folder.uri, self.schema)

    def scan(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        strict: bool = True,
    ) -> DataFrame:
        """Read the rows in ``[start, end)`` using partition pruning.

        Strict mode requires at least one bound, to prevent a full table scan.
        """
        if strict and start is None and end is None:
            raise ValueError(
                f"a scan of {self.folder.uri} needs a bound on {self.time_field}"
            )
        df = self.read()
        time = F.col(self.time_field)
        day = F.col(self.day_column)
        if start is not None:
            df = df.filter(
                (time >= timestamp_lit(start))
                & (day >= F.to_date(timestamp_lit(start)))
            )
        if end is not None:
            end_inclusive = timestamp_lit(end - timedelta(microseconds=1))
            df = df.filter((time <= end_inclusive) & (day <= F.to_date(end_inclusive)))
        return df

    def during(self, spans: TimeSpans) -> DataFrame:
        """Read the rows within ``spans``, pruning partitions and skipping files where possible."""
        return self.read().filter(
            spans.hold(self.day_column, "date") & spans.hold(self.time_field)
        )

    def partitions(self, before: date | None = None) -> dict[str, Location]:
        """Map each day to its partition folder, optionally only for days ``before`` a date."""
        prefix = f"{self.day_column}="
        days = [
            name[len(prefix) :]
            for name in self.folder.children()
            if name.startswith(prefix)
        ]
        if before is not None:
            # ISO dates sort lexicographically, except years beyond 9999, which start with "+".
            days = [day for day in days if day < before.isoformat() and day[0] != "+"]
        return {day: self.folder / f"{prefix}{day}" for day in days}

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``, formatted as in ``partitions``."""
        days_df = df.select(F.col(self.day_column).cast("string")).distinct()
        return sorted(day for (day,) in days_df.collect())

    def data_files(self, partition: Location) -> dict[str, int]:
        """Return the name and size of each data file in a partition."""
        files = partition.files().items()
        return {
            name: size for name, size in files if name.endswith(f".{self.file_format}")
        }

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append rows, creating the table if needed. Idempotent per ``load``."""
        self.create()
        append_idempotent(
            self.spark, self.folder, load or unique_name(), partial(self._write, df)
        )

    def lacking(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose ``key`` isn't in the table. Equal keys must have equal timestamps.

        Only keys stored around those timestamps are read. They are first semi-joined to the
        incoming keys, so that Spark can broadcast a small batch instead of shuffling the table.
        """
        key = list(key)
        if not self.partitions():
            return df
        stored_keys_df = self.during(TimeSpans.covering(df, self.time_field)).select(
            key
        )
        matched_keys_df = stored_keys_df.join(
            df.select(key), key, "left_semi"
        ).distinct()
        return df.join(matched_keys_df, key, "left_anti")

    def insert_missing(
        self, df: DataFrame, key: Sequence[str], load: str | None = None
    ) -> None:
        """Deduplicate ``df`` by ``key`` and append the rows whose key isn't in the table yet."""
        with cached(df.dropDuplicates(list(key))) as deduplicated_df:
            self.append(self.lacking(deduplicated_df, key), load)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        remove: RemoveFn,
        days: Sequence[str] | None = None,
        smaller_than: float = inf,
    ) -> None:
        """Rewrite data files with ``transform``, optionally filtered by day and file size.

        Partitions are processed in batches, one swap each, so an interruption loses no data and
        little progress. Files appended concurrently by other jobs are neither read nor removed.
        """
        self.finish_rewrites(remove)
        for old_files in self._file_groups(days, smaller_than):
            df = transform(self._rows_of(old_files))
            swap_files(
                self.spark, self.folder, old_files, partial(self._write, df), remove
            )

    def rewrite_each_file(
        self,
        transform: Callable[[DataFrame], DataFrame],
        remove: RemoveFn,
        days: Sequence[str],
    ) -> None:
        """Like ``rewrite``, but preserve each row's file name.

        ``transform`` may drop rows and change values, but must keep all columns and each row's day.
        """
        self.finish_rewrites(remove)
        for old_files in self._file_groups(days, inf):
            df = self._rows_of(old_files).withColumn(
                _FILE, F.col("_metadata.file_name")
            )
            write = partial(self._write_named, transform(df))
            swap_files(
                self.spark, self.folder, old_files, write, remove, same_names=True
            )

    def withdraw(
        self, condition: Column, remove: RemoveFn, days: Sequence[str]
    ) -> None:
        """Move the rows in ``days`` that match ``condition`` to the ``withdrawn`` table."""

        def write(df: DataFrame, folder: Location) -> None:
            self._write(df.filter(~condition.eqNullSafe(True)), folder)
            self._write(df.filter(condition), folder / WITHDRAWN)

        self.finish_rewrites(remove)
        for old_files in self._file_groups(days, inf):
            swap_files(
                self.spark,
                self.folder,
                old_files,
                partial(write, self._rows_of(old_files)),
                remove,
            )

    def finish_rewrites(self, remove: RemoveFn) -> None:
        """Complete any swaps left by an interrupted rewrite."""
        finish_swaps(self.spark, self.folder, remove)

    def _file_groups(
        self, days: Sequence[str] | None, smaller_than: float
    ) -> Iterator[list[str]]:
        group = []
        for day, partition in self.partitions().items():
            if days is None or day in days:
                sizes = partition.files()
                for name, size in sizes.items():
                    if name.endswith(f".{self.file_format}") and size < smaller_than:
                        file_and_checksum = sizes.keys() & {name, f".{name}.crc"}
                        group += [
                            f"{self.day_column}={day}/{file}"
                            for file in file_and_checksum
                        ]
            if len(group) >= FILES_PER_SWAP:
                yield group
                group = []
        if group:
            yield group

    def _rows_of(self, files: Sequence[str]) -> DataFrame:
        paths = [
            (self.folder / name).uri
            for name in files
            if name.endswith(self.file_format)
        ]
        return self._reader().option("basePath", self.folder.uri).load(paths)

    def _store_schema(self, schema: StructType) -> None:
        version = len((self.folder / _SCHEMAS).children()) + 1
        (self.folder / _SCHEMAS / f"{version:06d}.json").write_json(schema.jsonValue())

    def _reader(self) -> DataFrameReader:
        schema = StructType([*self.schema, StructField(self.day_column, DateType())])
        return configure(self.spark).read.format(self.file_format).schema(schema)

    def _write(self, df: DataFrame, folder: Location) -> None:
        # A job that started before a column was added keeps writing without that column.
        available_columns = {*self.declared.names, *df.columns}
        columns = [name for name in self.schema.names if name in available_columns]
        # Rebalance to coalesce small partitions and split large ones, avoiding skew by day or key.
        output_df = df.select(
            *columns, F.to_date(self.time_field).alias(self.day_column)
        )
        self._save(
            output_df.hint("rebalance", self.day_column), folder, self.day_column
        )

    def _write_named(self, df: DataFrame, folder: Location) -> list[str]:
        """Write each file to its own partition, then rename it, as Spark can't set file names."""
        temp_folder = folder / "written"
        output_folder = folder / "named"
        self._save(
            df.repartition(self.day_column, _FILE), temp_folder, self.day_column, _FILE
        )
        for part_file in self.data_files(temp_folder):
            day_partition, file_partition, _ = part_file.split("/")
            name = unquote(file_partition.removeprefix(f"{_FILE}="))
            (temp_folder / part_file).move_to(
                (output_folder / day_partition).create() / name
            )
        return ["named"]

    def _save(self, df: DataFrame, folder: Location, *partition_by: str) -> None:
        (
            df.sortWithinPartitions(*partition_by, *self.cluster_by)
            .write.format(self.file_format)
            .options(**(JSON_OPTIONS if self.file_format == "json" else {}))
            .partitionBy(*partition_by)
            .save(folder.uri)
        )
