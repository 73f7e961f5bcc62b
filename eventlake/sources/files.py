"""Batch and streaming Parquet readers."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from eventlake.session import configure
from eventlake.storage import Location

MAX_BYTES_PER_TRIGGER = 64 << 30
# Subfolder that holds a table's files as originally appended.
JOURNAL = "_journal"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return configure(spark).read.schema(schema).parquet(path)


def file_stream(spark: SparkSession, schema: StructType | str) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark skips those over a week old."""
    return configure(spark).readStream.schema(schema).option("maxFileAge", "3650000d")


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_increment: int | None = None,
    max_batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream a folder of Parquet files, or a single file, in bounded micro-batches.

    If a table has a journal, stream that instead so that rewritten rows are not emitted twice.
    """
    reader = file_stream(spark, schema).option("recursiveFileLookup", True)
    if files_per_increment:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    else:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    source = Location.of(spark, path)
    if not source.is_file():
        journal = source / JOURNAL
        return reader.parquet(journal.uri if journal.exists() else source.uri)
    # The file source only accepts folders and globs, so match a single file with a glob.
    folder, name = posixpath.split(source.uri)
    return reader.parquet(f"{folder}/{{{name}}}")
