"""Read text files as lines, preserving their exact bytes.

Spark's built-in text reader skips file names that start with a dot or an underscore, and strips a
leading byte-order mark. This reader has tasks read byte ranges from any file they are given.
LF is the only line delimiter, and blank lines are preserved.
"""

import posixpath
from collections.abc import Iterator, Sequence
from io import BufferedReader
from math import ceil, inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.session import materialise
from eventlake.shipping import ship_library
from eventlake.storage import Location

SPLIT_BYTES = 32 << 20

_COMPRESSED = (".bz2", ".gz", ".lz4", ".zst")
_BATCH_BYTES = 4 << 20
_FILES_PER_TASK = 1000


def index_name(file_name: str) -> str:
    """Return the name of a file's hidden sidecar index, which maps start offsets to line labels."""
    folder, name = posixpath.split(file_name)
    return posixpath.join(folder, f".{name}.index")


def list_folders(
    spark: SparkSession, root: Location, exclude: Sequence[str] = ()
) -> list[str]:
    """Recursively list ``root`` (as ``""``) and its subfolders, skipping subtrees in ``exclude``.

    Executors list one level at a time, so only folder names are collected to the driver.
    """

    def list_subfolders(parents: list[str]) -> list[str]:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for parent in (
                parents[i] for batch in batches for i in batch[0].to_pylist()
            ):
                if names := (root / parent).folders():
                    yield pa.record_batch(
                        {"name": [posixpath.join(parent, n) for n in names]}
                    )

        rows = (
            _distributed_range(spark, len(parents))
            .mapInArrow(list_partition, "name string")
            .collect()
        )
        return [name for (name,) in rows if name not in exclude]

    folders, level = [], [""]
    while level:
        folders += level
        level = list_subfolders(level)
    return folders


def list_files(
    spark: SparkSession, root: Location, folders: Sequence[str]
) -> DataFrame:
    """List the files in ``folders`` under ``root``, non-recursively, on the executors.

    Return ``file_name`` (relative to ``root``), ``file_bytes`` and an ``indexed`` flag per file.
    """

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (folders[i] for batch in batches for i in batch[0].to_pylist()):
            if sizes := (root / folder).files(recursive=False):
                names = [posixpath.join(folder, name) for name in sizes]
                indexed = [index_name(name) in sizes for name in sizes]
                yield pa.record_batch(
                    {
                        "file_name": names,
                        "file_bytes": [*sizes.values()],
                        "indexed": indexed,
                    }
                )

    folder_ids = _distributed_range(spark, len(folders))
    return folder_ids.mapInArrow(
        list_partition, "file_name string, file_bytes long, indexed boolean"
    )


def read_lines(
    files: DataFrame,
    root: Location,
    split_bytes: int = SPLIT_BYTES,
    positions: bool = False,
) -> DataFrame:
    """Expand a file listing to one row per ``line``, with its ``label`` from the file's index.

    If ``positions`` is set, include each line's byte offset in the file as ``position``.
    """
    files = materialise(files)
    num_files, size = files.selectExpr(
        "count(*)", "coalesce(sum(file_bytes), 0)"
    ).first()
    starts = F.expr(f"explode(sequence(0, greatest(file_bytes - 1, 0), {split_bytes}))")
    splits = files.withColumn("start", starts).withColumn(
        "end", F.col("start") + split_bytes
    )
    return read_splits(
        splits, root, read_task_count(files.sparkSession, num_files, size), positions
    )


def read_task_count(spark: SparkSession, files: int, size: int) -> int:
    """Return the number of read tasks for the given file count and total size in bytes."""
    num_tasks = ceil(size / SPLIT_BYTES + files / _FILES_PER_TASK)
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def read_splits(
    splits: DataFrame, root: Location, num_tasks: int, positions: bool = False
) -> DataFrame:
    """Like ``read_lines``, but read the lines that begin in each byte range ``[start, end)``.

    ``splits`` may be a streaming DataFrame. A compressed file is read in full by its first split.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks, size = [], 0
            for chunk in _read_chunks(batch, root):
                chunks.append(chunk)
                if (size := size + len(chunk.data)) >= _BATCH_BYTES:
                    yield from _to_line_batches(batch, chunks)
                    chunks, size = [], 0
            yield from _to_line_batches(batch, chunks)

    ship_library(splits.sparkSession)
    line_schema = StructType.fromDDL("position long, label long, line binary")
    lines = splits.repartition(num_tasks).mapInArrow(
        read_partition, StructType([*splits.schema, *line_schema])
    )
    lines = lines.withColumn("line", F.col("line").cast("string")).drop(
        "start", "end", "indexed"
    )
    return lines if positions else lines.drop("position")


def _distributed_range(spark: SparkSession, count: int) -> DataFrame:
    """Ship this library to the executors and return ``range(count)`` partitioned across them."""
    ship_library(spark)
    return spark.range(
        0, count, 1, max(1, min(count, spark.sparkContext.defaultParallelism))
    )


class _Chunk(NamedTuple):
    """Complete lines from one split, starting at byte offset ``position`` in the file."""

    split: int
    position: int
    data: bytes
    index: list[list[int]] | None


def _read_chunks(splits: pa.RecordBatch, root: Location) -> Iterator[_Chunk]:
    columns = (
        splits[name].to_pylist() for name in ("file_name", "start", "end", "indexed")
    )
    for split_id, (name, position, end, indexed) in enumerate(zip(*columns)):
        open_file = root.filesystem.open_input_file
        if name.endswith(_COMPRESSED):
            if position:
                continue
            open_file = root.filesystem.open_input_stream
            end = inf
        index = (root / index_name(name)).read_json() if indexed else None
        with BufferedReader(open_file((root / name).path)) as source:
            if position:
                source.seek(position - 1)
                position += len(source.readline()) - 1
            while position < end and (
                data := source.read(min(end - position, _BATCH_BYTES))
            ):
                if not data.endswith(b"\n"):
                    data += source.readline().removesuffix(b"\n") + b"\n"
                yield _Chunk(split_id, position, data, index)
                position += len(data)


def _to_line_batches(
    splits: pa.RecordBatch, chunks: list[_Chunk]
) -> Iterator[pa.RecordBatch]:
    data = b"".join(chunk.data for chunk in chunks)
    bounds = np.append(
        0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    )
    offsets = bounds - np.arange(len(bounds))
    stripped_data = data.replace(b"\n", b"")
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(stripped_data),
    ]
    lines = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)

    chunk_starts = np.searchsorted(
        bounds, np.cumsum([0, *(len(chunk.data) for chunk in chunks)])
    )
    split_ids = np.repeat([chunk.split for chunk in chunks], np.diff(chunk_starts))
    offset_deltas = (
        np.array([chunk.position for chunk in chunks], np.int64)
        - bounds[chunk_starts[:-1]]
    )
    positions = bounds[:-1] + np.repeat(offset_deltas, np.diff(chunk_starts))
    labels = np.ma.masked_all(len(lines), np.int64)
    for chunk, start, end in zip(chunks, chunk_starts, chunk_starts[1:]):
        if chunk.index:
            label_offsets, values = np.array(chunk.index).T
            labels[start:end] = values[
                np.searchsorted(label_offsets, positions[start:end], "right") - 1
            ]
    # File-level columns are repeated per line, so cap the batch size in case lines are very short.
    for start in range(0, len(lines), 1 << 16):
        rows = slice(start, start + (1 << 16))
        batch = splits.take(split_ids[rows]).append_column(
            "position", pa.array(positions[rows])
        )
        yield batch.append_column("label", pa.array(labels[rows])).append_column(
            "line", lines[rows]
        )
