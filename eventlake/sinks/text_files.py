"""Write text files with explicit file names, which Spark's text writer does not support."""

import posixpath
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.shipping import ship_library
from eventlake.sources.lines import index_name
from eventlake.storage import Location


def write_text_files(
    lines: DataFrame, folder: Location, label: Column | None = None
) -> list[str]:
    """Write each ``line`` to its ``file_name``; a file's lines must be contiguous in one partition.

    If an integer ``label`` is given, each file gets a sidecar index of the byte offsets where the
    label changes.

    Each task attempt writes to its own subfolder. Only the subfolder names of successful attempts
    are returned, so output from failed or duplicate speculative attempts is ignored.
    """
    indexed = label is not None

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = f"task-{TaskContext.get().taskAttemptId()}"
        attempt_folder = folder / attempt
        created_folders = set()
        for name, chunks in groupby(_contiguous_chunks(batches), itemgetter(0)):
            if (parent := posixpath.dirname(name)) not in created_folders:
                (attempt_folder / parent).create()
                created_folders.add(parent)
            index = []
            with attempt_folder.filesystem.open_output_stream(
                (attempt_folder / name).path
            ) as file:
                for _, chunk_label, data in chunks:
                    index.append((file.tell(), chunk_label))
                    file.write(data)
            if indexed:
                (attempt_folder / index_name(name)).write_json(index)
        if created_folders:
            yield pa.record_batch({"attempt": [attempt]})

    ship_library(lines.sparkSession)
    text = F.expr(r"binary(concat(line, '\n')) AS text")
    encoded = lines.select(
        "file_name", (label if indexed else F.lit(0)).alias("label"), text
    )
    return [
        row.attempt
        for row in encoded.mapInArrow(write_partition, "attempt string").collect()
    ]


def _contiguous_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, pa.Buffer]]:
    """Yield a zero-copy buffer slice for each run of lines with the same file name and label."""
    for names, labels, texts in (batch.columns for batch in batches if len(batch)):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(texts) + 1, offset=8 * texts.offset
        )
        changed = pc.or_(
            *(pc.not_equal(column[1:], column[:-1]) for column in (names, labels))
        )
        starts = np.append(0, np.flatnonzero(changed) + 1)
        slices = (
            data[a:b] for a, b in pairwise([*bounds[starts].tolist(), int(bounds[-1])])
        )
        yield from zip(
            names.take(starts).to_pylist(), labels.take(starts).to_pylist(), slices
        )
