"""Helpers for running streaming jobs one micro-batch at a time."""

from pathlib import Path

import pyarrow.parquet as pq

from eventlake.sources.files import stream_parquet
from tests.support import TABLE_SCHEMAS, create_arrow_table


class IncrementalFileSource:
    """A Parquet streaming source where each added file becomes one micro-batch."""

    def __init__(self, spark, data_dir, table):
        self.spark, self.table = spark, table
        self.folder = Path(data_dir) / f"{table}.parquet"
        self.folder.mkdir()
        self.path = str(self.folder)

    def add(self, rows):
        temp_file = self.folder / ".draft"
        pq.write_table(create_arrow_table(self.table, rows), temp_file)
        temp_file.rename(
            self.folder / f"{len(list(self.folder.iterdir())):04d}.parquet"
        )

    def stream(self):
        return stream_parquet(
            self.spark, self.path, TABLE_SCHEMAS[self.table], files_per_increment=1
        )


def remove_last_commit(runner):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(runner.checkpoint.path) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
