"""Line-level deletes for a folder of text files, such as the lake or an archive."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import cached, materialise
from eventlake.sinks.loads import METADATA_FOLDERS, WITHDRAWN, finish_swaps, swap_files
from eventlake.sinks.text_files import write_text_files
from eventlake.sources.lines import list_files, list_folders, read_lines
from eventlake.storage import Location, RemoveFn, unique_name

MAX_GROUP_FILES = 20_000
MAX_GROUP_BYTES = 64 << 30

_LINE_KEY = ["file_name", "position"]


@dataclass(frozen=True)
class TextFolder:
    """All files under ``root``, regardless of name, excluding indexes, checksums and load metadata."""

    spark: SparkSession
    root: Location
    group_files: int = MAX_GROUP_FILES

    @property
    def withdrawn(self) -> "TextFolder":
        """The quarantine folder: one subfolder per swap, with lines under their original file names."""
        return replace(self, root=self.root / WITHDRAWN)

    def read(self) -> DataFrame:
        """Return each ``line`` with its ``file_name`` and starting byte offset (``position``)."""
        return self._lines(self._listing())

    def drop_lines(
        self,
        find_matches: Callable[[DataFrame], DataFrame],
        remove: RemoveFn,
        quarantine: bool = False,
    ) -> DataFrame:
        """Delete the lines selected by ``find_matches`` and return its rows without the ``line`` column.

        Only files with matching lines are rewritten. They keep their name, line order and window
        index, and are deleted if no lines remain. Files are processed in bounded groups, each
        committed as a separate swap that the next run completes if interrupted.
        """
        finish_swaps(self.spark, self.root, remove)
        listing = materialise(self._listing())
        matches = materialise(find_matches(self._lines(listing)).drop("line"))
        matched_file_names = matches.select(
            F.col("file_name").alias("owner")
        ).distinct()
        affected_files = materialise(
            listing.join(matched_file_names, _data_file_name() == F.col("owner"))
        )
        num_files, total_bytes = affected_files.selectExpr(
            "count(*)", "coalesce(sum(file_bytes), 0)"
        ).first()
        num_groups = ceil(
            max(num_files / self.group_files, total_bytes / MAX_GROUP_BYTES)
        )
        for group_id in range(num_groups):
            in_group = (
                F.pmod(F.xxhash64(_data_file_name()), F.lit(num_groups)) == group_id
            )
            files = affected_files.filter(in_group)
            keys = matches.filter(in_group).select(_LINE_KEY).distinct()
            flagged_lines = self._lines(files).join(
                keys.withColumn("goes", F.lit(True)), _LINE_KEY, "left"
            )
            old_files = files.select("file_name", "indexed").collect()
            write_fn = partial(
                _write, flagged_lines, {row.indexed for row in old_files}, quarantine
            )
            file_names = [row.file_name for row in old_files]
            swap_files(
                self.spark, self.root, file_names, write_fn, remove, same_names=True
            )
        return matches

    def lines_of(self, names: DataFrame, join_key: Column) -> DataFrame:
        """Like ``read``, but open only files whose ``join_key`` is in the single-column ``names``."""
        matched_files = self._listing().join(
            names.toDF("wanted"), join_key == F.col("wanted"), "left_semi"
        )
        return self._lines(matched_files)

    def _listing(self) -> DataFrame:
        return list_files(
            self.spark, self.root, list_folders(self.spark, self.root, METADATA_FOLDERS)
        )

    def _lines(self, listing: DataFrame) -> DataFrame:
        data_files = listing.filter(_data_file_name() == F.col("file_name"))
        return read_lines(data_files, self.root, positions=True).select(
            *_LINE_KEY, "label", "line"
        )


def _data_file_name() -> Column:
    """Map index and checksum file names to their data file's name, leaving other names unchanged."""
    return F.regexp_replace("file_name", r"(^|/)\.([^/]+)\.(?:index|crc)\z", "$1$2")


def _write(
    flagged_lines: DataFrame, indexed: set[bool], quarantine: bool, folder: Location
) -> list[str]:
    quarantine_path = F.concat(F.lit(f"{WITHDRAWN}/{unique_name()}/"), "file_name")
    lines = (
        (flagged_lines if quarantine else flagged_lines.filter("goes IS NULL"))
        .withColumn(
            "file_name",
            F.when(F.col("goes"), quarantine_path).otherwise(F.col("file_name")),
        )
        .repartition("file_name")
    )

    def write_files(with_index: bool) -> list[str]:
        sorted_lines = lines.filter(
            F.col("label").isNotNull() == with_index
        ).sortWithinPartitions(_LINE_KEY)
        return write_text_files(
            sorted_lines, folder, F.col("label") if with_index else None
        )

    with cached(lines):
        return [
            attempt for with_index in indexed for attempt in write_files(with_index)
        ]
