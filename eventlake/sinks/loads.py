"""Commit protocol that adds files to a folder exactly once across job restarts.

A load is first written to a staging folder and committed with a small manifest. Only then do the
executors move its files into place. A retried load finds the manifest and just completes the moves.
This lets streaming and batch jobs share a folder, which Spark's streaming file sink doesn't allow.
"""

import posixpath
import zlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import SparkSession

from eventlake.shipping import ship_library
from eventlake.sources.files import JOURNAL
from eventlake.storage import Location, RemoveFn, Workspace, unique_name

# Writes files to the given folder. Returns the subfolders to publish, or None to publish all.
WriteFn = Callable[[Location], list[str] | None]

_STAGING = "_staging"
_LOADS = "_loads"
_SWAPS = "_swaps"
# Subfolder that holds a sink's quarantined data.
WITHDRAWN = "_withdrawn"
# Subfolders that are not part of a sink's live data.
METADATA_FOLDERS = (_STAGING, _LOADS, _SWAPS, WITHDRAWN)

_JOB_MARKERS = ("_SUCCESS", "._SUCCESS.crc")
_FILE_THREADS = 32
_CORES_PER_PUBLISHER = 8


def append_idempotent(
    spark: SparkSession, target: Location, load_id: str, write: WriteFn
) -> None:
    """Append the files produced by ``write`` to ``target``, exactly once per ``load_id``.

    If the target has a journal, each file is also copied there.
    """
    manifest_file = target / _LOADS / f"{load_id}.json"
    journal = target / JOURNAL if (target / JOURNAL).exists() else None
    staging = (
        None
        if manifest_file.exists()
        else _stage_and_commit(target, manifest_file, write)
    )
    _publish(spark, target, manifest_file.read_json()["folders"], journal)
    if staging:
        staging.discard()


def swap_files(
    spark: SparkSession,
    target: Location,
    old_files: list[str],
    write: WriteFn,
    remove: RemoveFn,
    same_names: bool = False,
) -> None:
    """Replace ``old_files`` (relative to ``target``) with the files produced by ``write``.

    Old files are removed only after all new files are published, so an interruption loses no data.
    With ``same_names``, the names are reused, so old files are removed right after the commit.
    """
    manifest_file = target / _SWAPS / f"{unique_name()}.json"
    staging = _stage_and_commit(
        target, manifest_file, write, replaces=old_files, same_names=same_names
    )
    finish_swaps(spark, target, remove)
    staging.discard()


def finish_swaps(spark: SparkSession, target: Location, remove: RemoveFn) -> None:
    """Complete all committed swaps.

    Until an interrupted swap is completed, readers may see both versions or neither.
    """
    names = set((target / _SWAPS).children())
    for name in sorted(names):
        if name.endswith(".json") and f"{name}.done" not in names:
            manifest = (target / _SWAPS / name).read_json()
            old_files = [target / path for path in manifest["replaces"]]
            if manifest.get("same_names") and f"{name}.cleared" not in names:
                _map_concurrently(target, remove, old_files)
                (target / _SWAPS / f"{name}.cleared").write_json({})
            _publish(spark, target, manifest["folders"])
            if not manifest.get("same_names"):
                _map_concurrently(target, remove, old_files)
            (target / _SWAPS / f"{name}.done").write_json({})


def _stage_and_commit(
    target: Location, manifest_file: Location, write: WriteFn, **metadata: object
) -> Workspace:
    staging = Workspace(target / _STAGING)
    subfolders = write(staging.root)
    base = f"{_STAGING}/{staging.name}"
    folders = (
        [base] if subfolders is None else [f"{base}/{name}" for name in subfolders]
    )
    manifest_file.write_json({"folders": folders, **metadata})
    return staging


def _publish(
    spark: SparkSession,
    target: Location,
    folders: list[str],
    journal: Location | None = None,
) -> None:
    """Move the files remaining in the staging ``folders`` to ``target``, keeping relative paths.

    If there are few folders for the cluster size, each is split across tasks by file name hash.
    """
    if not folders:
        return
    num_cores = spark.sparkContext.defaultParallelism
    num_shards = max(1, num_cores // (_CORES_PER_PUBLISHER * len(folders)))

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder_index, shard in (
                divmod(i, num_shards) for i in batch[0].to_pylist()
            ):
                staging_folder = target / folders[folder_index]
                names = [
                    name for name in staging_folder.files() if not _is_job_marker(name)
                ]
                shard_files = [
                    name
                    for name in names
                    if zlib.crc32(name.encode()) % num_shards == shard
                ]
                _move_files(staging_folder, shard_files, target, journal)
            yield batch

    ship_library(spark)
    total_shards = num_shards * len(folders)
    spark.range(0, total_shards, 1, min(total_shards, num_cores)).mapInArrow(
        publish, "id long"
    ).collect()


def _move_files(
    staging_folder: Location,
    names: list[str],
    target: Location,
    journal: Location | None,
) -> None:
    def move(name: str) -> None:
        if journal and not _is_hidden(name):
            temp_file = journal / f".{unique_name()}"
            staging_folder.filesystem.copy_file(
                (staging_folder / name).path, temp_file.path
            )
            temp_file.move_to(journal / name)
        (staging_folder / name).move_to(target / name)

    parents = {posixpath.dirname(name) for name in names}
    roots = [target, journal] if journal else [target]
    _map_concurrently(
        target, Location.create, [root / parent for root in roots for parent in parents]
    )
    # Move index and checksum files before the data files they describe.
    for hidden in (True, False):
        _map_concurrently(
            target, move, [name for name in names if _is_hidden(name) == hidden]
        )


def _is_hidden(name: str) -> bool:
    return posixpath.basename(name)[0] in "._"


def _is_job_marker(name: str) -> bool:
    return (
        posixpath.basename(name) in _JOB_MARKERS or "/" not in name and _is_hidden(name)
    )


def _map_concurrently(location: Location, action: Callable, items: Iterable) -> list:
    """Apply ``action`` to each item, using threads on remote filesystems to hide I/O latency."""
    if location.filesystem.type_name == "local":
        return list(map(action, items))
    with ThreadPoolExecutor(_FILE_THREADS) as pool:
        return list(pool.map(action, items))
