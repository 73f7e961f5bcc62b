"""A versioned table with one row per key that supports upserts and deletes.

Each upsert writes a new Parquet folder (a part) and then commits a manifest listing the current
parts, so readers always see a consistent snapshot and an interrupted write has no effect. Small
tables are fully rewritten each time. Large tables append only the changed rows as a new part. A
part is compacted with all newer parts only once their combined size reaches its own. This leaves
most files untouched, keeps the part count low, and rewrites a row once per doubling of the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.session import configure
from eventlake.storage import Location, Workspace

DELETED = "_deleted"

_VERSION = "_version"
_VERSIONS = "_versions"
_RETAINED_VERSIONS = 10


class KeyedTable:
    """A keyed table that supports a single writer and any number of concurrent readers."""

    def __init__(
        self, spark: SparkSession, folder: Location, small_bytes: int = 64 << 20
    ):
        self.spark = configure(spark)
        self.folder = folder
        self.small_bytes = small_bytes
        self._version: int | None = None
        self._written: dict[str, Workspace] = {}
        self._last_use: dict[str, int] = {}

    def create(
        self, schema: StructType, key: Sequence[str], sort_by: Sequence[str] = ()
    ) -> None:
        """Create the table if it doesn't exist. Filters on ``sort_by`` can use data skipping."""
        if not self._record(0).exists():
            spec = {
                "schema": schema.jsonValue(),
                "key": [*key],
                "sort_by": [*(sort_by or key)],
            }
            self._commit(spec | {"version": 0, "load": None, "parts": []})

    @property
    def last_load(self) -> str | None:
        """The load ID of the latest upsert, or None before the first."""
        return self._current()["load"]

    def read(
        self, predicate: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``among`` on a subset of the key.

        ``predicate`` is applied before old row versions are dropped. If it matches one version of
        a row, it must therefore match all later versions, as any filter on the key does.
        """
        manifest = self._current()
        df = self._stored(manifest)
        if predicate is not None:
            df = df.filter(predicate)
        if among is not None:
            df = df.join(among, among.columns, "left_semi")
        if len(manifest["parts"]) > 1:
            df = _latest_per_key(df, manifest["key"]).filter(~F.col(DELETED))
        return df.drop(_VERSION, DELETED)

    def upsert(self, changes_df: DataFrame, load_id: str) -> bool:
        """Upsert ``changes_df``, deleting the keys whose ``DELETED`` column is true.

        ``changes_df`` must have at most one row per key. Returns False without writing if
        ``load_id`` is the most recently applied load.
        """
        manifest = self._current()
        if manifest["load"] == load_id:
            return False
        version = manifest["version"] + 1
        parts = manifest["parts"]
        is_deleted = F.col(DELETED) if DELETED in changes_df.columns else F.lit(False)
        df = changes_df.select(
            *StructType.fromJson(manifest["schema"]).names,
            F.lit(version).cast("bigint").alias(_VERSION),
            is_deleted.alias(DELETED),
        )
        num_retained = self._parts_to_keep(parts)
        parts, parts_to_compact = parts[:num_retained], parts[num_retained:]
        if parts_to_compact:
            df = df.unionByName(self._stored(manifest | {"parts": parts_to_compact}))
            df = _latest_per_key(df, manifest["key"])
        if not parts:
            # Tombstones can be dropped only when no older part could still contain their keys.
            df = df.filter(~F.col(DELETED))
        part = Workspace(self.folder)
        df.sortWithinPartitions(*manifest["sort_by"]).write.parquet(part.root.uri)
        self._written[part.name] = part
        self._commit(
            manifest
            | {"version": version, "load": load_id, "parts": [*parts, part.name]}
        )
        return True

    def _record(self, version: int) -> Location:
        return self.folder / _VERSIONS / f"{version:012d}.json"

    def _current(self) -> dict:
        """Return the latest manifest. The full version history is listed only on the first call."""
        if self._version is None:
            names = (self.folder / _VERSIONS).children()
            if not names:
                raise FileNotFoundError(
                    f"no table has been created at {self.folder.uri}"
                )
            self._version = int(names[-1].removesuffix(".json"))
        while self._record(self._version + 1).exists():
            self._version += 1
        return self._record(self._version).read_json()

    def _stored(self, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        schema = schema.add(_VERSION, "long").add(DELETED, "boolean")
        paths = [(self.folder / part).uri for part in manifest["parts"]]
        return self.spark.read.schema(schema).parquet(*paths)

    def _parts_to_keep(self, parts: list[str]) -> int:
        """Count the oldest parts that are each larger than all newer parts combined."""
        sizes = [sum((self.folder / part).files().values()) for part in parts]
        if sum(sizes) < self.small_bytes:
            return 0
        compactable_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return next(compactable_indices, len(parts))

    def _commit(self, manifest: dict) -> None:
        """Commit a manifest and clean up parts from this run that no retained version uses."""
        version = manifest["version"]
        self._record(version).write_json(manifest)
        self._last_use |= {
            part: version for part in manifest["parts"] if part in self._written
        }
        for part, last_used_version in list(self._last_use.items()):
            if last_used_version <= version - _RETAINED_VERSIONS:
                self._written.pop(part).discard()
                del self._last_use[part]


def _latest_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    latest_df = df.groupBy(*key).agg(
        F.max_by(F.struct(*df.columns), _VERSION).alias("row")
    )
    return latest_df.select("row.*")
