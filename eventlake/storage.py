"""Shared storage paths that pair a Spark URI with an Arrow file system for file operations."""

import json
import posixpath
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession

from eventlake.session import get_checkpoint_dir


@dataclass(frozen=True)
class Location:
    """A path to a file or folder, which may not exist yet."""

    uri: str
    path: str
    filesystem: fs.FileSystem = field(compare=False, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Location":
        """Resolve ``path`` as Spark does, using the default file system if it has no scheme."""
        sc = spark.sparkContext
        raw_path = sc._jvm.org.apache.hadoop.fs.Path(str(path))
        qualified = raw_path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(
            raw_path
        )
        uri = qualified.toString()
        if uri.startswith("file:"):
            return cls(uri, qualified.toUri().getPath(), fs.LocalFileSystem())
        filesystem, fs_path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
        return cls(uri, fs_path, filesystem)

    def __truediv__(self, name: str) -> "Location":
        return Location(f"{self.uri}/{name}", f"{self.path}/{name}", self.filesystem)

    def exists(self) -> bool:
        return self.filesystem.get_file_info(self.path).type != fs.FileType.NotFound

    def is_file(self) -> bool:
        return self.filesystem.get_file_info(self.path).is_file

    def size(self) -> int:
        """Return the file size in bytes."""
        return self.filesystem.get_file_info(self.path).size

    def create(self) -> "Location":
        """Create this folder if it does not exist."""
        self.filesystem.create_dir(self.path)
        return self

    def children(self) -> list[str]:
        """Return the sorted names of direct children, excluding those Spark treats as hidden."""
        return sorted(
            info.base_name for info in self._list() if info.base_name[0] not in "._"
        )

    def folders(self) -> list[str]:
        """Return the sorted names of all direct subfolders."""
        return sorted(
            info.base_name
            for info in self._list()
            if info.type == fs.FileType.Directory
        )

    def files(self, recursive: bool = True) -> dict[str, int]:
        """Return file sizes keyed by relative path, including subfolders if ``recursive``."""
        prefix_len = len(self.path.rstrip("/")) + 1
        return {
            info.path[prefix_len:]: info.size
            for info in self._list(recursive)
            if info.is_file
        }

    def move_to(self, target: "Location") -> None:
        self.filesystem.move(self.path, target.path)

    def read_json(self) -> Any:
        with self.filesystem.open_input_stream(self.path) as source:
            return json.loads(source.read())

    def write_json(self, content: Any) -> None:
        """Write a small JSON file atomically."""
        parent = posixpath.dirname(self.path)
        temp_path = f"{parent}/.{unique_name()}"
        self.filesystem.create_dir(parent)
        with self.filesystem.open_output_stream(temp_path) as target:
            target.write(json.dumps(content).encode())
        self.filesystem.move(temp_path, self.path)

    def _list(self, recursive: bool = False) -> list[fs.FileInfo]:
        selector = fs.FileSelector(
            self.path.rstrip("/"), allow_not_found=True, recursive=recursive
        )
        return self.filesystem.get_file_info(selector)


RemoveFn = Callable[[Location], None]


class Workspace:
    """A scratch folder unique to this run, and the only place where the library deletes files.

    Jobs that delete files, such as expiry and compaction, take a ``RemoveFn`` callback. Pass
    ``remove`` for data in a workspace; for any other data, its owner must supply the callback.
    """

    def __init__(self, parent: Location):
        self.name = unique_name()
        self.root = parent / self.name

    @classmethod
    def shared(cls, spark: SparkSession) -> "Workspace":
        """Return a new workspace under ``spark.checkpoint.dir``."""
        return cls(Location.of(spark, get_checkpoint_dir(spark)) / "eventlake")

    def __truediv__(self, name: str) -> Location:
        return self.root / name

    def remove(self, location: Location) -> None:
        """Delete a file or folder, raising ``PermissionError`` if it is outside this workspace."""
        in_workspace = f"{location.uri}/".startswith(f"{self.root.uri}/")
        if not in_workspace or ".." in location.uri.removeprefix(self.root.uri).split(
            "/"
        ):
            raise PermissionError(f"{location.uri} was not made by this run")
        info = location.filesystem.get_file_info(location.path)
        if info.is_file:
            location.filesystem.delete_file(location.path)
        elif info.type == fs.FileType.Directory:
            location.filesystem.delete_dir(location.path)

    def discard(self) -> None:
        self.remove(self.root)


def unique_name() -> str:
    return uuid.uuid4().hex[-16:]
