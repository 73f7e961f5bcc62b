"""Make the library importable in the executors' Python workers."""

import io
import threading
import zipfile
from contextlib import closing
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

from eventlake.session import get_checkpoint_dir
from eventlake.storage import unique_name

_ARCHIVE = "eventlake.zip"
_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package to the executors like ``--py-files``, once per Spark context."""
    sc = spark.sparkContext
    with _LOCK:
        if any(name.endswith(f"/{_ARCHIVE}") for name in sc.listFiles):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_to_archive(archive, resources.files("eventlake"), "eventlake")
        path = f"{get_checkpoint_dir(spark)}/eventlake/{unique_name()}/{_ARCHIVE}"
        sc.addPyFile(_write_file(sc, path, zip_buffer.getvalue()))


def _write_file(sc: SparkContext, path: str, content: bytes) -> str:
    """Write a file to any Hadoop-compatible filesystem and return its URI."""
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    with closing(fs.create(hadoop_path)) as file:
        file.write(content)
    return fs.makeQualified(hadoop_path).toUri().toString()


def _add_to_archive(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_to_archive(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
