"""Directory operations and small JSON file I/O on any file system Spark supports (local, HDFS, S3A)."""

import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_SPARK_OUTPUT_PATTERN = re.compile(r"_|part-|\w+=|\.spark-staging|\..*\.(crc|draft)$")


class HadoopFileSystem:
    """Wraps the Hadoop FileSystem API, using string paths and the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def resolve(self, path: str) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.resolve(path)
        return fs.exists(hadoop_path)

    def names_in(self, path: str) -> list[str]:
        """Return the sorted names of a directory's entries, or an empty list if it doesn't exist."""
        fs, hadoop_path = self.resolve(path)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self.resolve(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, creating the target's parent directories if needed."""
        fs, target_path = self.resolve(target)
        if not fs.exists(target_path.getParent()):
            fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}.")

    @contextmanager
    def replacing(self, path: str) -> Iterator[str]:
        """Yield a staging path that replaces ``path`` only if the ``with`` block succeeds.

        Previous contents are retained in the ``_retired`` subdirectory, which Spark's readers ignore.
        """
        staging_dir = ScratchFolder(
            self, posixpath.dirname(path.rstrip("/")) or ".", "_draft"
        )
        try:
            yield staging_dir.path
        except BaseException:
            staging_dir.remove()
            raise
        if self.exists(f"{path}/_retired"):
            self.move(f"{path}/_retired", f"{staging_dir.path}/_retired")
        if self.exists(path):
            self.move(path, f"{staging_dir.path}/_retired/{uuid.uuid4().hex}")
        self.move(staging_dir.path, path)

    def check_replaceable(self, path: str) -> None:
        """Raise if the directory contains anything but Spark output, to prevent data loss from a mistyped path."""
        unexpected = [
            name
            for name in self.names_in(path)
            if not _SPARK_OUTPUT_PATTERN.match(name)
        ]
        if unexpected:
            raise FileExistsError(
                f"{path} isn't replaced, because it holds other files, such as {unexpected[0]}."
            )

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self.resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Write JSON to a temporary sibling file and rename it, so readers never see a partial file."""
        fs, hadoop_path = self.resolve(path)
        payload = json.dumps(content, indent=2).encode()
        if not self._configuration.get(
            f"fs.AbstractFileSystem.{fs.getUri().getScheme()}.impl"
        ):
            # These connectors can't rename over an existing file, but they use object stores, where writes are atomic.
            _write_file(fs, hadoop_path, payload)
            return
        temp_path = self._path(hadoop_path.getParent(), f".{uuid.uuid4().hex}.draft")
        _write_file(fs, temp_path, payload)
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        self._hadoop.FileContext.getFileContext(
            fs.getUri(), self._configuration
        ).rename(temp_path, hadoop_path, options)


def _write_file(fs: Any, hadoop_path: Any, content: bytes) -> None:
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


class ScratchFolder:
    """A scratch directory with a unique random name. These are the only directories the library deletes."""

    def __init__(self, files: HadoopFileSystem, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._location = files.resolve(self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the driver JVM exits."""
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
