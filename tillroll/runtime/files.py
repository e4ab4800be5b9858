"""Small control files (manifests, stage markers) and temporary folders on any file system that Spark can access."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder addressed by a Hadoop URI such as `hdfs://...`, `s3a://...` or a local path."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(location)
        self._file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._file_system.makeQualified(path)
        self.uri: str = self._path.toString()

    def _child(self, name: str) -> JavaObject:
        return self._path_class(self._path, name)

    def _new_subfolder(self, prefix: str) -> JavaObject:
        path = self._child(f"{prefix}-{uuid4().hex}")
        self._file_system.mkdirs(path)
        return path

    def exists(self) -> bool:
        """Return whether the location exists and is a directory."""
        return self._file_system.isDirectory(self._path)

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._file_system.mkdirs(self._path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called `name`."""
        return self._file_system.exists(self._child(name))

    def names(self) -> list[str]:
        """List the names of the folder's entries."""
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def read_json(self, name: str) -> Any:
        """Read and parse a file written by `create_json`."""
        with closing(self._file_system.open(self._child(name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_json(self, name: str, content: Any) -> None:
        """Serialize `content` as JSON and write it atomically with `create`."""
        self.create(name, json.dumps(content, indent=1).encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises FileExistsError if `name` already exists."""
        temp_path = self._child(f"_pending-{uuid4().hex}")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(content)
        if self.has(name) or not self._file_system.rename(temp_path, self._child(name)):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name}")

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its URI."""
        path = self._new_subfolder(prefix)
        self._file_system.deleteOnExit(path)
        return path.toString()

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its URI, and delete it when the context exits."""
        path = self._new_subfolder(prefix)
        try:
            yield path.toString()
        finally:
            self._file_system.delete(path, True)
