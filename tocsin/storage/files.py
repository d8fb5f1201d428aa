"""File operations that Spark's readers and writers lack, for any Hadoop file system.

None of these operations deletes or overwrites data.
"""

from __future__ import annotations

import copy
import json
import time
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path on the Hadoop file system selected by its URI scheme. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._new_path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        child._location = self._new_path(child.path)
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not know Hadoop's defaults."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the entries that Spark does not treat as hidden."""
        if not self.exists():
            return []
        # Join the paths in the JVM: a Py4J call per entry would slow a stream as a table grows.
        jvm = self.spark._jvm
        statuses = self._system.listStatus(self._location)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def touch(self) -> None:
        """Set this file's modification time to now."""
        self._system.setTimes(self._location, time.time_ns() // 1_000_000, -1)

    def draft(self) -> Folder:
        """Return a new hidden staging path in this directory, to be written and then published."""
        return self / f"_drafts/{uuid.uuid4().hex}"

    def publish_as(self, target: Folder) -> None:
        """Atomically rename this path to ``target``, which must not exist."""
        self._system.mkdirs(target._location.getParent())
        if target.exists() or not self._system.rename(self._location, target._location):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"Cannot publish {self.path} as {target.path}")

    def write_json(self, name: str, content: Any) -> None:
        """Atomically create the small JSON file ``name``, so readers never see a partial write."""
        staging_file = self.draft()
        stream = self._system.create(staging_file._location, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        staging_file.publish_as(self / name)

    def read_json(self, name: str) -> Any:
        stream = self._system.open((self / name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
