"""List and rename files on any Hadoop-compatible file system, without reading their contents."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, on HDFS or in an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(self._settings)
        self._claimed: set[str] = set()

    def contains(self, name: str) -> bool:
        """Return whether the relative path exists."""
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes under a relative path."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of all paths matching a relative glob pattern."""
        statuses = self._files.globStatus(self._child(pattern))
        if not statuses:
            return []
        # Join the paths inside the JVM, since every Py4J call is a round trip.
        paths = self._spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0"))

    def claim(self, name: str) -> None:
        """Record that this run is about to create a relative path, which must not exist yet."""
        if self.contains(name):
            raise FileExistsError(f"another job has written {name} to {self.path}")
        self._claimed.add(name)

    def release(self, name: str) -> None:
        """Delete a path only if this instance claimed it."""
        if name in self._claimed:
            self._files.delete(self._child(name), True)
            self._claimed.remove(name)

    def move_into_place(self, staged_name: str, target_name: str) -> None:
        """Rename a staged file to its final name in one step, overwriting any existing file."""
        source = self._child(staged_name)
        target = self._child(target_name)
        if self._files.exists(target):
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            flags = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            flags[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._files.getUri(), self._settings
            )
            context.rename(source, target, flags)
        elif not self._files.rename(source, target):
            raise OSError(
                f"could not rename {staged_name} to {target_name} in {self.path}"
            )

    @contextmanager
    def staging_area(self) -> Iterator[str]:
        """Yield the name of a new staging subdirectory, ignored by readers and deleted on exit."""
        name = f"_staging-{uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._child(name), True)

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a subdirectory that is deleted when the application exits, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(self._root, name)
