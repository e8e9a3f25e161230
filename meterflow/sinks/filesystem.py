"""File operations that DataFrame writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system. Names and patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._java = spark._jvm.java
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self.fs = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self.fs.exists(self.child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match ``pattern``, in ascending order."""
        depth = pattern.count("/") + 1
        matches = self.fs.globStatus(self.child(pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def read_text(self, name: str) -> str:
        stream = self.fs.open(self.child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raise FileExistsError if it already exists.

        Only one concurrent writer succeeds on HDFS and local disks. Object stores do not
        guarantee this.
        """
        temp_path = self.child(f".draft-{uuid.uuid4().hex}")
        final_path = self.child(name)
        stream = self.fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._claim(temp_path, final_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _claim(self, temp_path, final_path) -> bool:
        if self.fs.getUri().getScheme() != "file":
            return not self.fs.exists(final_path) and self.fs.rename(
                temp_path, final_path
            )
        # A local rename overwrites an existing destination, whereas creating a hard link fails.
        link, existing = (
            self._java.io.File(p.toUri().getPath()).toPath()
            for p in (final_path, temp_path)
        )
        try:
            self._java.nio.file.Files.createLink(link, existing)
            return True
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "FileAlreadyExistsException"
            ):
                raise
            return False
        finally:
            self.fs.delete(temp_path, False)

    def new_subfolder(self, prefix: str) -> ManagedDirectory:
        """Return a handle to a uniquely named subdirectory, without creating it."""
        return ManagedDirectory(self, f"{prefix}{uuid.uuid4().hex}")


class ManagedDirectory:
    """A directory created by this application, which only moves or deletes directories it owns."""

    def __init__(self, parent: HadoopDirectory, name: str) -> None:
        self._parent = parent
        self.name = name

    @property
    def path(self) -> str:
        return f"{self._parent.path}/{self.name}"

    def rename(self, name: str) -> None:
        if not self._parent.fs.rename(
            self._parent.child(self.name), self._parent.child(name)
        ):
            raise OSError(f"could not rename {self.path}")
        self.name = name

    def split_off(self, subdir: str, prefix: str) -> str:
        """Move ``subdir``, if it exists, up to the parent directory and return its new name."""
        name = f"{prefix}{uuid.uuid4().hex}"
        if self._parent.exists(f"{self.name}/{subdir}"):
            ManagedDirectory(self._parent, f"{self.name}/{subdir}").rename(name)
        return name

    def remove(self) -> None:
        self._parent.fs.delete(self._parent.child(self.name), True)

    def keep_until_exit(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        hadoop_path = self._parent.child(self.name)
        self._parent.fs.mkdirs(hadoop_path)
        self._parent.fs.deleteOnExit(hadoop_path)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, then rename it to ``path`` on success.

    Any previous output is kept alongside it as ``_superseded-*``, which Spark's readers ignore.
    """
    parent_path, _, name = str(path).rstrip("/").rpartition("/")
    parent = HadoopDirectory(spark, parent_path or ".")
    staging_dir = parent.new_subfolder("_draft-")
    yield staging_dir.path
    if parent.exists(name):
        backup_path = parent.child(f"_superseded-{name}-{uuid.uuid4().hex}")
        if not parent.fs.rename(parent.child(name), backup_path):
            raise OSError(f"could not supersede {path}")
    staging_dir.rename(name)
