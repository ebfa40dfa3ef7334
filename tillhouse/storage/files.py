"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._path_type = self._gateway.jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, as Spark reports it for files in this folder."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._fs.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._fs.exists(self._path_type(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's non-hidden entries."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def files(self, subfolder: str) -> list[str]:
        """Recursively list the paths of non-hidden files under ``subfolder``, in sorted order."""
        if not self.holds(subfolder):
            return []
        listing = self._fs.listFiles(self._path_type(self._path, subfolder), True)
        paths = []
        while listing.hasNext():
            paths.append(listing.next().getPath().toString())
        return sorted(
            path for path in paths if not path.rpartition("/")[2].startswith((".", "_"))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        target = self._path_type(self._path, name)
        temp_name = f"_{uuid.uuid4().hex}"
        self.put_text(temp_name, text)
        if self.holds(name) or not self._fs.rename(
            self._path_type(self._path, temp_name), target
        ):
            raise FileExistsError(target.toString())

    def put_text(self, name: str, text: str) -> None:
        """Write ``text`` to a small file, overwriting it if it exists."""
        stream = self._fs.create(self._path_type(self._path, name), True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def put_file(self, name: str, source_path: str) -> None:
        """Move a completed file to ``name``, overwriting it atomically where the file system supports that."""
        hadoop = self._gateway.jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        target = self._fs.makeQualified(self._path_type(self._path, name))
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._path_type(source_path), target, options)

    def move_into(self, parent: Folder) -> None:
        """Move the folder into ``parent``, keeping its name."""
        self._fs.mkdirs(parent._path)
        if not self._fs.rename(
            self._path, self._path_type(parent._path, self._path.getName())
        ):
            raise OSError(f"Could not move {self.uri()} into {parent.uri()}.")

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on a folder that the caller created."""
        self._fs.delete(self._path, True)

    def create_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its path."""
        child = self._path_type(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        self._fs.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def working_child(self, prefix: str) -> Iterator[str]:
        """Like ``create_temporary_child``, but delete the subfolder when the ``with`` block exits."""
        child = self.create_temporary_child(prefix)
        try:
            yield child
        finally:
            self._fs.delete(self._path_type(child), True)
