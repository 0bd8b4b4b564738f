"""Path operations backed by the same Hadoop file systems that Spark uses."""

from __future__ import annotations

import ctypes
import sys
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Linux renameat2 arguments: resolve paths against the working directory, and swap them atomically.
_AT_FDCWD, _RENAME_EXCHANGE = -100, 2


class SharedPath:
    """A file or folder accessed through the session's Hadoop configuration.

    ``uri`` is fully qualified, so executor code resolves it to the same location as Spark does,
    rather than to a path of the same name on the executor's local disk.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path is on a mounted file system, not HDFS or an object store."""
        return self.uri.startswith("file:")

    def names(self) -> list[str]:
        """Return the entry names in a small folder, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else ()
        return [entry.getPath().getName() for entry in entries]

    def read_text(self) -> str:
        """Return the contents of a small file."""
        with closing(self._files.open(self._path)) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = SharedPath(self._spark, f"{self.uri}.{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path._path, False)) as file:
            file.write(text.encode())
        temp_path.move_to(self)

    def touch(self) -> None:
        """Create an empty file and its parents."""
        self._files.create(self._path, False).close()

    def make_folder(self) -> None:
        """Create the folder and its parents."""
        self._files.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def swap_with(self, other: SharedPath) -> bool:
        """Try to swap two paths atomically, and return whether the swap succeeded."""
        if sys.platform != "linux" or not self.is_mounted():
            return False
        renameat2 = getattr(ctypes.CDLL(None), "renameat2", None)
        src, dst = (path.uri.removeprefix("file:").encode() for path in (self, other))
        return (
            bool(renameat2)
            and renameat2(_AT_FDCWD, src, _AT_FDCWD, dst, _RENAME_EXCHANGE) == 0
        )

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths the caller has just created."""
        self._files.delete(self._path, True)
