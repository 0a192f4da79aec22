"""File operations missing from the DataFrame API, for any file system Spark is configured to use."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file. Local disks and some object stores overwrite it, so on those the
# existence check before a rename is only safe across threads within a single application.
_MOVE_LOCK = Lock()


class Folder:
    """A folder on local disk, HDFS or an object store. Entry names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._system = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._system.makeQualified(location).toString()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._system.exists(self._locate(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.has("."):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._locate("."))
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the file name of the lexicographically last glob match, or None if nothing matches."""
        matches = self._system.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_bytes(self, name: str, num_bytes: int) -> bytes:
        """Read up to `num_bytes` bytes from the start of a file."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        temp_name = f"{name}.draft-{uuid4().hex}"
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(
        self, name: str, new_name: str, target_folder: "Folder | None" = None
    ) -> None:
        """Move an entry within this folder or to another on the same file system. Fails if the destination exists."""
        target_folder = target_folder or self
        destination = target_folder._locate(new_name)
        self._system.mkdirs(destination.getParent())
        with _MOVE_LOCK:
            moved = not target_folder.has(new_name) and self._system.rename(
                self._locate(name), destination
            )
        if not moved:
            error_type = FileExistsError if target_folder.has(new_name) else OSError
            raise error_type(
                f"Cannot move {self.path_of(name)} to {target_folder.path_of(new_name)}"
            )

    def create(self, name: str = ".") -> None:
        """Create this folder or a subfolder if it does not exist."""
        self._system.mkdirs(self._locate(name))

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path and delete it on exit."""
        name = f"scratch-{uuid4().hex}"
        self.create(name)
        try:
            yield self.path_of(name)
        finally:
            self._system.delete(self._locate(name), True)

    def _locate(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path_of(name))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
