"""Directory operations on the Hadoop file system that Spark resolves for a path: HDFS, an object store or local disk."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Names are relative to it; existing data is never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(str(path))
        self._files = self._root.getFileSystem(sc._jsc.hadoopConfiguration())

    def path(self, name: str = "") -> str:
        """Return the full path of an entry."""
        return self._entry(name).toString()

    def uri(self) -> str:
        """Return the folder's canonical absolute URI."""
        return self._canonical().toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Return whether the entry (by default, the folder itself) exists. A glob needs at least one match."""
        return bool(self._files.globStatus(self._entry(name)))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern such as ``*/_SUCCESS``."""
        return [
            self._name_of(status, pattern)
            for status in self._files.globStatus(self._entry(pattern)) or ()
        ]

    def find_last(self, pattern: str) -> str | None:
        """Return the last name that ``find`` would list, without fetching the others."""
        matches = self._files.globStatus(self._entry(pattern))
        return self._name_of(matches[len(matches) - 1], pattern) if matches else None

    def stamps(self) -> dict[str, str]:
        """Map the path of each file that Spark would read to a fingerprint of its size and modification time."""
        root = self._canonical().toString()
        fingerprints = {}
        listing = self._files.listFiles(self._canonical(), True)
        while listing.hasNext():
            status = listing.next()
            path = status.getPath().toString()
            if not re.search("/[_.]", path.removeprefix(root)):
                fingerprints[path] = (
                    f"{status.getLen()} bytes at {status.getModificationTime()}"
                )
        return fingerprints

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing it under a temporary name and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry; raises ``FileExistsError`` if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(
                f"could not rename {self.path(name)} to {self.path(new_name)}"
            )

    def make(self, name: str) -> None:
        """Create a subfolder and any missing parents."""
        self._files.mkdirs(self._entry(name))

    def make_new(self, prefix: str) -> str:
        """Create a uniquely named subfolder and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        return name

    def make_temporary(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the application exits, and return its name."""
        name = self.make_new(prefix)
        self._files.deleteOnExit(self._entry(name))
        return name

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a subfolder that is deleted when the ``with`` block exits, and yield its name."""
        name = self.make_new(prefix)
        try:
            yield name
        finally:
            self._files.delete(self._entry(name), True)

    def _canonical(self):
        qualified = self._files.makeQualified(self._root).toString()
        if qualified.startswith("file:"):
            qualified = f"file:{os.path.realpath(qualified.removeprefix('file:'))}"
        return self._hadoop_path(qualified)

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name) if name else self._root

    @staticmethod
    def _name_of(status, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])
