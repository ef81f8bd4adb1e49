"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import threading
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# HDFS refuses to rename onto an existing file. Other file systems may overwrite it, so serialize across threads.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory on the Hadoop file system resolved from its path. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        root = self._path_type(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()
        self.reserved: set[str] = set()

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._entry(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the entry names that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._entry(pattern))
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None if there is no match."""
        statuses = self._fs.globStatus(self._entry(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into memory."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a small file atomically. Return False if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            if not self.has(name):
                self.move(temp_name, self.child(name))
                return True
        self._fs.delete(self._entry(temp_name), False)
        return False

    def move(self, name: str, target: str) -> None:
        """Rename an entry to ``target``. The target must not exist, but its parent directory must."""
        if not self._fs.rename(self._entry(name), self._path_type(target)):
            raise OSError(f"Could not rename {self.child(name)} to {target}")

    def reserve(self, prefix: str = "") -> str:
        """Reserve and return a unique name for a new entry."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self.reserved.add(name)
        return name

    def remove(self, name: str) -> None:
        """Delete an entry whose name came from ``reserve``. Raise ``KeyError`` for any other name."""
        self.reserved.remove(name)
        self._fs.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._path_type(self.child(name))


def read_first_bytes(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read the first ``num_bytes`` of a file listed by ``DataFrame.inputFiles``, decompressing it as Spark would."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        hadoop_conf
    ).getCodec(path)
    raw_stream = path.getFileSystem(hadoop_conf).open(path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(num_bytes))


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``, deleted by ``discard`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/dwellmark-{uuid.uuid4().hex}")
        self._root = self._path_type(self.path)
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)
