"""Folder operations on any Hadoop-compatible file system available to the Spark session."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API, so local paths and cluster URIs behave the same."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._root = self._hadoop_path(self.path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    @property
    def uri(self) -> str:
        """The fully qualified URI of the folder."""
        return self._file_system.makeQualified(self._root).toUri().toString()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with the glob `prefix`, or an empty list if the folder is missing."""
        if not self._file_system.exists(self._root):
            return []
        statuses = self._file_system.listStatus(
            self._root, self._glob_filter(f"{prefix}*")
        )
        return sorted(status.getPath().getName() for status in statuses)

    def holds(self, name: str) -> bool:
        """Return whether `name` exists in the folder."""
        return self._file_system.exists(self._child(name))

    def holds_file(self, name: str) -> bool:
        """Return whether `name` is a regular file in the folder."""
        return self._file_system.isFile(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under `name`."""
        return self._file_system.getContentSummary(self._child(name)).getLength()

    def read(self, name: str) -> bytes:
        """Read the file `name` into memory. Intended for small files."""
        with closing(self._file_system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def create(self, name: str, content: bytes) -> None:
        """Write the new file `name` non-atomically. An interrupted write may leave a truncated file."""
        if self.holds(name):
            raise FileExistsError(
                f"{self.path}/{name} exists; is another writer running?"
            )
        with closing(self._file_system.create(self._child(name), False)) as stream:
            stream.write(content)

    def write(self, name: str, content: bytes) -> str:
        """Write the new file `name` atomically and return its path."""
        with self.publishing(name) as staging_path:
            with closing(
                self._file_system.create(self._hadoop_path(staging_path), False)
            ) as stream:
                stream.write(content)
        return f"{self.path}/{name}"

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a staging path that readers ignore, then rename it to `name`, which must not exist."""
        staging_name = f"_draft-{uuid4().hex}"
        yield f"{self.path}/{staging_name}"
        self.publish(staging_name, name)
        self._own.add(name)

    def reserve(self, prefix: str) -> str:
        """Return a unique name owned by this instance, so `retire` can delete data written under it."""
        self._own.add(name := f"{prefix}{uuid4().hex}")
        return name

    def retire(self, name: str) -> None:
        """Delete `name` if this instance wrote it; otherwise hide it from readers.

        Data written by an earlier run stays on disk, renamed with the `_retired-` prefix.
        """
        if name in self._own:
            self._own.remove(name)
            self._file_system.delete(self._child(name), True)
        else:
            self.publish(name, f"_retired-{uuid4().hex}")

    def publish(self, source_name: str, name: str) -> None:
        """Rename `source_name` to `name`, which must not exist."""
        if self.holds(name) or not self._file_system.rename(
            self._child(source_name), self._child(name)
        ):
            raise OSError(
                f"cannot publish {self.path}/{name}; is another writer running?"
            )

    def make_until_exit(self) -> str:
        """Create a subfolder that is deleted on application exit and return its path."""
        name = self._make_new()
        self._file_system.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Create a temporary subfolder, yield its path, and delete it when the context exits."""
        name = self._make_new()
        try:
            yield f"{self.path}/{name}"
        finally:
            self._file_system.delete(self._child(name), True)

    def _make_new(self) -> str:
        name = f"tenderline-{uuid4().hex}"
        if self.holds(name) or not self._file_system.mkdirs(self._child(name)):
            raise OSError(f"cannot create {self.path}/{name}")
        return name

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
