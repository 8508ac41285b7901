"""Folder and marker file operations on any file system Spark can access. Not used for table data."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop-compatible file system. ``location / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self._class("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, so it resolves the same way on every node."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        fs, path = self._resolve()
        return fs.makeQualified(path).depth()

    def _class(self, name: str):
        return getattr(self.spark._jvm, name)

    def _relative_names(self, statuses) -> list[str]:
        # One Py4J call per entry is slow, so fetch them all as a single string: {folder/a,folder/b}
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._class("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(
            entry[:-1]
            for entry in listing.split(f"{self.qualified().rstrip('/')}/")[1:]
        )

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        fs, path = self._resolve()
        return self._relative_names(fs.listStatus(path)) if fs.exists(path) else []

    def modified_at(self) -> float:
        """Return the modification time in seconds since the epoch."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getModificationTime() / 1000

    def file_names(self) -> list[str]:
        """List all files recursively, relative to this folder. For a file, list only its own name."""
        fs, path = self._resolve()
        if fs.isFile(path):
            return [path.getName()]
        files = self._class("org.apache.hadoop.util.functional.RemoteIterators").toList(
            fs.listFiles(path, True)
        )
        array_type = fs.listStatus(path).getClass()
        return self._relative_names(
            self._class("java.util.Arrays").copyOf(
                files.toArray(), len(files), array_type
            )
        )

    def blocks(self, size: int = 65_536) -> Iterator[bytes]:
        """Yield the file's contents in blocks of up to ``size`` bytes."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            while block := stream.readNBytes(size):
                yield bytes(block)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file into a string."""
        return b"".join(self.blocks()).decode()

    def create(self, text: str = "") -> None:
        """Create a small file. Raises ``FileExistsError`` if it already exists."""
        fs, path = self._resolve()
        try:
            stream = fs.create(path, False)
        except Py4JJavaError as error:
            if fs.exists(path):
                raise FileExistsError(self.path) from error
            raise
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def touch(self) -> None:
        """Update an empty marker file's modification time by rewriting it, as object stores require."""
        fs, path = self._resolve()
        fs.create(path, True).close()

    def create_temporary_folder(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on application exit."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    @contextmanager
    def brief_folder(self) -> Iterator[str]:
        """Create this folder, which must not exist, and delete it when the ``with`` block exits."""
        self.create_temporary_folder()
        try:
            yield self.path
        finally:
            fs, path = self._resolve()
            fs.delete(path, True)
