"""Metadata operations on any file system that Spark can read, through its Hadoop client."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class FileSystem:
    def __init__(self, spark: SparkSession) -> None:
        self._java = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java.org.apache.hadoop.fs.Path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def entries(self, directory: str) -> Iterator[FileEntry]:
        """List a directory, skipping the marker and checksum files that Spark's readers also ignore."""
        fs, hadoop_path = self._resolve(directory)
        for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
            entry = FileEntry(
                status.getPath().toString(), status.isDirectory(), status.getLen()
            )
            if not entry.name.startswith(("_", ".")):
                yield entry

    def first_file(self, path: str) -> str:
        """Return ``path`` if it is a file, otherwise the first file found under it."""
        fs, hadoop_path = self._resolve(path)
        if fs.isFile(hadoop_path):
            return path
        for entry in self.entries(path):
            return self.first_file(entry.path)
        raise FileNotFoundError(path)

    def first_line(self, path: str) -> str:
        """Read the first line of a text file, or of one of its part files, decompressing gzip if needed."""
        fs, hadoop_path = self._resolve(self.first_file(path))
        io = self._java.java.io
        stream = fs.open(hadoop_path)
        try:
            if hadoop_path.getName().endswith(".gz"):
                stream = self._java.java.util.zip.GZIPInputStream(stream)
            return (
                io.BufferedReader(io.InputStreamReader(stream, "UTF-8")).readLine()
                or ""
            )
        except Py4JJavaError as error:
            raise OSError(
                f"cannot read {path}: {error.java_exception.toString()}"
            ) from error
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def touch(self, path: str) -> None:
        """Create an empty file and its parent directories if the file does not exist."""
        fs, hadoop_path = self._resolve(path)
        fs.createNewFile(hadoop_path)

    def write_line(self, path: str, line: str) -> None:
        """Write a single line to a new file. Fails if the file already exists."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()

    def move_files(self, source_dir: str, destination: str) -> None:
        """Move the contents of a directory into an existing directory."""
        fs, target = self._resolve(destination)
        for entry in self.entries(source_dir):
            if not fs.rename(self._path(entry.path), self._path(target, entry.name)):
                raise OSError(f"cannot move {entry.path} to {destination}")

    def move(self, source: str, destination: str) -> None:
        """Move a file or directory. Fails if the destination already exists."""
        fs, target = self._resolve(destination)
        if fs.exists(target):
            raise FileExistsError(destination)
        fs.mkdirs(target.getParent())
        if not fs.rename(self._path(source), target):
            raise OSError(f"cannot move {source} to {destination}")

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path
