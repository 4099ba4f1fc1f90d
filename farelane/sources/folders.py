"""Folder listings and marker files on any Hadoop-compatible file system.

DataFrame readers cannot distinguish an empty file from a missing one or rename a file, so this
module uses the session's Hadoop FileSystem API directly. It is the only module that does so.
"""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Name prefix for staging folders that are still being written.
STAGING_PREFIX = "draft"
_IN_PROGRESS_PATTERN = re.compile(rf"_temporary|{STAGING_PREFIX}-[0-9a-f]{{32}}")

# Writer options that suppress the _SUCCESS marker, for writes that leave the folder incomplete.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Reader options that make a file stream process every file in its source folder exactly once.
FILE_STREAM_OPTIONS = {
    # Otherwise a name with brackets or braces makes Spark read the other files in its batch twice.
    "recursiveFileLookup": "true",
    # Otherwise Spark skips files last modified more than a week before the newest file.
    "maxFileAge": "36500d",
}


class IncompleteFolderError(RuntimeError):
    """Raised when an input folder is missing or the upstream job has not finished writing it."""


class Entry(NamedTuple):
    """A file or subfolder in a listing."""

    name: str
    size: int
    is_folder: bool
    modified: int


def _entry_from_status(status) -> Entry:
    name = status.getPath().getName()
    return Entry(
        name, status.getLen(), status.isDirectory(), status.getModificationTime()
    )


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder that may or may not exist yet. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority."""
        return self._fs.makeQualified(self._at()).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def entries(self, name: str = "") -> list[Entry]:
        """List the direct children of the folder or a subfolder by name; empty if it is missing."""
        if not self.exists(name):
            return []
        return sorted(map(_entry_from_status, self._fs.listStatus(self._at(name))))

    def data_files(self, suffix: str, name: str = "") -> list[Entry]:
        """List the data files with the given suffix, excluding marker files and hidden files."""
        return [
            entry
            for entry in self.entries(name)
            if entry.name.endswith(suffix)
            and not entry.is_folder
            and entry.name[0] not in "._"
        ]

    def table_files(self, suffix: str, name: str = "") -> list[Entry]:
        """List the :meth:`data_files`, recursing into partition subfolders."""
        files = self.data_files(suffix, name)
        for entry in self.entries(name):
            if entry.is_folder and "=" in entry.name:
                files += self.table_files(suffix, f"{name}/{entry.name}")
        return files

    def first_line(self, name: str, max_bytes: int = 2**24) -> str | None:
        """Read a text file's first line, decompressing if needed; return None for an empty file."""
        hadoop = self._jvm.org.apache.hadoop
        path = self._at(name)
        stream = self._fs.open(path)
        line = hadoop.io.Text()
        try:
            codec = hadoop.io.compress.CompressionCodecFactory(
                self._fs.getConf()
            ).getCodec(path)
            stream = codec.createInputStream(stream) if codec else stream
            bytes_read = hadoop.util.LineReader(stream).readLine(
                line, max_bytes, max_bytes
            )
        finally:
            stream.close()
        if bytes_read >= max_bytes:
            raise ValueError(
                f"the first line of {self.path}/{name} has {max_bytes} bytes or more"
            )
        return (
            line.toString().removeprefix("\N{BYTE ORDER MARK}") if bytes_read else None
        )

    def create(self) -> None:
        self._fs.mkdirs(self._at())

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._fs.create(self._at(name), True).close()

    def write_note(self, name: str, line: str) -> None:
        """Atomically write a single-line text file."""
        self.write_bytes(name, line.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small file by writing a temporary file and renaming it."""
        stream = self._fs.create(self._at(f"{name}.draft"), True)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(f"{name}.draft", f"{self.path}/{name}")

    def move(self, name: str, target_path: str) -> None:
        """Rename an entry to a full path on the same file system."""
        if not self._fs.rename(self._at(name), self._hadoop_path(target_path)):
            raise OSError(f"could not move {self.path}/{name} to {target_path}")

    def finished_at(self) -> int | None:
        """Return the ``_SUCCESS`` marker's timestamp in epoch milliseconds, or None if absent."""
        if not self.exists(SUCCESS_MARKER):
            return None
        return self._fs.getFileStatus(self._at(SUCCESS_MARKER)).getModificationTime()

    def mark_finished(self) -> None:
        self.touch(SUCCESS_MARKER)

    def require_finished(self) -> None:
        if not self.exists(SUCCESS_MARKER):
            raise IncompleteFolderError(
                f"{self.path} is missing or was not written to the end"
            )

    def refuse_half_written(self) -> None:
        """Raise if missing or partially written. Folders from other tools need no ``_SUCCESS``."""
        in_progress = (
            _IN_PROGRESS_PATTERN.fullmatch(entry.name)
            for entry in self.entries()
            if entry.is_folder
        )
        if not self.exists() or any(in_progress):
            raise IncompleteFolderError(
                f"{self.path} is missing or was not written to the end"
            )

    def require_apart_from(self, other_path: str) -> None:
        """Reject an overlapping output path, which would overwrite or pollute this folder."""
        self_uri = f"{self.uri}/"
        other_uri = f"{Folder(self.spark, other_path).uri}/"
        if self_uri.startswith(other_uri) or other_uri.startswith(self_uri):
            raise ValueError(f"{self.path} and {other_path} must be separate folders")


class WorkFolder(Folder):
    """A uniquely named temporary folder, and therefore the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._at(), True)
