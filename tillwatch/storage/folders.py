"""File and directory utilities for any Hadoop file system the session is configured to use."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path wrapper with the file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str, parent: Folder | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_type = (
            parent._path_type
            if parent
            else getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        )
        self._location = self._path_type(self.path)
        self._files = (
            parent._files
            if parent
            else self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[-1]

    def absolute(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._files.makeQualified(self._location).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._location).depth()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._location)

    def size(self) -> int:
        """Return the total size of the file or directory in bytes."""
        return self._files.getContentSummary(self._location).getLength()

    def create(self, temporary: bool = False) -> None:
        """Create the directory, which must not exist. If `temporary`, delete it on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        if temporary:
            self._files.deleteOnExit(self._location)

    def draft(self) -> Folder:
        """Return a unique staging path in this directory that is hidden from readers."""
        return self / f"_drafts/{uuid.uuid4().hex}"

    def move_to(self, target: Folder) -> None:
        """Rename atomically, so readers never see partial content. The target must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write `text` to a file at this path. Not atomic: an interruption can leave a partial file."""
        stream = self._files.create(self._location)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small metadata file containing `text` in this directory."""
        staging_file = self.draft()
        staging_file.write_text(text)
        staging_file.move_to(self / name)

    def read_note(self, name: str) -> str | None:
        """Read a metadata file written by `write_note`, or return None if it does not exist."""
        metadata_file = self / name
        if not self._files.isDirectory(self._location) or not metadata_file.exists():
            return None
        stream = self._files.open(metadata_file._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def find_last_entry_number(
    get_entry_path: Callable[[int], Folder], last_known: int = 0
) -> int:
    """Return the last existing entry in 1, 2, 3, ..., or 0. Exponential search from `last_known` avoids a listing."""
    step = 1
    while step:
        if get_entry_path(last_known + step).exists():
            last_known, step = last_known + step, 2 * step
        else:
            step //= 2
    return last_known


class VersionedValue:
    """An infrequently updated value stored as numbered JSON files. The highest version is the current value."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._known = 0

    def count(self) -> int:
        """Return the number of versions written."""
        self._known = find_last_entry_number(
            lambda version: self.folder / str(version), self._known
        )
        return self._known

    def last(self, default: Any = None) -> Any:
        """Return the latest value, or `default` if there is none."""
        version = self.count()
        return json.loads(self.folder.read_note(str(version))) if version else default

    def add(self, value: Any, after: int | None = None) -> None:
        """Write a JSON-serializable value as the next version. If `after` is given, fail if a newer version exists."""
        self.folder.write_note(
            str((self.count() if after is None else after) + 1), json.dumps(value)
        )
