"""File utilities for any Hadoop-compatible file system."""

import json
import time
from contextvars import ContextVar
from copy import copy
from hashlib import sha256
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from musterbook.session import get_shared_folder

# Spark ignores files whose names start with an underscore or a dot.
DATA_FILE_GLOB = "[^_.]*"

_STAGING_FOLDER = "_drafts"
_REPLACED_FOLDER = "_replaced"

# Temporary folders created in this thread's innermost ``Scratch`` block.
_block_temp_locations: ContextVar[list["Location"]] = ContextVar("made_in_block")

# URIs of all temporary folders created by this run.
_run_temp_paths: list[str] = []


class Location:
    """A file or folder, local or remote. ``location / "name"`` is a child; ``str`` is its URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._as_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._uri = self._fs.makeQualified(hadoop_path).toString()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Location":
        """Create a folder under the cluster's shared folder, deleted on application exit."""
        folder = cls(spark, get_shared_folder(spark)) / f"work-{uuid4().hex}"
        folder._fs.mkdirs(folder._path)
        folder._fs.deleteOnExit(folder._path)
        _block_temp_locations.get([]).append(folder)
        _run_temp_paths.append(str(folder))
        return folder

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> "Location":
        return self._at(f"{self._uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return self._at(self._uri.rpartition("/")[0])

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file or folder, including subfolders."""
        return self._fs.getContentSummary(self._path).getLength()

    def has_content(self) -> bool:
        """Return whether this file, or any data file in this folder, is non-empty."""
        return any(status.getLen() for status in self._data_files())

    def signature(self) -> str:
        """Hash the name, size and modification time of this file or this folder's data files."""
        files = self._data_files()
        file_metadata = [
            (f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files
        ]
        return sha256(json.dumps(file_metadata).encode()).hexdigest()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the children matching a glob pattern."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def children(self, pattern: str) -> list["Location"]:
        """Return the children matching a glob pattern, sorted by name."""
        return [self / name for name in self.names(pattern)]

    def last(self, pattern: str) -> "Location | None":
        """Return the last matching child in name order, or None if nothing matches."""
        matches = self._matching(pattern)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def count(self, pattern: str) -> int:
        """Count the children matching a glob pattern."""
        return len(self._matching(pattern))

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Create this JSON file atomically, so readers never see a partial write."""
        temp_file = self.parent / f"_draft-{uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def discard(self) -> bool:
        """Delete this path if it is, or is under, a temp folder of this run; return True if deleted."""
        path = self._path
        is_temporary = f"{path.toString()}/".startswith(
            tuple(f"{root}/" for root in _run_temp_paths)
        )
        return is_temporary and self._fs.delete(path, True)

    def new_draft(self) -> "Location":
        """Return a unique staging path for the next version of this folder."""
        return self.parent / f"{_STAGING_FOLDER}/{self.name}-{uuid4().hex}"

    def publish(self, staged: "Location") -> None:
        """Replace this folder with ``staged``, archiving the previous version in ``_replaced``.

        This takes two renames. If interrupted between them, ``published`` returns the old version.
        """
        if self.exists():
            self.move_to(
                self.parent / f"{_REPLACED_FOLDER}/{self.name}@{time.time_ns()}"
            )
        staged.move_to(self)

    def published(self) -> "Location":
        """Return this folder, or its latest archived version after an interrupted ``publish``."""
        return (
            self
            if self.exists()
            else (self.parent / _REPLACED_FOLDER).last(f"{self.name}@*") or self
        )

    def published_names(self, pattern: str) -> list[str]:
        """Return the sorted names of matching children that have a ``published`` version."""
        archived = (
            name.rpartition("@")[0]
            for name in (self / _REPLACED_FOLDER).names(f"{pattern}@*")
        )
        return sorted({*self.names(pattern), *archived})

    def leftovers(self) -> list["Location"]:
        """List the unpublished staging folders and superseded versions of this folder's children."""
        in_use = {(self / name).published().name for name in self.published_names("*")}
        superseded = [
            path
            for path in (self / _REPLACED_FOLDER).children("*")
            if path.name not in in_use
        ]
        return [*(self / _STAGING_FOLDER).children("*"), *superseded]

    @property
    def _path(self):
        return self._as_path(self._uri)

    def _at(self, uri: str) -> "Location":
        location = copy(self)
        location._uri = uri
        return location

    def _data_files(self):
        is_file = self.is_file()
        return (
            [self._fs.getFileStatus(self._path)]
            if is_file
            else self._matching(DATA_FILE_GLOB)
        )

    def _matching(self, pattern: str):
        """Return the Hadoop ``FileStatus`` of each matching child, sorted by name."""
        return self._fs.globStatus((self / pattern)._path) or []


class Scratch:
    """Tracks temporary folders created in its ``with`` blocks so a job can delete them early."""

    def __init__(self):
        self._folders: list[Location] = []

    def __enter__(self) -> "Scratch":
        self._outer = _block_temp_locations.set(self._folders)
        return self

    def __exit__(self, *_) -> None:
        _block_temp_locations.reset(self._outer)

    def keep_only_last(self) -> None:
        """Delete all tracked folders except the newest, which holds the latest result."""
        while len(self._folders) > 1:
            self._folders.pop(0).discard()
