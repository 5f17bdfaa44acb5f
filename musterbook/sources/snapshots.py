"""Dated table snapshots: Avro backups and archives that store multiple dates in one table."""

from collections.abc import Mapping
from datetime import date
from fnmatch import fnmatchcase
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from musterbook.storage import Location

# Spark ships its Avro reader and writer, but the short name "avro" requires an extra jar.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_MANIFEST_FILE = "_snapshot.json"
_DATE_GLOB = "????-??-??"


class SnapshotSource(Protocol):
    """Interface for reading snapshots during a restore."""

    def find(self, table_name: str, snapshot_date: date) -> DataFrame | None:
        """Return a table's snapshot for the exact date with its stored schema, or None."""


def snapshot_name(table_name: str, snapshot_date: date) -> str:
    """Return ``<table>-<date>``, using the unqualified table name."""
    return f"{table_name.rpartition('.')[2]}-{snapshot_date.isoformat()}"


class BackupFolder:
    """A backup store with one directory of Avro files per table and date.

    A snapshot is complete only if it has a manifest with a matching file count, so interrupted or
    partially copied snapshots are never restored. A single Avro file exported by another tool
    under a snapshot's name is accepted as is.
    """

    def __init__(self, location: Location):
        self.location = location

    def write(
        self,
        table_name: str,
        snapshot_date: date,
        df: DataFrame,
        version: int | None = None,
    ) -> None:
        """Snapshot a table ``version``, replacing the date's existing snapshot only on success."""
        target = self.location / snapshot_name(table_name, snapshot_date)
        # Write a date's first snapshot in place, since object stores rename directories by copying.
        output_dir = target.new_draft() if target.published().exists() else target
        df.write.format(AVRO_FORMAT).save(str(output_dir))
        manifest = {"table": table_name, "version": version, "format": "avro"}
        (output_dir / _MANIFEST_FILE).create_json(
            manifest | {"files": output_dir.count("*.avro")}
        )
        if output_dir is not target:
            target.publish(output_dir)

    def has(
        self, table_name: str, snapshot_date: date, version: int | None = None
    ) -> bool:
        """Return whether a complete snapshot exists for the date, matching ``version`` if given."""
        snapshot = self._snapshot(table_name, snapshot_date)
        return _is_complete(snapshot) and version in (
            None,
            _read_manifest(snapshot).get("version"),
        )

    def find(self, table_name: str, snapshot_date: date) -> DataFrame | None:
        snapshot = self._snapshot(table_name, snapshot_date)
        if not _is_complete(snapshot):
            return None
        return self.location.spark.read.format(AVRO_FORMAT).load(str(snapshot))

    def dates(self, table_name: str) -> list[date]:
        """Return the dates of a table's complete snapshots, oldest first."""
        names = self.location.published_names(_snapshot_glob(table_name))
        snapshot_dates = [
            date.fromisoformat(name[-len(_DATE_GLOB) :]) for name in names
        ]
        return [day for day in snapshot_dates if self.has(table_name, day)]

    def signatures(self, table_name: str) -> dict[date, str]:
        """Map each of ``dates`` to a signature that changes when its snapshot is replaced."""
        return {
            day: self._snapshot(table_name, day).signature()
            for day in self.dates(table_name)
        }

    def unused_copies(self, table_name: str) -> list[Location]:
        """List a table's superseded and incomplete snapshots, which restores never read."""
        pattern = _snapshot_glob(table_name)
        incomplete = [
            path for path in self.location.children(pattern) if not _is_complete(path)
        ]
        stale_paths = self.location.leftovers()
        return [
            *incomplete,
            *(path for path in stale_paths if fnmatchcase(path.name, f"{pattern}*")),
        ]

    def _snapshot(self, table_name: str, snapshot_date: date) -> Location:
        return (self.location / snapshot_name(table_name, snapshot_date)).published()


def _snapshot_glob(table_name: str) -> str:
    return f"{table_name.rpartition('.')[2]}-{_DATE_GLOB}"


def _is_complete(snapshot: Location) -> bool:
    return snapshot.is_file() or _read_manifest(snapshot).get(
        "files"
    ) == snapshot.count("*.avro")


def _read_manifest(snapshot: Location) -> dict:
    file = snapshot / _MANIFEST_FILE
    return file.read_json() if not snapshot.is_file() and file.exists() else {}


class SnapshotArchive:
    """Parquet archives keyed by table name, with snapshots identified by ``snapshot_date``."""

    def __init__(self, spark: SparkSession, paths: Mapping[str, str]):
        self._spark = spark
        self._paths = paths

    def find(self, table_name: str, snapshot_date: date) -> DataFrame | None:
        archive_df = self._spark.read.parquet(self._paths[table_name])
        snapshot_df = archive_df.filter(col("snapshot_date") == snapshot_date).drop(
            "snapshot_date"
        )
        return None if snapshot_df.isEmpty() else snapshot_df
