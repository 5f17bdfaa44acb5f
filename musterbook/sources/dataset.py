"""Query inputs: landing tables, uploads, snapshots, completion markers and incoming files.

These come from either a workspace maintained by the jobs or a directory of Parquet extracts.
"""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, StructType

from musterbook import PROCESS_START
from musterbook.operators.frames import (
    collect_distinct_dates,
    create_empty_df,
    union_all,
)
from musterbook.sources.marks import MARKER_SCHEMA
from musterbook.sources.schema import (
    DEPARTMENTS,
    HIRES,
    JOBS,
    OBJECTS,
    landing_table_name,
    object_schema,
)
from musterbook.sources.snapshots import SnapshotArchive, SnapshotSource
from musterbook.sources.uploads import RECORD_SCHEMA, Inbox, UploadLog, UploadSource
from musterbook.sources.workspace import Workspace
from musterbook.storage import Location

# Table name prefix for each object's upload log and snapshot archive.
_PREFIXES = {DEPARTMENTS: "department", JOBS: "job", HIRES: "hire"}

# Input bytes per core in a streaming micro-batch.
_BATCH_BYTES_PER_CORE = 128 * 2**20


def open_dataset(spark: SparkSession, folder: str) -> "Dataset":
    """Open ``folder`` as extracts if it contains any ``*.parquet``, otherwise as a workspace."""
    if Location(spark, folder).count("*.parquet"):
        return ExtractDataset(spark, folder)
    return WorkspaceDataset(Workspace(spark, folder))


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files in micro-batches sized to the cluster. ``path`` may be a single file."""
    location = Location(spark, path)
    # The file stream source requires a directory or glob, so express a single file as a glob.
    source = f"{location.parent}/{{{location.name}}}" if location.is_file() else path
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source)
    )


class Dataset(ABC):
    """Read-only access to the hiring records."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @property
    def hires(self) -> DataFrame:
        return self.landing(HIRES)

    @property
    def departments(self) -> DataFrame:
        return self.landing(DEPARTMENTS)

    @property
    def jobs(self) -> DataFrame:
        return self.landing(JOBS)

    @property
    @abstractmethod
    def marks(self) -> DataFrame:
        """The completion markers from previous runs."""

    @property
    @abstractmethod
    def archive(self) -> SnapshotSource:
        """The retained snapshots, as a source for restores."""

    @property
    @abstractmethod
    def uploads(self) -> UploadSource:
        """The CSV uploads, as a source for loads."""

    @abstractmethod
    def landing(self, object_name: str) -> DataFrame:
        """Read an object's landing table."""

    @abstractmethod
    def snapshots(self, object_name: str) -> DataFrame:
        """Read all retained snapshots of an object, with a ``snapshot_date`` column."""

    @abstractmethod
    def snapshot_dates(self, object_name: str) -> list[date]:
        """Return the dates of an object's retained snapshots, oldest first."""

    def hire_stream(self) -> DataFrame:
        """Return a stream of incoming hire rows."""
        return read_parquet_stream(
            self.spark, self._arrival_path(HIRES), object_schema(HIRES)
        )

    def upload_stream(self, object_name: str) -> DataFrame:
        """Return a stream of an object's incoming raw CSV records."""
        path = self._arrival_path(f"{_PREFIXES[object_name]}_uploads")
        return read_parquet_stream(self.spark, path, RECORD_SCHEMA)

    def trial_workspace(self, *object_names: str) -> Workspace:
        """Create a temporary workspace seeded with the named landing tables from this dataset."""
        workspace = Workspace.temporary(self.spark)
        for name in object_names:
            workspace.landing(name).link(self._landing_paths(name), object_schema(name))
        return workspace

    @abstractmethod
    def _landing_paths(self, object_name: str) -> list[str]:
        """Return the paths to a landing table's Parquet data."""

    @abstractmethod
    def _arrival_path(self, table: str) -> str:
        """Return the path where a table's new Parquet files arrive."""


class WorkspaceDataset(Dataset):
    """A dataset backed by a workspace's current landing tables, inbox, Avro backups and markers."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace.spark)
        self._workspace = workspace

    @property
    def marks(self) -> DataFrame:
        return self._workspace.marks.read()

    @property
    def archive(self) -> SnapshotSource:
        return self._workspace.backups

    @property
    def uploads(self) -> UploadSource:
        return Inbox(self._workspace.inbox, PROCESS_START.date())

    def landing(self, object_name: str) -> DataFrame:
        return self._workspace.landing(object_name).read()

    def snapshots(self, object_name: str) -> DataFrame:
        table_name = landing_table_name(object_name)
        snapshot_dfs = [
            self.archive.find(table_name, day).withColumn("snapshot_date", lit(day))
            for day in self.snapshot_dates(object_name)
        ]
        return union_all(
            [create_empty_df(self.spark, _snapshot_schema(object_name)), *snapshot_dfs]
        )

    def snapshot_dates(self, object_name: str) -> list[date]:
        return self._workspace.backups.dates(landing_table_name(object_name))

    def _landing_paths(self, object_name: str) -> list[str]:
        return self._workspace.landing(object_name).folders()

    def _arrival_path(self, table: str) -> str:
        return str(self._workspace.arrivals / table)


class ExtractDataset(Dataset):
    """A dataset backed by a directory with one ``<table>.parquet`` per landing or history table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self._folder = str(folder).rstrip("/")

    @property
    def marks(self) -> DataFrame:
        return self._read("task_marks", MARKER_SCHEMA)

    @property
    def archive(self) -> SnapshotSource:
        paths = {
            landing_table_name(o): self._path(f"{_PREFIXES[o]}_snapshots")
            for o in OBJECTS
        }
        return SnapshotArchive(self.spark, paths)

    @property
    def uploads(self) -> UploadSource:
        return UploadLog(
            lambda name: self._read(f"{_PREFIXES[name]}_uploads", RECORD_SCHEMA)
        )

    def landing(self, object_name: str) -> DataFrame:
        return self._read(object_name, object_schema(object_name))

    def snapshots(self, object_name: str) -> DataFrame:
        return self._read(
            f"{_PREFIXES[object_name]}_snapshots", _snapshot_schema(object_name)
        )

    def snapshot_dates(self, object_name: str) -> list[date]:
        return collect_distinct_dates(self.snapshots(object_name), "snapshot_date")

    def _landing_paths(self, object_name: str) -> list[str]:
        return [self._path(object_name)]

    def _arrival_path(self, table: str) -> str:
        return self._path(table)

    def _path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))


def _snapshot_schema(object_name: str) -> StructType:
    return object_schema(object_name).add("snapshot_date", DateType())
