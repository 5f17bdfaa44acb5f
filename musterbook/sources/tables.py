"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old data before the new data is committed, and an append that
fails mid-commit leaves partial output. Each change here is therefore a plain Parquet write to a
new folder, followed by a small manifest listing the table's current folders. Readers see the
previous version until that manifest exists. Only one writer per table is supported at a time.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from musterbook.operators.frames import create_empty_df
from musterbook.storage import Location

CommitMetadata = dict[str, Any]

# Commit metadata key for merge-on-read tables. Its value is the SQL that merges ``{rows}``.
MERGE_QUERY_KEY = "combined by"

# Compact recent appends once the oldest is at most this fraction of their total size.
_COMPACTION_RATIO = 0.25

_APPEND_PREFIX = "add-"
_DATA_FOLDER = "data"
_PARTITION_COLUMN = "part"


class MissingTableError(LookupError):
    """Raised when reading a table that does not exist yet."""


@dataclass(frozen=True)
class TableVersion:
    """A committed table version. Version 0 means the table does not exist.

    Managed ``folders`` are relative to the table location, so a workspace can be copied or moved.
    ``stamps`` holds metadata committed with the data, such as the last applied micro-batch ID.
    Later versions inherit it, so a restarted job can skip work that is already committed.
    """

    number: int = 0
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    stamps: CommitMetadata = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed to a table."""

    folder: str
    rows: DataFrame


class Table:
    """A versioned table. If ``catalog`` is set, it is also registered as a view of the same name.

    Write methods accept ``audit_columns``, which describe the change. They are stored in the data
    files and returned to the caller, but excluded from the table schema.
    """

    def __init__(self, name: str, location: Location, catalog: bool = False):
        self.name = name
        self.location = location
        self.spark = location.spark
        self._versions = location / "versions"
        self._catalog = catalog
        self._last_seen = TableVersion()

    def version(self) -> TableVersion:
        """Return the current version, listing manifests once and then probing for newer ones."""
        current = self._last_seen
        if not current.number and (latest_manifest := self._versions.last("*.json")):
            current = TableVersion(**latest_manifest.read_json())
        while (next_manifest := self._version_file(current.number + 1)).exists():
            current = TableVersion(**next_manifest.read_json())
        self._last_seen = current
        return current

    def exists(self) -> bool:
        return self.version().number > 0

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        version = self._existing_version()
        labels = (
            version.folders if partitions is None else map(_partition_label, partitions)
        )
        folders = [
            version.folders[label] for label in labels if label in version.folders
        ]
        return self._rows(version, folders)

    def read_version(self, number: int) -> DataFrame:
        """Read the table as of the given version, provided its data folders still exist."""
        version = TableVersion(**self._version_file(number).read_json())
        return self._rows(version, list(version.folders.values()))

    def folders(self) -> list[str]:
        """Return the current data paths, for tools that read the Parquet files directly."""
        return self._paths(self._existing_version().folders.values())

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from superseded, rejected, aborted or in-progress writes."""
        current_paths = self._paths(self.version().folders.values())
        referenced = {
            path.partition(f"/{_PARTITION_COLUMN}=")[0] for path in current_paths
        }
        all_folders = map(str, (self.location / _DATA_FOLDER).children("*"))
        return [folder for folder in all_folders if folder not in referenced]

    def create_if_absent(self, schema: StructType) -> None:
        if not self.exists():
            self._publish(TableVersion(), schema, {})

    def clear(self) -> None:
        """Truncate the table. The old data is retained and listed by ``unused_folders``."""
        current = self._existing_version()
        self._publish(current, StructType.fromJson(current.schema), {})

    def link(self, paths: Iterable[str], schema: StructType) -> None:
        """Point the table at existing Parquet files without copying or modifying them."""
        folders = {
            f"link-{i}": str(Location(self.spark, path)) for i, path in enumerate(paths)
        }
        self._publish(self.version(), schema, folders)

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage ``df`` without committing it. Pass the result to ``replace`` or ``append``."""
        folder = _new_folder()
        df.write.parquet(str(self.location / folder))
        return StagedWrite(folder, self._scan(df.schema, [folder]))

    def replace(
        self,
        data: DataFrame | StagedWrite,
        *,
        audit_columns: Sequence[str] = (),
        stamps: CommitMetadata | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the written rows. ``data`` may derive from this table."""
        current = self.version()
        staged = self._written(data)
        schema = _drop_fields(staged.rows.schema, audit_columns)
        self._publish(current, schema, {"all": staged.folder}, stamps)
        return staged.rows

    def append(
        self,
        data: DataFrame | StagedWrite,
        *,
        audit_columns: Sequence[str] = (),
        stamps: CommitMetadata | None = None,
    ) -> DataFrame:
        """Append ``data``, creating the table if needed, and return the written rows."""
        current = self.version()
        staged = self._written(data)
        schema = _drop_fields(staged.rows.schema, audit_columns)
        self._require_same_columns(current, schema)
        folders = current.folders | {f"{_APPEND_PREFIX}{current.number}": staged.folder}
        self._publish(current, schema, folders, stamps)
        return staged.rows

    def merge_recent_appends(self) -> None:
        """Run size-tiered compaction on recent appends, for writers that append continuously.

        A row is only rewritten into a folder several times larger, so both the folder count and
        write amplification grow logarithmically with table size.
        """
        current = self.version()
        appended = {
            label: f
            for label, f in current.folders.items()
            if label.startswith(_APPEND_PREFIX)
        }
        sizes = [(self.location / folder).size() for folder in appended.values()]
        start_indices = [
            i
            for i, size in enumerate(sizes)
            if size <= _COMPACTION_RATIO * sum(sizes[i:])
        ]
        if start_indices:
            labels = list(appended)[start_indices[0] :]
            compacted = self.draft(
                self._rows(current, [appended[label] for label in labels])
            )
            retained = {
                label: f for label, f in current.folders.items() if label not in labels
            }
            self._publish(
                current, compacted.rows.schema, retained | {labels[0]: compacted.folder}
            )

    def compact(self) -> None:
        """Compact an unpartitioned table into one folder so that reads open fewer files."""
        labels = self._existing_version().folders
        if len(labels) > 1 and not any(
            label.startswith(f"{_PARTITION_COLUMN}=") for label in labels
        ):
            self.replace(self.read())

    def replace_partitions(
        self,
        df: DataFrame,
        partition_expr: Column,
        *,
        only: Iterable[int] | None = None,
        stamps: CommitMetadata | None = None,
    ) -> None:
        """Write ``df`` partitioned by an integer expression.

        ``only`` lists the partitions to overwrite; any with no rows in ``df`` become empty, and
        unlisted partitions are untouched. If it is omitted, the whole table is overwritten.
        """
        current, folder = self.version(), _new_folder()
        retained = {}
        if only is not None:
            self._require_same_columns(current, df.schema)
            target_labels = set(map(_partition_label, only))
            retained = {
                label: path
                for label, path in current.folders.items()
                if label not in target_labels
            }
        partitioned_df = df.withColumn(_PARTITION_COLUMN, partition_expr)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            str(self.location / folder)
        )
        labels = (self.location / folder).names(f"{_PARTITION_COLUMN}=*")
        if only is not None and not target_labels.issuperset(labels):
            raise ValueError(
                f"rows for {self.name} fall outside the partitions being replaced"
            )
        new_folders = {label: f"{folder}/{label}" for label in labels}
        self._publish(current, df.schema, retained | new_folders, stamps)

    def _version_file(self, number: int) -> Location:
        return self._versions / f"{number:010d}.json"

    def _existing_version(self) -> TableVersion:
        version = self.version()
        if not version.number:
            raise MissingTableError(
                f"table {self.name} does not exist in {self.location}"
            )
        return version

    def _written(self, data: DataFrame | StagedWrite) -> StagedWrite:
        return data if isinstance(data, StagedWrite) else self.draft(data)

    def _paths(self, folders: Iterable[str]) -> list[str]:
        """Resolve managed and linked folders to full paths."""
        return [
            str(self.location / f) if f.startswith(f"{_DATA_FOLDER}/") else f
            for f in folders
        ]

    def _rows(self, version: TableVersion, folders: list[str]) -> DataFrame:
        df = self._scan(StructType.fromJson(version.schema), folders)
        merge_query = version.stamps.get(MERGE_QUERY_KEY)
        return (
            self.spark.sql(merge_query, rows=df)
            if merge_query and len(folders) > 1
            else df
        )

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*self._paths(folders))

    def _require_same_columns(self, current: TableVersion, schema: StructType) -> None:
        actual = schema.simpleString()
        expected = (
            StructType.fromJson(current.schema).simpleString()
            if current.number
            else actual
        )
        if expected != actual:
            raise ValueError(f"table {self.name} holds {expected}, not {actual}")

    def _publish(
        self,
        base: TableVersion,
        schema: StructType,
        folders: dict,
        stamps: CommitMetadata | None = None,
    ) -> None:
        """Commit the version after ``base``. Fails if another writer has already committed it."""
        version = TableVersion(
            base.number + 1, schema.jsonValue(), folders, base.stamps | (stamps or {})
        )
        self._version_file(version.number).create_json(asdict(version))
        if self._catalog:
            self._create_view(
                schema,
                self._paths(folders.values()),
                version.stamps.get(MERGE_QUERY_KEY),
            )

    def _create_view(
        self, schema: StructType, folders: list[str], merge_query: str | None
    ) -> None:
        typed_nulls = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) `{f.name}`" for f in schema
        )
        columns = ", ".join(f"`{name}`" for name in schema.names)
        selects = [f"SELECT {typed_nulls} WHERE false"]
        selects += [f"SELECT {columns} FROM parquet.`{folder}`" for folder in folders]
        query = " UNION ALL ".join(selects)
        if merge_query and len(folders) > 1:
            query = merge_query.format(rows=f"({query})")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.name.partition('.')[0]}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")


def _new_folder() -> str:
    return f"{_DATA_FOLDER}/{uuid4().hex}"


def _partition_label(value: int) -> str:
    return f"{_PARTITION_COLUMN}={value}"


def _drop_fields(schema: StructType, names: Sequence[str]) -> StructType:
    return StructType([column for column in schema if column.name not in names])
