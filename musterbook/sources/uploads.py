"""Upload sources: an inbox of CSV files or a log table of raw records.

An upload is all the data delivered for one object on one day, so the list of uploads stays small
regardless of data volume.
"""

from collections.abc import Callable, Collection
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from musterbook.operators.frames import collect_distinct_dates
from musterbook.sources.csv_records import read_records
from musterbook.storage import Location

RECORD_SCHEMA = (
    "record_id bigint, upload_date date, file_name string, record_text string"
)


class UploadSource(Protocol):
    """Interface that load jobs use to read uploads."""

    def dates(self, object_name: str) -> list[date]:
        """Return an object's upload dates in ascending order."""

    def records(
        self, object_name: str, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Return an object's raw records, optionally filtered by upload date."""

    def signature(self, object_name: str, upload_date: date) -> str | None:
        """Return a fingerprint that changes on redelivery, or None if uploads are immutable."""


class Inbox:
    """A folder of headerless CSV files.

    ``<object>.csv`` is treated as the upload for the run date. If it is absent, uploads are read
    from ``<object>/upload_date=YYYY-MM-DD/``, or from ``<object>/`` if that is unpartitioned.
    Unless ``allow_empty`` is set, empty files and folders are skipped to avoid truncating a table.
    """

    def __init__(self, location: Location, run_date: date, allow_empty: bool = False):
        self._location = location
        self._run_date = run_date
        self._allow_empty = allow_empty

    def dates(self, object_name: str) -> list[date]:
        uploads = self._offered(object_name).items()
        return [
            day for day, upload in uploads if self._allow_empty or upload.has_content()
        ]

    def records(
        self, object_name: str, dates: Collection[date] | None = None
    ) -> DataFrame:
        path = self._path(object_name)
        return read_records(path.spark, str(path), self._run_date, dates)

    def signature(self, object_name: str, upload_date: date) -> str:
        path = self._path(object_name)
        partition = path / f"upload_date={upload_date.isoformat()}"
        return (
            partition if not path.is_file() and partition.exists() else path
        ).signature()

    def _offered(self, object_name: str) -> dict[date, Location]:
        path = self._path(object_name)
        partitions = {
            _parse_partition_date(folder): folder
            for folder in path.children("upload_date=*")
        }
        return partitions or {self._run_date: path}

    def _path(self, object_name: str) -> Location:
        for name in (f"{object_name}.csv", object_name):
            if (self._location / name).exists():
                return self._location / name
        raise FileNotFoundError(f"{self._location} holds no upload of {object_name}")


class UploadLog:
    """Uploads logged in one ``RECORD_SCHEMA`` table per object, loaded by ``read_table``."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table

    def dates(self, object_name: str) -> list[date]:
        return collect_distinct_dates(self._read(object_name), "upload_date")

    def records(
        self, object_name: str, dates: Collection[date] | None = None
    ) -> DataFrame:
        log_df = self._read(object_name)
        return (
            log_df
            if dates is None
            else log_df.filter(col("upload_date").isin(list(dates)))
        )

    def signature(self, object_name: str, upload_date: date) -> None:
        """Return None, since logged uploads are never redelivered."""


def _parse_partition_date(folder: Location) -> date:
    return date.fromisoformat(folder.name.partition("=")[2])
