"""Completion markers that track finished tasks per object and run."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from musterbook.operators.frames import create_empty_df
from musterbook.sources.schema import OBJECTS
from musterbook.storage import Location

LOAD = "load"
TRANSFORM = "transform"
BACKUP = "backup"
RESTORE = "restore"

MARKER_SCHEMA = (
    "run_date date, task string, object_name string, marked_at timestamp, note string"
)


class MarkerStore:
    """Stores one small JSON file per marker, so a restart can check it without a Spark job.

    The transform task covers all objects at once, so its markers have no object name.
    """

    def __init__(self, location: Location):
        self.location = location

    def add(
        self, run_date: date, task: str, object_name: str | None, note: str = "DONE"
    ) -> None:
        """Mark a task as complete. Repeated calls append a marker only if the note has changed."""
        marker_dir = self._folder(task, object_name)
        latest_marker = marker_dir.last(f"{run_date.isoformat()}*.json")
        if latest_marker and latest_marker.read_json()["note"] == note:
            return
        suffix = (
            f"_{marker_dir.count(f'{run_date.isoformat()}*.json'):06d}"
            if latest_marker
            else ""
        )
        (marker_dir / f"{run_date.isoformat()}{suffix}.json").create_json(
            {
                "run_date": run_date.isoformat(),
                "task": task,
                "object_name": object_name,
                "marked_at": datetime.now(timezone.utc).isoformat(),
                "note": note,
            }
        )

    def has(self, run_date: date, task: str, object_name: str | None) -> bool:
        return (
            self._folder(task, object_name) / f"{run_date.isoformat()}.json"
        ).exists()

    def dates(self, task: str, object_name: str | None) -> list[date]:
        """Return the run dates for which a task completed, oldest first."""
        return list(self._last_files(task, object_name))

    def notes(self, task: str, object_name: str | None) -> dict[date, str]:
        """Return the latest note for each run in which a task completed."""
        files = self._last_files(task, object_name)
        return {day: file.read_json()["note"] for day, file in files.items()}

    def adopt(self, markers: DataFrame, run_date: date, task: str) -> None:
        """Import a task's markers from an external run so that it can be resumed.

        Markers for unknown objects are ignored. Object names are case-sensitive.
        """
        task_markers = markers.filter(
            (col("run_date") == run_date) & (col("task") == task)
        )
        if task == TRANSFORM:
            object_names = [] if task_markers.isEmpty() else [None]
        else:
            known_objects = task_markers.filter(
                col("object_name").isin(*OBJECTS)
            ).select("object_name")
            object_names = [
                row.object_name for row in known_objects.distinct().collect()
            ]
        for name in object_names:
            self.add(run_date, task, name, "adopted")

    def read(self) -> DataFrame:
        """Read all markers as a DataFrame."""
        spark = self.location.spark
        if not self.location.exists():
            return create_empty_df(spark, MARKER_SCHEMA)
        return spark.read.json(
            str(self.location), MARKER_SCHEMA, recursiveFileLookup=True
        )

    def _folder(self, task: str, object_name: str | None) -> Location:
        return self.location / f"{task}/{object_name or 'all'}"

    def _last_files(self, task: str, object_name: str | None) -> dict[date, Location]:
        files = self._folder(task, object_name).children("????-??-??*.json")
        return {
            date.fromisoformat(file.name[: len("YYYY-MM-DD")]): file for file in files
        }
