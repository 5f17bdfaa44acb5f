"""Run auditing: add run timestamps to rows and find each run's unfinished tasks."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, lit, struct, when

from musterbook import PROCESS_START
from musterbook.functions.timestamps import to_utc_ntz
from musterbook.sources.marks import BACKUP, LOAD, TRANSFORM
from musterbook.sources.schema import OBJECTS

RUN_START_COLUMN = "__exec_ts__"

# Tasks that every run must complete. Restores only run on demand.
REQUIRED_TASKS = (
    *((task, name) for task in (LOAD, BACKUP) for name in OBJECTS),
    (TRANSFORM, None),
)


def with_run_start(df: DataFrame, run_start: datetime = PROCESS_START) -> DataFrame:
    """Set ``__exec_ts__`` to the run start in whole UTC seconds. Treat naive datetimes as UTC."""
    if run_start.tzinfo is not None:
        run_start = run_start.astimezone(timezone.utc)
    iso_timestamp = run_start.replace(tzinfo=None, microsecond=0).isoformat()
    return df.withColumn(RUN_START_COLUMN, lit(iso_timestamp).cast("timestamp_ntz"))


def find_unfinished_tasks(markers: DataFrame) -> DataFrame:
    """Return each run's required tasks with no completion marker, and their last prior success."""
    task_statuses = [
        struct(
            lit(task).alias("task"),
            lit(object_name).cast("string").alias("object_name"),
            bool_or(_is_marker_for(task, object_name)).alias("done"),
        )
        for task, object_name in REQUIRED_TASKS
    ]
    runs = markers.groupBy("run_date").agg(
        array(*task_statuses).alias("owed"),
        to_utc_ntz(F.max("marked_at")).alias("last_mark_at"),
    )
    task_window = Window.partitionBy("task", "object_name").orderBy("run_date")
    return (
        runs.select("run_date", inline("owed"), "last_mark_at")
        .withColumn(
            "last_done", F.max(when(col("done"), col("run_date"))).over(task_window)
        )
        .filter(~col("done"))
        .drop("done")
    )


def _is_marker_for(task: str, object_name: str | None) -> Column:
    same_task = col("task") == task
    return (
        same_task & col("object_name").eqNullSafe(object_name)
        if object_name
        else same_task
    )
