"""Enforce a retention period on the hires table and its backups.

An employee is expired if their latest hire timestamp across the table and all snapshots is before
the cutoff. All their rows are deleted, including undated ones. Employees with no hire timestamp at
all are retained.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from musterbook.functions.timestamps import parse_hire_timestamp
from musterbook.operators.frames import (
    create_empty_df,
    create_literal_df,
    materialized,
    union_all,
)
from musterbook.operators.skew import MIN_HOT_ROWS, salted_join
from musterbook.session import run_concurrently
from musterbook.sources.dataset import WorkspaceDataset
from musterbook.sources.schema import HIRES
from musterbook.sources.tables import Table
from musterbook.sources.workspace import Workspace
from musterbook.storage import Location

# Holds the expired employees of an in-progress or interrupted purge. Empty otherwise.
PENDING_PURGE_TABLE = "audit.hires_being_purged"

_REPORT_SCHEMA = """store string, snapshot_date date,
    rows_removed bigint, employees_removed bigint, rows_kept bigint"""


@dataclass(frozen=True)
class PurgeResult:
    """A ``report`` with one row per store, and the paths of ``old_copies`` awaiting deletion."""

    report: DataFrame
    old_copies: list[str]


def purge_expired(workspace: Workspace, cutoff_date: date) -> PurgeResult:
    """Purge employees last hired before ``cutoff_date`` (UTC) from the hires table and snapshots.

    Each store (the table or a snapshot) is rewritten atomically, and only if it has expired rows.
    The expired ids are saved first, because an interrupted purge may have deleted an employee's
    dated rows while leaving their undated ones.

    Purged rows cannot be restored. Superseded files are deleted only in a temporary workspace,
    since jobs never delete an earlier run's output; otherwise they are listed in ``old_copies``.
    """
    pending_table = workspace.table(PENDING_PURGE_TABLE, view=False)
    dataset = WorkspaceDataset(workspace)
    flagged_df = _with_expiry(
        _summarize_ids_by_store(dataset.hires, dataset.snapshots(HIRES)),
        pending_table,
        cutoff_date,
    )
    # Retained ids are only needed if they have enough rows to be a hot key.
    is_frequent = col("count") >= MIN_HOT_ROWS
    id_stats = materialized(flagged_df.filter(col("expired") | is_frequent))

    def purge_store(stats: Row, expired_ids: DataFrame) -> None:
        snapshot_date = stats.snapshot_date
        key_counts = id_stats.filter(
            is_frequent & col("snapshot_date").eqNullSafe(snapshot_date)
        )
        if stats.largest_count < MIN_HOT_ROWS:
            key_counts = create_empty_df(workspace.spark, id_stats.schema)
        retained_df = salted_join(
            _read(workspace, snapshot_date),
            expired_ids,
            ["id"],
            "left_anti",
            key_counts,
        )
        _overwrite_store(workspace, snapshot_date, retained_df)

    if purge_stats := _count_expired_by_store(id_stats):
        expired_ids = _save_expired_ids(pending_table, id_stats)
        run_concurrently(
            workspace.spark,
            [partial(purge_store, stats, expired_ids) for stats in purge_stats],
        )

    report_rows = _build_report_rows(
        workspace, [None, *dataset.snapshot_dates(HIRES)], purge_stats
    )
    pending_table.clear()
    old_copies = [
        str(location)
        for location in _replaced(workspace, pending_table)
        if not location.discard()
    ]
    return PurgeResult(
        create_literal_df(workspace.spark, report_rows, _REPORT_SCHEMA), old_copies
    )


def _summarize_ids_by_store(hires: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the row ``count`` and ``last_hire`` per store and id.

    Rows from the landing table have a null ``snapshot_date``.
    """
    all_hires = hires.unionByName(snapshots, allowMissingColumns=True)
    last_hire = F.max(parse_hire_timestamp(col("datetime"))).alias("last_hire")
    return all_hires.groupBy("snapshot_date", "id").agg(
        count("*").alias("count"), last_hire
    )


def _with_expiry(
    id_stats: DataFrame, pending_table: Table, cutoff_date: date
) -> DataFrame:
    """Set ``last_hire`` to each id's maximum across all stores and add an ``expired`` flag.

    Timestamps saved by an interrupted purge are included with a null count, so each id's window
    partition has at most one row per store, plus one. Rows with a null id belong to no employee
    and never expire.
    """
    pending_table.create_if_absent(id_stats.select("id", "last_hire").schema)
    combined_df = id_stats.unionByName(pending_table.read(), allowMissingColumns=True)
    latest_df = combined_df.withColumn(
        "last_hire", F.max("last_hire").over(Window.partitionBy("id"))
    )
    is_before_cutoff = col("last_hire") < lit(cutoff_date).cast("timestamp_ntz")
    return latest_df.withColumn("expired", col("id").isNotNull() & is_before_cutoff)


def _count_expired_by_store(id_stats: DataFrame) -> list[Row]:
    """Count expired rows and employees per affected store, along with the maximum rows per id."""
    expired_row_count = when(col("expired"), col("count"))
    store_stats = id_stats.groupBy("snapshot_date").agg(
        F.sum(expired_row_count).alias("rows"),
        count(expired_row_count).alias("employees"),
        F.max("count").alias("largest_count"),
    )
    return store_stats.filter(col("employees") > 0).collect()


def _save_expired_ids(pending_table: Table, id_stats: DataFrame) -> DataFrame:
    """Save the expired ids with their latest hire timestamps, and return the ids."""
    expired_df = id_stats.filter("expired").select("id", "last_hire").distinct()
    return pending_table.replace(expired_df).select("id")


def _build_report_rows(
    workspace: Workspace, snapshot_dates: list[date | None], purge_stats: list[Row]
) -> list[tuple]:
    """Build one report row per store, reading each store back to count its retained rows."""
    dates_df = union_all(
        _read(workspace, day).select(lit(day).cast("date").alias("day"))
        for day in snapshot_dates
    )
    retained_counts = dict(dates_df.groupBy("day").count().collect())
    removed_counts = {
        stats.snapshot_date: (stats.rows, stats.employees) for stats in purge_stats
    }
    return [
        (
            "snapshot" if day else "landing",
            day,
            *removed_counts.get(day, (0, 0)),
            retained_counts.get(day, 0),
        )
        for day in snapshot_dates
    ]


def _read(workspace: Workspace, snapshot_date: date | None) -> DataFrame:
    table = workspace.landing(HIRES)
    return (
        workspace.backups.find(table.name, snapshot_date)
        if snapshot_date
        else table.read()
    )


def _overwrite_store(
    workspace: Workspace, snapshot_date: date | None, df: DataFrame
) -> None:
    table = workspace.landing(HIRES)
    if snapshot_date:
        workspace.backups.write(table.name, snapshot_date, df)
    else:
        table.replace(df)


def _replaced(workspace: Workspace, pending_table: Table) -> list[Location]:
    """List superseded versions and uncommitted writes that may still contain expired employees."""
    table = workspace.landing(HIRES)
    paths = [*table.unused_folders(), *pending_table.unused_folders()]
    versions = [Location(workspace.spark, path) for path in paths]
    return [*versions, *workspace.backups.unused_copies(table.name)]
