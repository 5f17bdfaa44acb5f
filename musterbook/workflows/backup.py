"""Back up tables to dated Avro snapshots."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from musterbook.operators.frames import union_all
from musterbook.plans.quality import summarize_content
from musterbook.session import run_concurrently
from musterbook.sources.marks import BACKUP
from musterbook.sources.schema import resolve_objects, landing_table_name
from musterbook.sources.snapshots import snapshot_name
from musterbook.sources.workspace import Workspace


def back_up_table(workspace: Workspace, table_name: str, run_date: date) -> str:
    """Snapshot a table, overwriting any snapshot for ``run_date``, and return the snapshot name."""
    table = workspace.table(table_name)
    version = table.version().number
    workspace.backups.write(table_name, run_date, table.read(), version)
    return snapshot_name(table_name, run_date)


def back_up_object(workspace: Workspace, object_name: str, run_date: date) -> str:
    """Snapshot a landing table, write a completion marker, and return the snapshot name."""
    name = back_up_table(workspace, landing_table_name(object_name), run_date)
    workspace.marks.add(run_date, BACKUP, object_name, name)
    return name


def back_up_objects(
    workspace: Workspace,
    run_date: date,
    object_name: str | None = None,
    *,
    current: bool = False,
) -> None:
    """Back up the named landing table or all three, skipping those with a completion marker.

    A marker is valid only if its snapshot is complete and, when ``current`` is set, matches the
    table's current version.
    """

    def is_backed_up(name: str) -> bool:
        table = workspace.landing(name)
        version = table.version().number if current else None
        has_marker = workspace.marks.has(run_date, BACKUP, name)
        return has_marker and workspace.backups.has(table.name, run_date, version)

    pending = [name for name in resolve_objects(object_name) if not is_backed_up(name)]
    tasks = [partial(back_up_object, workspace, name, run_date) for name in pending]
    run_concurrently(workspace.spark, tasks)


def read_backup(workspace: Workspace, object_name: str, run_date: date) -> DataFrame:
    """Read a landing table's snapshot for ``run_date``."""
    table_name = landing_table_name(object_name)
    snapshot_df = workspace.backups.find(table_name, run_date)
    if snapshot_df is None:
        raise FileNotFoundError(
            f"no complete snapshot {snapshot_name(table_name, run_date)}"
        )
    return snapshot_df


def describe_backups(
    workspace: Workspace, run_date: date, object_name: str | None = None
) -> DataFrame:
    """Return one row of summary statistics per snapshot for ``run_date``."""
    return union_all(
        summarize_content(read_backup(workspace, name, run_date)).select(
            lit(name).alias("object_name"),
            lit(snapshot_name(landing_table_name(name), run_date)).alias(
                "snapshot_name"
            ),
            "*",
        )
        for name in resolve_objects(object_name)
    )
