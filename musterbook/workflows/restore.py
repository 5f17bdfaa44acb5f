"""Restore landing tables from snapshots."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from musterbook.operators.frames import union_all
from musterbook.plans.history import find_deleted_rows
from musterbook.session import run_concurrently
from musterbook.sources.marks import RESTORE
from musterbook.sources.schema import resolve_objects, object_schema
from musterbook.sources.snapshots import SnapshotSource, snapshot_name
from musterbook.sources.workspace import Workspace

log = logging.getLogger(__name__)

RESTORED = "restored"
SKIPPED = "skipped"
MISSING = "missing"


@dataclass(frozen=True)
class RestoreOutcome:
    """The result of restoring one table, with its rows before and after the restore."""

    object_name: str
    status: str
    before: DataFrame
    after: DataFrame


def restore_objects(
    workspace: Workspace,
    snapshots: SnapshotSource,
    snapshot_date: date,
    object_name: str | None = None,
    *,
    replace: bool = False,
    run_date: date | None = None,
) -> list[RestoreOutcome]:
    """Restore all three landing tables, or only ``object_name``.

    A missing snapshot does not block the other restores.
    """
    restore = partial(restore_object, workspace, snapshots, snapshot_date)
    steps = [
        partial(restore, name, replace=replace, run_date=run_date)
        for name in resolve_objects(object_name)
    ]
    return run_concurrently(workspace.spark, steps)


def restore_object(
    workspace: Workspace,
    snapshots: SnapshotSource,
    snapshot_date: date,
    object_name: str,
    *,
    replace: bool = False,
    run_date: date | None = None,
) -> RestoreOutcome:
    """Append a snapshot to its landing table, or overwrite the table if ``replace`` is set.

    Appends are idempotent per ``run_date``, which defaults to the snapshot date. In addition to the
    completion marker, an idempotency key is committed to the table metadata along with the rows, so
    a retry does not append again even if the run failed just before writing the marker.
    """
    run_date = run_date or snapshot_date
    schema = object_schema(object_name)
    table = workspace.landing(object_name)
    table.create_if_absent(schema)
    before_df = table.read()
    idempotency_key = f"restore of {run_date}"
    name = snapshot_name(table.name, snapshot_date)

    already_restored = (
        workspace.marks.has(run_date, RESTORE, object_name)
        or idempotency_key in table.version().stamps
    )
    if already_restored and not replace:
        workspace.marks.add(run_date, RESTORE, object_name, name)
        return RestoreOutcome(object_name, SKIPPED, before_df, before_df)

    snapshot_df = snapshots.find(table.name, snapshot_date)
    if snapshot_df is None:
        log.error("restore of %s failed: snapshot %s is missing", object_name, name)
        return RestoreOutcome(object_name, MISSING, before_df, before_df)
    if snapshot_df.dtypes != before_df.dtypes:
        raise ValueError(
            f"snapshot {name} has columns {snapshot_df.dtypes}, not {before_df.dtypes}"
        )

    write = table.replace if replace else table.append
    write(snapshot_df, stamps={idempotency_key: name})
    workspace.marks.add(run_date, RESTORE, object_name, name)
    return RestoreOutcome(object_name, RESTORED, before_df, table.read())


def describe_restores(outcomes: list[RestoreOutcome]) -> DataFrame:
    """Return one summary row per outcome, with row counts read from the stored tables."""

    def describe(outcome: RestoreOutcome) -> DataFrame:
        return outcome.after.agg(count("*").alias("rows_after")).select(
            lit(outcome.object_name).alias("object_name"),
            lit(outcome.status).alias("status"),
            outcome.before.select(count("*")).scalar().alias("rows_before"),
            (col("rows_after") - col("rows_before")).alias("rows_restored"),
            "rows_after",
            outcome.after.distinct()
            .select(count("*"))
            .scalar()
            .alias("distinct_rows_after"),
        )

    return union_all(map(describe, outcomes))


def restore_missing_ids(
    workspace: Workspace, object_name: str, snapshots: DataFrame
) -> DataFrame:
    """Append rows for ids found only in snapshots, and return them with their ``snapshot_date``."""
    table = workspace.landing(object_name)
    return table.append(
        find_deleted_rows(table.read(), snapshots), audit_columns=["snapshot_date"]
    )
