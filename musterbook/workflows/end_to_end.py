"""End-to-end workflows that run the jobs in dependency order."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from musterbook.operators.frames import union_all
from musterbook.plans.drift import summarize_overwrite_impact
from musterbook.plans.entries import REPORT_YEAR
from musterbook.sources.marks import TRANSFORM
from musterbook.sources.snapshots import SnapshotSource
from musterbook.sources.uploads import UploadSource
from musterbook.sources.workspace import Workspace
from musterbook.workflows.backup import back_up_objects
from musterbook.workflows.load import UploadOutcome, load_objects
from musterbook.workflows.restore import RestoreOutcome, restore_objects
from musterbook.workflows.transform import MODELS, is_up_to_date, run_models


def run_pipeline(
    workspace: Workspace,
    uploads: UploadSource,
    run_date: date,
    object_name: str | None = None,
    *,
    year: int = REPORT_YEAR,
    strict: bool = False,
) -> list[UploadOutcome]:
    """Run the load, transform and backup jobs. A rerun for the same date skips completed steps.

    Loads all three objects, or only ``object_name``. A rejected upload does not block other steps,
    so the reports are built from the existing rows. If a rerun loads a corrected upload, the
    reports and that date's backup are rebuilt to match.
    """
    outcomes = load_objects(workspace, uploads, object_name, run_date=run_date)
    transform_done = workspace.marks.has(run_date, TRANSFORM, None)
    if not (
        transform_done
        and all(is_up_to_date(workspace, model, year) for model in MODELS)
    ):
        run_models(workspace, run_date, year=year, strict=strict)
    back_up_objects(workspace, run_date, current=True)
    return outcomes


def recover(
    workspace: Workspace,
    snapshots: SnapshotSource,
    snapshot_date: date,
    *,
    year: int = REPORT_YEAR,
) -> list[RestoreOutcome]:
    """Roll the landing tables back to the given date's snapshots, then rebuild the reports.

    A lost table with no snapshot is recreated empty, and its outcome reports the missing snapshot.
    """
    outcomes = restore_objects(workspace, snapshots, snapshot_date, replace=True)
    run_models(workspace, snapshot_date, full_refresh=True, year=year)
    return outcomes


def run_restore_drill(workspace: Workspace, snapshot_date: date) -> DataFrame:
    """Restore a date's backups into a temporary workspace and compare them with the live tables.

    Returns one row per object. Right after a backup, no id should be added, dropped or changed.
    """
    temp_workspace = Workspace.temporary(workspace.spark)
    outcomes = restore_objects(temp_workspace, workspace.backups, snapshot_date)
    return union_all(
        summarize_overwrite_impact(
            workspace.landing(outcome.object_name).read(), outcome.after
        ).select(
            lit(outcome.object_name).alias("object_name"),
            lit(outcome.status).alias("status"),
            "*",
        )
        for outcome in outcomes
    )
