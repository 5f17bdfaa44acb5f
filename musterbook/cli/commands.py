"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime

from musterbook.plans.estimates import (
    estimate_distinct_employees,
    estimate_snapshot_overlaps,
)
from musterbook.plans.runs import find_unfinished_tasks, with_run_start
from musterbook.queries import Query, get_all_queries
from musterbook.sources.csv_records import bad_records, read_records, typed_rows
from musterbook.sources.dataset import WorkspaceDataset
from musterbook.sources.schema import (
    DEPARTMENTS,
    HIRES,
    JOBS,
    resolve_objects,
    landing_table_name,
    object_schema,
)
from musterbook.sources.uploads import Inbox
from musterbook.sources.workspace import Workspace
from musterbook.storage import Location
from musterbook.streaming.jobs import run_stream_job
from musterbook.workflows import (
    backup,
    catalog,
    cleanup,
    end_to_end,
    exchange,
    history,
    lenient_load,
    load,
    refresh,
    restore,
    retention,
    star,
    summaries,
    transform,
)

log = logging.getLogger(__name__)

# String parsers for query parameters, keyed by parameter type.
_TYPE_PARSERS = {
    str: str,
    int: int,
    bool: json.loads,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


class Failed(Exception):
    """Raised when a command fails or only partially completes."""


def run_all(workspace: Workspace, options: Namespace) -> None:
    """Load, transform and back up, skipping tasks already completed for the run date."""
    inbox = _build_inbox(workspace, options)
    outcomes = end_to_end.run_pipeline(
        workspace, inbox, options.run_date, year=options.year, strict=options.strict
    )
    _require_loaded(outcomes)


def load_uploads(workspace: Workspace, options: Namespace) -> None:
    """Load CSV uploads into the landing tables."""
    inbox = _build_inbox(workspace, options)
    object_name = options.object
    run_date = options.run_date
    if options.mode == "strict":
        _require_loaded(
            load.load_objects(workspace, inbox, object_name, run_date=run_date)
        )
    else:
        is_upsert = options.mode == "upsert"
        lenient_load.load_leniently(
            workspace, inbox, object_name, merge=is_upsert, run_date=run_date
        )


def list_rejects(workspace: Workspace, options: Namespace) -> None:
    """Validate uploads without loading them, and save invalid records with file and reason."""
    rejects_df = load.list_rejects(
        workspace, _build_inbox(workspace, options), options.object
    )
    log.info("%d bad records are in %s", rejects_df.count(), load.REJECTS_TABLE)


def append_hires(workspace: Workspace, options: Namespace) -> None:
    """Append a CSV of further hires, once per path, and add them to the quarterly report."""
    path = str(Location(workspace.spark, options.path))
    schema = object_schema(HIRES)
    records_df = read_records(workspace.spark, path, options.run_date)
    if bad_record := bad_records(records_df, schema).first():
        raise Failed(
            f"refused {path}: {bad_record.file_name} has a record with {bad_record.reason}"
        )
    changed_df = refresh.append_and_refresh(
        workspace, typed_rows(records_df, schema), path, options.year
    )
    log.info("%d groups of the quarterly report changed", changed_df.count())


def build_reports(workspace: Workspace, options: Namespace) -> None:
    """Build the reporting tables."""
    built_models = transform.run_models(
        workspace,
        options.run_date,
        options.tag,
        full_refresh=options.full_refresh,
        year=options.year,
        strict=options.strict,
    )
    transform.describe_models(workspace, built_models).show(truncate=False)


def build_from_catalog(workspace: Workspace, options: Namespace) -> None:
    """Build the reports as catalog tables from externally managed landing tables in the catalog."""
    source_config = catalog.Sources()
    if options.sources:
        source_config = catalog.Sources(
            **Location(workspace.spark, options.sources).read_json()
        )
    table_names = catalog.build_reports(
        workspace, source_config, options.schema, options.year
    )
    log.info("built %s", ", ".join(table_names))


def back_up(workspace: Workspace, options: Namespace) -> None:
    """Back up the landing tables to Avro snapshots for the run date."""
    backup.back_up_objects(workspace, options.run_date, options.object)


def back_up_table(workspace: Workspace, options: Namespace) -> None:
    """Back up a single table, such as a report, overwriting its snapshot for the run date."""
    print(backup.back_up_table(workspace, options.table, options.run_date))


def restore_tables(workspace: Workspace, options: Namespace) -> None:
    """Restore the landing tables from their snapshots."""
    outcomes = restore.restore_objects(
        workspace,
        workspace.backups,
        _resolve_snapshot_date(options),
        options.object,
        replace=options.replace,
        run_date=options.run_date,
    )
    _require_restored(outcomes)


def restore_lost(workspace: Workspace, options: Namespace) -> None:
    """Restore each id missing from a landing table from the latest snapshot that contains it."""
    for name in resolve_objects(options.object):
        restored_df = restore.restore_missing_ids(
            workspace, name, WorkspaceDataset(workspace).snapshots(name)
        )
        log.info("%s: %d rows put back", name, restored_df.count())


def recover(workspace: Workspace, options: Namespace) -> None:
    """Roll back all landing tables to a snapshot date and rebuild the reports."""
    snapshot_date = _resolve_snapshot_date(options)
    _require_restored(
        end_to_end.recover(
            workspace, workspace.backups, snapshot_date, year=options.year
        )
    )


def rehearse_restore(workspace: Workspace, options: Namespace) -> None:
    """Restore a date's snapshots to a separate location and compare them with the live tables."""
    comparisons = end_to_end.run_restore_drill(
        workspace, _resolve_snapshot_date(options)
    ).collect()
    for comparison in comparisons:
        print(comparison.asDict())
    _require_restored(comparisons)


def remove_repeats(workspace: Workspace, options: Namespace) -> None:
    """Deduplicate the landing tables, for example after an append-mode restore."""
    for name in resolve_objects(options.object):
        log.info(
            "%s: %d rows left",
            name,
            cleanup.deduplicate_landing_table(workspace, name).count(),
        )


def repair_dates(workspace: Workspace, _: Namespace) -> None:
    """Normalize malformed but unambiguous hire dates to the standard format."""
    log.info("%d hire dates repaired", cleanup.repair_dates(workspace).count())


def purge_expired(workspace: Workspace, options: Namespace) -> None:
    """Purge employees last hired before a cutoff date from the hires table and all its snapshots."""
    result = retention.purge_expired(workspace, options.before)
    for row in result.report.collect():
        log.info(
            "%s: %d rows removed", row.snapshot_date or row.store, row.rows_removed
        )
    for folder in result.old_copies:
        print(folder)
    if result.old_copies:
        raise Failed(
            "to finish the purge, delete the folders listed; they may hold removed rows"
        )


def backfill(workspace: Workspace, options: Namespace) -> None:
    """Build the quarterly report of every year."""
    refresh.rebuild_yearly_report(workspace, options.only_year)


def build_base_hires(workspace: Workspace, _: Namespace) -> None:
    """Build the cleaned hires table with names, optimized for reads by department and job."""
    refresh.rebuild_base_hires(workspace)


def build_star(workspace: Workspace, _: Namespace) -> None:
    """Build the star schema: a hires fact table, and dimensions with names from the backups."""
    dataset = WorkspaceDataset(workspace)
    star.rebuild_star_schema(
        workspace,
        dataset.hires,
        dataset.snapshots(DEPARTMENTS),
        dataset.snapshots(JOBS),
    )


def update_history(workspace: Workspace, _: Namespace) -> None:
    """Merge unprocessed hire snapshots into the history table."""
    signatures = workspace.backups.signatures(landing_table_name(HIRES))
    snapshots = WorkspaceDataset(workspace).snapshots(HIRES)
    history.update_history(workspace, snapshots, list(signatures), signatures)


def summarize(workspace: Workspace, _: Namespace) -> None:
    """Store sketches of hires and new backups, and show distinct count and overlap estimates."""
    dataset = WorkspaceDataset(workspace)
    employee_sketches = summaries.store_employee_sketches(workspace, dataset.hires)
    estimate_distinct_employees(employee_sketches).filter(
        "department_id IS NULL"
    ).orderBy("hire_year").show()
    signatures = workspace.backups.signatures(landing_table_name(HIRES))
    snapshot_sketches = summaries.store_snapshot_sketches(
        workspace, dataset.snapshots(HIRES), signatures
    )
    estimate_snapshot_overlaps(snapshot_sketches).orderBy(
        "overlap", ascending=False
    ).show()


def train(workspace: Workspace, options: Namespace) -> None:
    """Fit and save the department suggestion model, and report its held-out accuracy."""
    summaries.train_department_model(
        workspace, WorkspaceDataset(workspace).hires, options.test_from
    )


def suggest(workspace: Workspace, _: Namespace) -> None:
    """Use the saved model to suggest a department for each hire that is missing one."""
    suggestions_df = summaries.suggest_missing_departments(
        workspace, WorkspaceDataset(workspace).hires
    )
    log.info(
        "%d suggestions are in %s", suggestions_df.count(), summaries.SUGGESTIONS_TABLE
    )


def stream(workspace: Workspace, options: Namespace) -> None:
    """Run a streaming job that updates a table from files in the workspace's arrivals folder."""
    run_stream_job(
        workspace, WorkspaceDataset(workspace), options.job, options.year, options.every
    )


def query(workspace: Workspace, options: Namespace) -> None:
    """Run a predefined query and save the result as a table, adding the run's start time."""
    query_fn = get_all_queries()[options.name]
    params = _parse_query_params(query_fn, options.set)
    result_df = query_fn(workspace.spark, options.data or str(workspace.root), **params)
    workspace.table(options.table).replace(with_run_start(result_df)).show()


def export_table(workspace: Workspace, options: Namespace) -> None:
    """Export a table as CSV files with a header."""
    print(
        exchange.export_rows(
            workspace, options.table, workspace.table(options.table).read()
        )
    )


def publish_report(workspace: Workspace, _: Namespace) -> None:
    """Export the quarterly report as CSV, in order and with numbered lines."""
    report_df = workspace.table(transform.QUARTERLY_REPORT.table_name).read()
    exchange.export_numbered_report(workspace, exchange.REPORT_EXPORT, report_df)
    print(workspace.export_folder(exchange.REPORT_EXPORT))


def import_table(workspace: Workspace, options: Namespace) -> None:
    """Overwrite a table from CSV files with a header, inferring the schema."""
    exchange.import_rows(workspace, options.table, options.path).printSchema()


def compact_table(workspace: Workspace, options: Namespace) -> None:
    """Compact the small data folders that appends or streaming writes have left in a table."""
    workspace.table(options.table).compact()


def show_pending(workspace: Workspace, _: Namespace) -> None:
    """Show unfinished tasks from previous runs."""
    pending_df = find_unfinished_tasks(workspace.marks.read()).orderBy(
        "run_date", "task", "object_name"
    )
    for task in pending_df.toLocalIterator():
        print(task.run_date, task.task, task.object_name or "")


def show_unused(workspace: Workspace, _: Namespace) -> None:
    """List folders of superseded or incomplete data, safe to delete when no job is running."""
    for folder in workspace.unused_folders():
        print(folder)


def _resolve_snapshot_date(options: Namespace) -> date:
    return options.snapshot_date or options.run_date


def _build_inbox(workspace: Workspace, options: Namespace) -> Inbox:
    folder = (
        Location(workspace.spark, options.inbox) if options.inbox else workspace.inbox
    )
    return Inbox(folder, options.run_date, vars(options).get("allow_empty", False))


def _parse_query_params(query_fn: Query, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` settings into keyword arguments for a query's optional parameters."""
    params = inspect.signature(query_fn).parameters.values()
    param_types = {
        param.name: param.annotation
        for param in params
        if param.default is not param.empty
    }
    try:
        pairs = (setting.split("=", 1) for setting in settings)
        return {name: _TYPE_PARSERS[param_types[name]](value) for name, value in pairs}
    except (KeyError, ValueError) as error:
        usage = ", ".join(
            f"{name}=<{param_type.__name__}>"
            for name, param_type in param_types.items()
        )
        raise Failed(f"{query_fn.__name__} takes {usage or 'no parameters'}") from error


def _require_loaded(outcomes: Sequence[load.UploadOutcome]) -> None:
    """Raise unless each object's latest upload was loaded. Earlier failures are superseded."""
    latest = {outcome.object_name: outcome for outcome in outcomes}
    for outcome in latest.values():
        log.info(
            "%s upload of %s: %s",
            outcome.object_name,
            outcome.upload_date,
            outcome.status,
        )
    if rejected := [
        name for name, outcome in latest.items() if outcome.status != load.LOADED
    ]:
        raise Failed(f"refused the latest upload of {', '.join(rejected)}")


def _require_restored(outcomes: Sequence) -> None:
    """Raise if any snapshot was missing. Each outcome must have ``object_name`` and ``status``."""
    for outcome in outcomes:
        log.info("%s: %s", outcome.object_name, outcome.status)
    if missing := [
        result.object_name for result in outcomes if result.status == restore.MISSING
    ]:
        raise Failed(f"found no snapshot of {', '.join(missing)}")
