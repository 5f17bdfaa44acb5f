"""Registry of streaming jobs and their workspace tables.

Each job starts a query that maintains ``live.<job name>`` and resumes from its last checkpoint.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from musterbook.plans.entries import REPORT_YEAR
from musterbook.sources.dataset import Dataset
from musterbook.sources.schema import HIRES, object_schema
from musterbook.sources.tables import Table
from musterbook.sources.workspace import Workspace
from musterbook.streaming import ingest, reports

REJECTS_TABLE = "quarantine.hire_records"
DEPARTMENT_COUNTS_TABLE = "live.department_counts"


@dataclass(frozen=True)
class _JobContext:
    """A streaming job's inputs, outputs and trigger interval."""

    data: Dataset
    workspace: Workspace
    table: Table
    year: int
    every: str | None


def _start_hire_records(run: _JobContext) -> StreamingQuery:
    records_df = run.data.upload_stream(HIRES)
    quarantine = run.workspace.table(REJECTS_TABLE)
    return ingest.ingest_records(
        records_df, object_schema(HIRES), run.table, quarantine, run.every
    )


def _start_distinct_hires(run: _JobContext) -> StreamingQuery:
    return ingest.ingest_distinct(run.data.hire_stream(), run.table, run.every)


def _start_latest_hires(run: _JobContext) -> StreamingQuery:
    return ingest.maintain_latest_hires(run.data.hire_stream(), run.table, run.every)


def _start_new_hires_qtr(run: _JobContext) -> StreamingQuery:
    inputs = run.data.hire_stream(), run.data.departments, run.data.jobs
    return reports.maintain_quarterly_report(*inputs, run.table, run.year, run.every)


def _start_total_hires_above_mean(run: _JobContext) -> StreamingQuery:
    inputs = run.data.hire_stream(), run.data.departments
    counts_table = run.workspace.table(DEPARTMENT_COUNTS_TABLE)
    return reports.maintain_department_report(
        *inputs, run.table, counts_table, run.year, run.every
    )


def _start_weekly_hires(run: _JobContext) -> StreamingQuery:
    return reports.maintain_weekly_hires(run.data.hire_stream(), run.table, run.every)


def _start_hiring_waves(run: _JobContext) -> StreamingQuery:
    return reports.maintain_hiring_waves(
        run.data.hire_stream(), run.table, every=run.every
    )


STREAM_JOBS: dict[str, Callable[[_JobContext], StreamingQuery]] = {
    "hire_records": _start_hire_records,
    "distinct_hires": _start_distinct_hires,
    "latest_hires": _start_latest_hires,
    "new_hires_qtr": _start_new_hires_qtr,
    "total_hires_above_mean": _start_total_hires_above_mean,
    "weekly_hires": _start_weekly_hires,
    "hiring_waves": _start_hiring_waves,
}


def run_stream_job(
    workspace: Workspace,
    dataset: Dataset,
    job_name: str,
    year: int = REPORT_YEAR,
    trigger_interval: str | None = None,
) -> Table:
    """Run a job until caught up, or until stopped if given an interval, and return its table."""
    table = workspace.table(f"live.{job_name}")
    query = STREAM_JOBS[job_name](
        _JobContext(dataset, workspace, table, year, trigger_interval)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table
