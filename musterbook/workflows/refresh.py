"""Upkeep around the quarterly report: partial updates, its other years, and its entries."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from musterbook.operators.frames import add_counts, materialized
from musterbook.operators.layout import cluster_by_range
from musterbook.plans.entries import (
    REPORT_YEAR,
    dated,
    job_entries,
    with_hire_date,
    filter_by_raw_year,
)
from musterbook.plans.reports import (
    GROUP_KEYS,
    count_by_quarter,
    compute_quarterly_deltas,
)
from musterbook.session import run_concurrently
from musterbook.sources.schema import HIRES
from musterbook.sources.workspace import Workspace
from musterbook.workflows.transform import (
    SOURCE_STATE_KEY,
    QUARTERLY_REPORT,
    build_model,
    get_source_state,
)

log = logging.getLogger(__name__)

BASE_HIRES_TABLE = "rdz.rdz_base_hires"
YEARLY_REPORT_TABLE = "rdz.rdz_new_hires_qtr_by_year"


def append_and_refresh(
    workspace: Workspace, rows: DataFrame, delivery: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Append hire rows, and add just their new entries to the stored quarterly report.

    Returns the groups that gained entries, with their new counts and the number ``added``.
    ``delivery`` names the rows; a delivery that was appended before changes nothing. A report that
    is absent or behind the landing tables, as after a stop between the two writes, is built first.
    """
    landing = workspace.landing(HIRES)
    report = workspace.table(QUARTERLY_REPORT.table_name)
    rebuild_if_stale = partial(
        build_model, workspace, QUARTERLY_REPORT, year, full_refresh=False
    )
    zero_count = lit(0).cast("bigint")
    idempotency_key = f"delivery {delivery}"
    if idempotency_key in landing.version().stamps:
        log.warning("%s was appended before, and is not appended again", delivery)
        rebuild_if_stale()
        return report.read().withColumn("added", zero_count).limit(0)

    draft = landing.draft(rows)
    deltas = compute_quarterly_deltas(
        draft.rows, *_read_report_sources(workspace), year
    )
    deltas, _ = run_concurrently(
        workspace.spark, [partial(materialized, deltas), rebuild_if_stale]
    )
    landing.append(draft, stamps={idempotency_key: True})

    merged_df = add_counts(
        [report.read().withColumn("added", zero_count), deltas], GROUP_KEYS
    )
    refreshed_df = report.replace(
        cluster_by_range(merged_df, QUARTERLY_REPORT.cluster_by),
        audit_columns=["added"],
        stamps={SOURCE_STATE_KEY: get_source_state(workspace, QUARTERLY_REPORT, year)},
    )
    return refreshed_df.filter(col("added") > 0)


def rebuild_yearly_report(workspace: Workspace, year: int | None = None) -> DataFrame:
    """Build the quarterly report of every year, or rebuild one year alone; return the table."""
    hires, *lookups = _read_report_sources(workspace)
    if year is not None:
        hires = filter_by_raw_year(hires, year, year)
    hire_year = F.year("hire_date").cast("bigint").alias("hire_year")
    report = count_by_quarter(job_entries(dated(hires), *lookups), hire_year)

    table = workspace.table(YEARLY_REPORT_TABLE)
    partitions = None if year is None else [year]
    table.replace_partitions(
        report.hint("rebalance", "hire_year"), col("hire_year"), only=partitions
    )
    return table.read()


def rebuild_base_hires(workspace: Workspace) -> DataFrame:
    """Store the hire entries for all years, clustered for data skipping on department filters."""
    hires, *lookups = _read_report_sources(workspace)
    entries = job_entries(with_hire_date(hires), *lookups).withColumnRenamed(
        "id", "employee_id"
    )
    return workspace.table(BASE_HIRES_TABLE).replace(
        cluster_by_range(entries, GROUP_KEYS)
    )


def _read_report_sources(workspace: Workspace) -> list[DataFrame]:
    """Read the hires, departments and jobs landing tables, in that order."""
    return [workspace.landing(name).read() for name in QUARTERLY_REPORT.sources]
