"""Streaming queries that update reports incrementally.

Each query deduplicates entries across batches and merges the new ones into an aggregate table.
These tables have one row per group rather than per hire, so cost scales with batch size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from musterbook.functions.timestamps import SECONDS_PER_DAY, week_start
from musterbook.operators.frames import add_counts
from musterbook.operators.intervals import merge_intervals
from musterbook.plans.entries import (
    DEPARTMENT_ENTRY_COLUMNS,
    REPORT_YEAR,
    select_complete_hires,
    filter_by_hire_year,
    build_job_entries,
    with_hire_date,
)
from musterbook.plans.reports import (
    GROUP_KEYS,
    count_by_department,
    count_by_quarter,
    build_department_report,
)
from musterbook.sources.tables import CommitMetadata, Table
from musterbook.streaming.batches import start_foreach_batch, deduplicate_stream

WAVE_GAP_SECONDS = 7 * SECONDS_PER_DAY


def maintain_quarterly_report(
    hires_df: DataFrame,
    departments_df: DataFrame,
    jobs_df: DataFrame,
    table: Table,
    year: int = REPORT_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a year's hire counts by department, job and quarter, using static lookup tables."""

    def update_counts(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        table.replace(
            _add_to_stored_counts(table, count_by_quarter(batch_df), GROUP_KEYS),
            stamps=metadata,
        )

    entries_df = deduplicate_stream(
        build_job_entries(filter_by_hire_year(hires_df, year), departments_df, jobs_df)
    )
    return start_foreach_batch(entries_df, table, update_counts, every)


def maintain_department_report(
    hires_df: DataFrame,
    departments_df: DataFrame,
    report_table: Table,
    counts_table: Table,
    year: int = REPORT_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the report of departments whose total hires exceed their hires in ``year``.

    ``counts_table`` tracks every department ID, since any batch can change which ones qualify. It
    is committed last, so a failure between the two commits just rewrites the same report on retry.
    """

    def update_report(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        increments_df = count_by_department(batch_df, year)
        staged_totals = counts_table.draft(
            _add_to_stored_counts(counts_table, increments_df, ["department_id"])
        )
        report_table.replace(
            build_department_report(staged_totals.rows, departments_df)
        )
        counts_table.replace(staged_totals, stamps=metadata)

    entries_df = deduplicate_stream(
        with_hire_date(hires_df).select(*DEPARTMENT_ENTRY_COLUMNS)
    )
    return start_foreach_batch(entries_df, counts_table, update_report, every)


def maintain_weekly_hires(
    hires_df: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain hire counts by department and calendar week. Late rows update their hire week."""

    def update_counts(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        week = week_start(col("hire_date")).alias("week_start")
        increments_df = batch_df.groupBy("department_id", week).agg(
            count("*").alias("hires")
        )
        table.replace(
            _add_to_stored_counts(
                table, increments_df, ["department_id", "week_start"]
            ),
            stamps=metadata,
        )

    return start_foreach_batch(
        deduplicate_stream(select_complete_hires(hires_df, "department_id")),
        table,
        update_counts,
        every,
    )


def maintain_hiring_waves(
    hires_df: DataFrame,
    table: Table,
    gap_seconds: int = WAVE_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize hires into waves per department and job, splitting at gaps over ``gap_seconds``.

    Each new hire starts as a single-hire wave and is merged with stored waves within the gap. A
    late-arriving hire can therefore bridge two waves, and earlier hires never need to be reread.
    """
    keys = ["department_id", "job_id"]

    def merge_waves(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        waves_df = batch_df.select(
            *keys,
            col("hire_date").alias("wave_start"),
            col("hire_date").alias("wave_end"),
            lit(1).alias("hires"),
        )
        if table.exists():
            waves_df = table.read().unionByName(waves_df)
        merged_df = merge_intervals(
            waves_df, keys, "wave_start", "wave_end", gap_seconds
        )
        table.replace(merged_df, stamps=metadata)

    return start_foreach_batch(
        deduplicate_stream(select_complete_hires(hires_df, *keys)),
        table,
        merge_waves,
        every,
    )


def _add_to_stored_counts(
    table: Table, increments_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        add_counts([table.read(), increments_df], keys)
        if table.exists()
        else increments_df
    )
