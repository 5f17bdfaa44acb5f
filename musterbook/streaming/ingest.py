"""Streaming ingestion of raw records and hires."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from musterbook.plans.entries import select_complete_hires, with_hire_date
from musterbook.session import run_concurrently
from musterbook.sources.csv_records import bad_records, good_rows
from musterbook.sources.tables import (
    MERGE_QUERY_KEY,
    StagedWrite,
    CommitMetadata,
    Table,
)
from musterbook.streaming.batches import (
    start_foreach_batch,
    is_batch_committed,
    deduplicate_stream,
)

# An employee's latest row is the maximum by these columns, with nulls sorting first.
_PRECEDENCE_COLUMNS = ("hire_date", "department_id", "job_id", "name")

# Aggregates to one row per ID. The input can be new rows, this query's earlier output, or both.
_LATEST_PER_ID_SQL = f"""
SELECT id, best.name, best.hire_date, best.department_id, best.job_id, times_hired
FROM (SELECT id, max(struct({", ".join(_PRECEDENCE_COLUMNS)})) AS best, sum(times_hired) AS times_hired
      FROM {{rows}} GROUP BY id)"""


def ingest_records(
    records_df: DataFrame,
    schema: StructType,
    table: Table,
    quarantine: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append valid CSV records to ``table`` as typed rows and quarantine the invalid ones."""

    def write_batch(batch_df: DataFrame, stamps: CommitMetadata) -> None:
        staged_valid, staged_invalid = run_concurrently(
            batch_df.sparkSession,
            [
                partial(
                    table.draft, good_rows(batch_df, schema, "record_id", "upload_date")
                ),
                partial(quarantine.draft, bad_records(batch_df, schema)),
            ],
        )
        if not is_batch_committed(quarantine, stamps):
            _append_and_compact(quarantine, staged_invalid, stamps)
        _append_and_compact(table, staged_valid, stamps)

    return start_foreach_batch(records_df, table, write_batch, trigger_interval)


def ingest_distinct(
    rows: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each distinct row once, no matter how late its duplicates arrive."""
    return start_foreach_batch(
        deduplicate_stream(rows),
        table,
        partial(_append_and_compact, table),
        trigger_interval,
    )


def maintain_latest_hires(
    hires_df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest hire and the number of distinct hire timestamps for each ID.

    Upserts are merge-on-read: a batch appends one row per ID it contains, however scattered the IDs
    are. These are merged with existing rows at read time and replace them during compaction. State
    is only needed to deduplicate hire timestamps. It is keyed by ID and hire timestamp, so a skewed
    ID is spread across all tasks.
    """

    def upsert_batch(batch_df: DataFrame, stamps: CommitMetadata) -> None:
        updates_df = batch_df.sparkSession.sql(_LATEST_PER_ID_SQL, rows=batch_df)
        _append_and_compact(
            table, updates_df, stamps | {MERGE_QUERY_KEY: _LATEST_PER_ID_SQL}
        )

    df = with_hire_date(hires_df).select(
        "id", *_PRECEDENCE_COLUMNS, lit(0).alias("times_hired")
    )
    increments_df = deduplicate_stream(select_complete_hires(hires_df)).withColumn(
        "times_hired", lit(1)
    )
    # An increment row is null in the remaining columns, so it never outranks its source row.
    return start_foreach_batch(
        df.unionByName(increments_df, allowMissingColumns=True),
        table,
        upsert_batch,
        trigger_interval,
    )


def _append_and_compact(
    table: Table, rows: DataFrame | StagedWrite, stamps: CommitMetadata
) -> None:
    """Compact recent appends, then append ``rows``. As sole writer, the stream owns compaction."""
    table.merge_recent_appends()
    table.append(rows, stamps=stamps)
