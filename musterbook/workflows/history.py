"""Maintain the history table, which stores every version of a hire row with its validity period.

The table is partitioned by period end date, with a separate partition for open periods. An
incremental update reads only the new snapshot and the open periods, regardless of history length.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, date_format, lit

from musterbook.operators.frames import union_all
from musterbook.plans.history import (
    extend_validity_periods,
    get_rows_as_of,
    build_validity_periods,
)
from musterbook.sources.workspace import Workspace

HIRE_HISTORY_TABLE = "rdz.rdz_hire_history"

# Metadata key listing the processed snapshots, and the partition value for open periods.
_SNAPSHOTS_KEY = "snapshots"
_OPEN_PARTITION = 0


def update_history(
    workspace: Workspace,
    snapshots: DataFrame,
    dates: Sequence[date],
    signatures: Mapping[date, str] | None = None,
) -> DataFrame:
    """Merge the unprocessed snapshots for ``dates`` into the history table and return the table.

    A late-arriving snapshot, or one whose signature has changed, triggers a full rebuild. Processed
    snapshots that have since expired are then reconstructed from the history table itself.
    """
    table = workspace.table(HIRE_HISTORY_TABLE)
    stored_signatures = table.version().stamps.get(_SNAPSHOTS_KEY, {})
    processed = {date.fromisoformat(day): sig for day, sig in stored_signatures.items()}
    incoming = {day: (signatures or {}).get(day) for day in dates}
    new_dates = sorted(day for day, _ in incoming.items() - processed.items())
    new_rows = snapshots.filter(col("snapshot_date").isin(new_dates))

    partition_key = coalesce(
        date_format("valid_to", "yyyyMMdd").cast("int"), lit(_OPEN_PARTITION)
    )
    metadata = {
        _SNAPSHOTS_KEY: {
            day.isoformat(): sig for day, sig in (processed | incoming).items()
        }
    }
    if processed and new_dates and new_dates[0] > max(processed):
        periods = extend_validity_periods(
            table.read([_OPEN_PARTITION]), max(processed), new_rows, new_dates
        )
        affected_partitions = [
            _OPEN_PARTITION,
            *(int(f"{day:%Y%m%d}") for day in new_dates),
        ]
        table.replace_partitions(
            periods, partition_key, only=affected_partitions, stamps=metadata
        )
    elif new_dates or not table.exists():
        expired_snapshots = [
            get_rows_as_of(table.read(), day).withColumn("snapshot_date", lit(day))
            for day in processed.keys() - incoming.keys()
        ]
        all_snapshots = union_all(
            [
                snapshots.filter(col("snapshot_date").isin(list(dates))),
                *expired_snapshots,
            ]
        )
        periods = build_validity_periods(all_snapshots, sorted(processed | incoming))
        table.replace_partitions(periods, partition_key, stamps=metadata)
    return table.read()
