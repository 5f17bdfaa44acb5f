"""Load uploads into the landing tables.

An upload is a full extract of a table, delivered on a given date as headerless CSV. It overwrites
the table only if every record is valid; otherwise the table is unchanged. See ``lenient_load`` for
loads that quarantine invalid records.
"""

import json
import logging
from collections.abc import Collection
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from musterbook.functions.csv_fields import is_good
from musterbook.operators.frames import union_all
from musterbook.plans.drift import summarize_overwrite_impact
from musterbook.session import run_concurrently
from musterbook.sources.csv_records import bad_records, good_rows, typed_rows
from musterbook.sources.marks import LOAD
from musterbook.sources.schema import resolve_objects, object_schema
from musterbook.sources.tables import Table
from musterbook.sources.uploads import UploadSource
from musterbook.sources.workspace import Workspace

log = logging.getLogger(__name__)

LOADED = "loaded"
FAILED = "failed"
REJECTS_TABLE = "quarantine.upload_rejects"

# Task name for rejected-upload markers, which are kept separate from completion markers.
_REFUSED = "refused"


class UploadOutcome(NamedTuple):
    """The result of loading one upload, including the table's row count afterwards."""

    object_name: str
    upload_date: date
    records: int
    bad_records: int
    status: str
    table_rows: int


OUTCOME_COLUMNS = (
    "object_name string, upload_date date, records bigint, bad_records bigint, "
    "status string, table_rows bigint"
)


class _UploadCounts(NamedTuple):
    records: int
    bad_records: int


def load_objects(
    workspace: Workspace,
    uploads: UploadSource,
    object_name: str | None = None,
    *,
    run_date: date | None = None,
) -> list[UploadOutcome]:
    """Load all three objects concurrently and independently, or only ``object_name``."""
    load = partial(load_object, workspace, uploads, run_date=run_date)
    steps = [partial(load, name) for name in resolve_objects(object_name)]
    return [
        outcome
        for outcomes in run_concurrently(workspace.spark, steps)
        for outcome in outcomes
    ]


def load_object(
    workspace: Workspace,
    uploads: UploadSource,
    object_name: str,
    *,
    run_date: date | None = None,
) -> list[UploadOutcome]:
    """Apply pending uploads in date order. Only a fully valid upload overwrites the table.

    Returns the outcomes of both pending and previously processed uploads. The run's load is marked
    complete once the latest upload is loaded. ``run_date`` defaults to that upload's date.
    """
    schema = object_schema(object_name)
    table = workspace.landing(object_name)
    table.create_if_absent(schema)

    counts_by_date = {}
    if pending := find_pending_uploads(workspace, uploads, object_name):
        load = _load_single_upload if len(pending) == 1 else _load_backlog
        counts_by_date = load(
            table, schema, uploads.records(object_name, pending), pending
        )
    rejected = {
        day: counts for day, counts in counts_by_date.items() if counts.bad_records
    }
    for day, counts in rejected.items():
        log.warning(
            "%s upload of %s has %d bad records", object_name, day, counts.bad_records
        )
        workspace.upload_marks.add(
            day, _REFUSED, object_name, json.dumps(counts._asdict())
        )
    # Mark the latest upload last, so that unmarked uploads stay pending if the run is interrupted.
    for day in _get_valid_upload_dates(counts_by_date):
        mark_loaded(
            workspace, object_name, day, counts_by_date[day].records, pending[day]
        )

    outcomes = _read_upload_outcomes(workspace, object_name, rejected)
    if outcomes and outcomes[-1].status == LOADED:
        workspace.marks.add(run_date or outcomes[-1].upload_date, LOAD, object_name)
    return outcomes


def find_pending_uploads(
    workspace: Workspace, uploads: UploadSource, object_name: str
) -> dict[date, str | None]:
    """Return the signatures of pending uploads by date, oldest first.

    Includes uploads newer than the last loaded one, and that upload itself if its signature has
    changed. Earlier uploads are excluded because they must never overwrite newer data.
    """
    loaded = _read_marker_notes(workspace, LOAD, object_name)
    dates = [
        day
        for day in uploads.dates(object_name)
        if day >= max(loaded, default=date.min)
    ]
    signatures = {day: uploads.signature(object_name, day) for day in dates}
    return {
        day: signature
        for day, signature in signatures.items()
        if day not in loaded or loaded[day].get("signature", signature) != signature
    }


def mark_loaded(
    workspace: Workspace,
    object_name: str,
    upload_date: date,
    rows: int,
    signature: str | None,
) -> None:
    """Mark an upload as loaded, recording the resulting row count and its pre-load signature."""
    note = json.dumps({"rows": rows, "signature": signature})
    workspace.upload_marks.add(upload_date, LOAD, object_name, note)


def list_rejects(
    workspace: Workspace, uploads: UploadSource, object_name: str | None = None
) -> DataFrame:
    """Store and return every record that would fail a load, without loading anything."""
    rejects = union_all(
        bad_records(uploads.records(name), object_schema(name)).select(
            lit(name).alias("object_name"), "*"
        )
        for name in resolve_objects(object_name)
    )
    return workspace.table(REJECTS_TABLE).replace(rejects)


def preview_load(live: DataFrame, uploads: UploadSource, object_name: str) -> DataFrame:
    """Summarize the impact of overwriting ``live`` with the latest upload's valid records.

    Returns one row, or no rows if there is no upload. A load overwrites the whole table, so a valid
    but incomplete upload drops existing rows.
    """
    latest_dates = uploads.dates(object_name)[-1:]
    incoming_df = good_rows(
        uploads.records(object_name, latest_dates), object_schema(object_name)
    )
    impact_df = summarize_overwrite_impact(live, incoming_df).select(
        lit(object_name).alias("object_name"),
        lit(max(latest_dates, default=None)).cast("date").alias("upload_date"),
        "*",
    )
    return impact_df if latest_dates else impact_df.limit(0)


def _load_single_upload(
    table: Table, schema: StructType, records: DataFrame, dates: Collection[date]
) -> dict[date, _UploadCounts]:
    """Stage one upload (the common case) in a single CSV scan, and commit it if fully valid."""
    audit_columns = ["upload_date", "is_good"]
    draft = table.draft(
        typed_rows(_with_validity_flag(records, schema), schema, *audit_columns)
    )
    counts_by_date = _count_records_by_upload(draft.rows, dates)
    if _get_valid_upload_dates(counts_by_date):
        table.replace(draft, audit_columns=audit_columns)
    return counts_by_date


def _load_backlog(
    table: Table, schema: StructType, records: DataFrame, dates: Collection[date]
) -> dict[date, _UploadCounts]:
    """Validate all uploads, then write only the latest valid one, since it supersedes the rest."""
    counts_by_date = _count_records_by_upload(
        _with_validity_flag(records, schema), dates
    )
    if valid_dates := _get_valid_upload_dates(counts_by_date):
        table.replace(
            typed_rows(records.filter(col("upload_date") == max(valid_dates)), schema)
        )
    return counts_by_date


def _read_marker_notes(
    workspace: Workspace, task: str, object_name: str
) -> dict[date, dict]:
    notes = workspace.upload_marks.notes(task, object_name)
    return {day: json.loads(note) for day, note in notes.items()}


def _with_validity_flag(records: DataFrame, schema: StructType) -> DataFrame:
    return records.withColumn("is_good", is_good(col("record_text"), schema))


def _count_records_by_upload(
    flagged_df: DataFrame, dates: Collection[date]
) -> dict[date, _UploadCounts]:
    counts_df = flagged_df.groupBy("upload_date").agg(
        count("*"), count_if(~col("is_good"))
    )
    counts_by_date = {
        day: _UploadCounts(total, invalid)
        for day, total, invalid in counts_df.collect()
    }
    return {day: counts_by_date.get(day, _UploadCounts(0, 0)) for day in sorted(dates)}


def _get_valid_upload_dates(counts_by_date: dict[date, _UploadCounts]) -> list[date]:
    return [day for day, counts in counts_by_date.items() if not counts.bad_records]


def _read_upload_outcomes(
    workspace: Workspace, object_name: str, newly_rejected: Collection[date]
) -> list[UploadOutcome]:
    """Build outcomes from the load and rejection markers. A redelivered upload can have both."""
    loaded, rejected = (
        _read_marker_notes(workspace, task, object_name) for task in (LOAD, _REFUSED)
    )
    outcomes, table_rows = [], 0
    for day in sorted({*loaded, *rejected}):
        table_rows = loaded[day]["rows"] if day in loaded else table_rows
        if day in loaded and day not in newly_rejected:
            counts = _UploadCounts(table_rows, 0)
            status = LOADED
        else:
            counts = _UploadCounts(**rejected[day])
            status = FAILED
        outcomes.append(UploadOutcome(object_name, day, *counts, status, table_rows))
    return outcomes
