"""Load an upload's valid records and quarantine the invalid ones."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from musterbook.operators.frames import materialized
from musterbook.operators.skew import salted_join
from musterbook.session import run_concurrently
from musterbook.sources.csv_records import bad_records, good_rows
from musterbook.sources.marks import LOAD
from musterbook.sources.schema import resolve_objects, object_schema
from musterbook.sources.tables import Table
from musterbook.sources.uploads import UploadSource
from musterbook.sources.workspace import Workspace
from musterbook.workflows.load import mark_loaded, find_pending_uploads


def load_leniently(
    workspace: Workspace,
    uploads: UploadSource,
    object_name: str | None = None,
    *,
    merge: bool = False,
    run_date: date | None = None,
) -> None:
    """Load the valid records for all three objects, or only ``object_name``.

    The latest pending upload overwrites its table. With ``merge``, all pending uploads are upserted
    by id instead.
    """

    def load(name: str) -> None:
        pending = find_pending_uploads(workspace, uploads, name)
        if not pending:
            return
        latest_date = max(pending)
        if merge:
            loaded_df = upsert_records(workspace, name, uploads.records(name, pending))
        else:
            loaded_df = load_valid_records(
                workspace, name, uploads.records(name, [latest_date])
            )
        mark_loaded(
            workspace, name, latest_date, loaded_df.count(), pending[latest_date]
        )
        workspace.marks.add(run_date or latest_date, LOAD, name)

    run_concurrently(
        workspace.spark, [partial(load, name) for name in resolve_objects(object_name)]
    )


def quarantine(workspace: Workspace, object_name: str) -> Table:
    """Return the table of records rejected by the object's most recent lenient load."""
    return workspace.table(f"quarantine.{object_name}")


def load_valid_records(
    workspace: Workspace, object_name: str, records: DataFrame
) -> DataFrame:
    """Overwrite the landing table with one upload's valid records and quarantine the rest.

    Returns the loaded rows with their ``record_id``. Both writes are staged before either commits.
    """
    schema = object_schema(object_name)
    table = workspace.landing(object_name)
    quarantine_table = quarantine(workspace, object_name)
    valid_draft, invalid_draft = run_concurrently(
        workspace.spark,
        [
            partial(table.draft, good_rows(records, schema, "record_id")),
            partial(quarantine_table.draft, bad_records(records, schema)),
        ],
    )
    quarantine_table.replace(invalid_draft)
    return table.replace(valid_draft, audit_columns=["record_id"])


def upsert_records(
    workspace: Workspace, object_name: str, records: DataFrame
) -> DataFrame:
    """Upsert the latest valid record for each id and quarantine invalid records.

    An upserted record replaces all existing rows with its id. Returns the merged table with an
    ``action`` column: kept, updated or inserted.
    """
    schema = object_schema(object_name)
    table = workspace.landing(object_name)
    table.create_if_absent(schema)
    latest_record = max_by(
        struct(*schema.names), struct("upload_date", "record_id")
    ).alias("last")
    latest_df = (
        good_rows(records, schema, "upload_date", "record_id")
        .groupBy("id")
        .agg(latest_record)
    )
    source_df, _ = run_concurrently(
        workspace.spark,
        [
            partial(materialized, latest_df.select("last.*")),
            partial(
                quarantine(workspace, object_name).replace, bad_records(records, schema)
            ),
        ],
    )

    # A single scan of the target ids finds both existing keys and hot keys.
    target_df = table.read()
    id_counts = materialized(target_df.groupBy("id").count())
    matched_ids = materialized(
        source_df.select("id").join(id_counts, "id", "left_semi")
    )
    unchanged_df = salted_join(
        target_df, matched_ids, ["id"], "left_anti", key_counts=id_counts
    )
    upserts_df = source_df.join(
        matched_ids.withColumn("action", lit("updated")), "id", "left"
    )
    merged_df = unchanged_df.withColumn("action", lit("kept")).unionByName(
        upserts_df.fillna("inserted", "action")
    )
    return table.replace(merged_df, audit_columns=["action"])
