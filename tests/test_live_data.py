"""Tests that queries return the same results on a workspace as on equivalent extracts."""

from datetime import date

import pytest

from musterbook.queries import backups, history, quality, reports
from musterbook.sources.dataset import open_dataset
from musterbook.sources.schema import HIRES, OBJECTS, landing_table_name
from musterbook.sources.tables import MissingTableError
from musterbook.sources.workspace import Workspace
from tests.comparing import assert_matches_sql, row_multiset


@pytest.fixture(scope="module")
def kept(spark, awkward_data, tmp_path_factory):
    """Build a workspace with the edge-case landing tables and their snapshots as Avro backups."""
    extracts = open_dataset(spark, awkward_data)
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("kept")))
    for name in OBJECTS:
        table_name = landing_table_name(name)
        landing_df = extracts.landing(name)
        workspace.landing(name).replace(landing_df.filter("id < 5"))
        workspace.landing(name).append(landing_df.filter("id >= 5"))
        for (day,) in (
            extracts.snapshots(name).select("snapshot_date").distinct().collect()
        ):
            workspace.backups.write(
                table_name, day, extracts.archive.find(table_name, day)
            )
    return workspace


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (reports.new_hires_qtr, reports.NEW_HIRES_QTR_SQL),
        (quality.landing_profile, quality.LANDING_PROFILE_SQL),
        (history.verify_snapshots, history.VERIFY_SNAPSHOTS_SQL),
        (history.snapshot_changes, history.SNAPSHOT_CHANGES_SQL),
        (history.report_per_snapshot, history.REPORT_PER_SNAPSHOT_SQL),
        (backups.restore_hr_tables, backups.RESTORE_HR_TABLES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_workspace_query_matches_sql_without_modifying_landing_tables(
    spark, awkward_data, kept, query, statement
):
    versions_before = [kept.landing(name).version() for name in OBJECTS]
    assert_matches_sql(query(spark, str(kept.root)), statement, awkward_data)
    assert [kept.landing(name).version() for name in OBJECTS] == versions_before


def test_uploads_are_read_from_the_inbox(spark, tmp_path):
    folder = tmp_path / "inbox" / HIRES / "upload_date=2022-05-01"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text("1,Ana,,,\n")
    uploads = open_dataset(spark, str(tmp_path)).uploads.records(HIRES)
    assert row_multiset(uploads.drop("record_id")) == {
        (date(2022, 5, 1), "a.csv", "1,Ana,,,"): 1
    }


def test_new_workspace_has_no_snapshots_markers_or_tables(spark, tmp_path):
    data = open_dataset(spark, str(tmp_path))
    assert data.snapshots(HIRES).isEmpty() and data.marks.isEmpty()
    with pytest.raises(MissingTableError):
        data.trial_workspace(HIRES)
