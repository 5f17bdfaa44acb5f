"""Tests for purging expired employees from the hires table and all snapshots (synthetic data)."""

import shutil
from collections import Counter
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from musterbook.cli import main
from musterbook.operators.skew import MIN_HOT_ROWS
from musterbook.sources.schema import HIRES
from musterbook.sources.snapshots import AVRO_FORMAT, BackupFolder
from musterbook.sources.workspace import Workspace
from musterbook.storage import Location
from musterbook.workflows import backup, restore
from musterbook.workflows.retention import purge_expired
from tests import samples
from tests.comparing import row_multiset, executed_plans, row_counts

MON, TUE, WED = (date(2023, 1, day) for day in (2, 3, 4))
CUTOFF_DATE = date(2019, 1, 1)

EXPIRED_HIRE = (1, "Ana", "2018-12-31T23:59:59Z", 1, 1)
EXPIRED_HIRE_INVALID_DATE = (1, "Ana", "soon", 1, 1)
HIRE_AT_CUTOFF = (2, "Bo", "2019-01-01T00:00:00Z", 1, 1)
FIRST_HIRE = (3, "Cy", "2015-01-01T00:00:00Z", 1, 1)
REHIRE = (3, "Cy", "2020-01-01T00:00:00Z", 1, 1)
NULL_DATE_HIRE = (4, "Di", None, None, None)

RETAINED_ROWS = [HIRE_AT_CUTOFF, HIRE_AT_CUTOFF, FIRST_HIRE, NULL_DATE_HIRE]
SNAPSHOTS = {
    MON: [EXPIRED_HIRE_INVALID_DATE],
    TUE: [EXPIRED_HIRE_INVALID_DATE, REHIRE],
    WED: [NULL_DATE_HIRE],
}
EXPECTED_AFTER_PURGE = [Counter(RETAINED_ROWS), {}, {REHIRE: 1}, {NULL_DATE_HIRE: 1}]


def populate_workspace(workspace):
    table = workspace.landing(HIRES)
    table.replace(
        samples.hires(workspace.spark, [EXPIRED_HIRE, EXPIRED_HIRE, *RETAINED_ROWS])
    )
    for day, rows in SNAPSHOTS.items():
        workspace.backups.write(table.name, day, samples.hires(workspace.spark, rows))
    return workspace


def read_table_contents(workspace):
    snapshots = [backup.read_backup(workspace, HIRES, day) for day in SNAPSHOTS]
    return [row_multiset(df) for df in (workspace.landing(HIRES).read(), *snapshots)]


def read_ids_from_data_files(workspace):
    root = Path(urlparse(str(workspace.root)).path)
    ids = set()
    for file_format, pattern in (("parquet", "*.parquet"), (AVRO_FORMAT, "*.avro")):
        df = workspace.spark.read.load(list(map(str, root.rglob(pattern))), file_format)
        ids |= {row.id for row in df.select("id").collect()}
    return ids


def test_purge_removes_expired_employees_from_all_files_in_temporary_workspace(spark):
    workspace = populate_workspace(Workspace.temporary(spark))
    result = purge_expired(workspace, CUTOFF_DATE)
    assert list(map(tuple, result.report.collect())) == [
        ("landing", None, 2, 1, 4),
        ("snapshot", MON, 1, 1, 0),
        ("snapshot", TUE, 1, 1, 1),
        ("snapshot", WED, 0, 0, 1),
    ]
    assert read_table_contents(workspace) == EXPECTED_AFTER_PURGE
    assert not result.old_copies and read_ids_from_data_files(workspace) == {2, 3, 4}

    assert (
        purge_expired(workspace, CUTOFF_DATE)
        .report.filter("rows_removed > 0")
        .isEmpty()
    )
    restored = restore.restore_object(workspace, workspace.backups, TUE, HIRES)
    assert row_multiset(restored.after) == Counter([*RETAINED_ROWS, REHIRE])


def test_purge_retry_removes_employees_whose_dated_rows_were_already_deleted(
    workspace, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped")

    populate_workspace(workspace)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(BackupFolder, "write", fail_write)
        purge_expired(workspace, CUTOFF_DATE)
    assert read_table_contents(workspace) == [
        Counter(RETAINED_ROWS),
        *map(Counter, SNAPSHOTS.values()),
    ]
    purge_expired(workspace, CUTOFF_DATE)
    assert read_table_contents(workspace) == EXPECTED_AFTER_PURGE


def test_purge_retains_null_ids_and_counts_duplicate_rows(workspace, no_broadcast):
    null_id_row = (None, *EXPIRED_HIRE[1:])
    schema = (
        "id bigint, name string, datetime string, department_id bigint, job_id bigint"
    )
    df = workspace.spark.createDataFrame(
        [null_id_row, EXPIRED_HIRE, EXPIRED_HIRE_INVALID_DATE] * 2, schema
    )
    table = workspace.landing(HIRES)
    table.replace(df)
    workspace.backups.write(table.name, MON, df.filter("id IS NULL"))
    workspace.backups.write(table.name, TUE, df.limit(0))
    original_signatures = workspace.backups.signatures(table.name)
    assert list(map(tuple, purge_expired(workspace, CUTOFF_DATE).report.collect())) == [
        ("landing", None, 4, 1, 2),
        ("snapshot", MON, 0, 0, 2),
        ("snapshot", TUE, 0, 0, 0),
    ]
    assert row_multiset(table.read()) == {null_id_row: 2}
    assert workspace.backups.signatures(table.name) == original_signatures


def test_purge_scans_rows_only_to_check_expiry_rewrite_and_count(
    workspace, no_broadcast
):
    retained_rows = [(id_, *REHIRE[1:]) for id_ in range(10, 1009)]
    df = samples.hires(workspace.spark, [EXPIRED_HIRE, *retained_rows])
    table = workspace.landing(HIRES)
    table.replace(df)
    for day in (MON, TUE):
        workspace.backups.write(table.name, day, df)
    with row_counts(workspace.spark, "Scan", "number of output rows") as records_read:
        purge_expired(workspace, CUTOFF_DATE)
    total_rows = 3 * df.count()
    assert 2.9 * total_rows < sum(records_read) < 3.1 * total_rows


@pytest.mark.parametrize(
    ("row", "removed"), [(EXPIRED_HIRE, MIN_HOT_ROWS + 1), (REHIRE, 1)]
)
def test_purge_salts_hot_id_whether_expired_or_retained(
    workspace, no_broadcast, row, removed
):
    rows = [EXPIRED_HIRE, NULL_DATE_HIRE, *[row] * MIN_HOT_ROWS]
    workspace.landing(HIRES).replace(samples.hires(workspace.spark, rows))
    with executed_plans(workspace.spark) as plans:
        report = purge_expired(workspace, CUTOFF_DATE).report
    assert row_multiset(report) == {
        ("landing", None, removed, 1, len(rows) - removed): 1
    }
    assert any(
        "SortMergeJoin" in line and "_salt" in line
        for line in "\n".join(plans).split("\n")
    )


def test_purge_command_fails_until_listed_old_copies_are_deleted(workspace, capsys):
    command = [
        "purge",
        "--workspace",
        str(populate_workspace(workspace).root),
        "--before",
        str(CUTOFF_DATE),
    ]
    assert main(command) == 1
    assert read_table_contents(
        workspace
    ) == EXPECTED_AFTER_PURGE and 1 in read_ids_from_data_files(workspace)
    for folder in capsys.readouterr().out.splitlines():
        shutil.rmtree(urlparse(folder).path)
    assert main(command) == 0
    assert read_table_contents(
        workspace
    ) == EXPECTED_AFTER_PURGE and read_ids_from_data_files(workspace) == {2, 3, 4}


def test_discard_only_deletes_temporary_locations_from_current_run(spark, tmp_path):
    temp_location = Location.temporary(spark)
    for external_location in (
        Location(spark, str(tmp_path)),
        temp_location.parent,
        temp_location / "..",
    ):
        assert not external_location.discard() and external_location.exists()
    assert temp_location.discard() and not temp_location.exists()
