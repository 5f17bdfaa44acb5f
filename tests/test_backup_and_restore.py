"""Snapshots round-trip without data loss and are restored exactly once."""

import random
import shutil
from collections import Counter
from datetime import date, datetime

import pytest

from musterbook.sources.marks import BACKUP, RESTORE
from musterbook.sources.schema import DEPARTMENTS, HIRES, JOBS
from musterbook.storage import Location
from musterbook.workflows import backup, restore
from musterbook.workflows.end_to_end import run_restore_drill
from tests import samples
from tests.comparing import row_multiset, with_injected_failure

MON, TUE = date(2023, 1, 2), date(2023, 1, 3)
ROWS = [(1, "Clerk"), (1, "Clerk"), (2, None), (3, "")]


@pytest.fixture
def jobs(spark, workspace):
    """Return the jobs landing table, backed up on Monday."""
    table = workspace.landing(JOBS)
    table.replace(samples.make_df(spark, JOBS, ROWS).coalesce(1))
    backup.back_up_object(workspace, JOBS, MON)
    return table


@pytest.fixture
def avro_file(jobs, tmp_path):
    (file,) = (tmp_path / "workspace" / "backups" / "sdz_hr_jobs-2023-01-02").glob(
        "*.avro"
    )
    return file


def restore_jobs(workspace, snapshot_date=MON, **options):
    return restore.restore_object(
        workspace, workspace.backups, snapshot_date, JOBS, **options
    ).status


def test_backup_round_trips_dirty_rows(spark, workspace):
    rows = samples.generate_dirty_hires(random.Random(0), 200)
    workspace.landing(HIRES).replace(samples.hires(spark, rows))
    assert (
        backup.back_up_object(workspace, HIRES, MON)
        == "sdz_hr_hired_employees-2023-01-02"
    )
    assert row_multiset(backup.read_backup(workspace, HIRES, MON)) == Counter(rows)


def test_snapshots_use_avro_and_can_be_read_from_single_file(workspace, avro_file):
    assert avro_file.read_bytes().startswith(b"Obj\x01")
    shutil.copy(avro_file, avro_file.parents[1] / "sdz_hr_jobs-2023-01-03")
    assert row_multiset(backup.read_backup(workspace, JOBS, TUE)) == Counter(ROWS)


def test_partially_copied_snapshot_is_treated_as_missing(workspace, avro_file):
    partial_dir = avro_file.parents[1] / "sdz_hr_jobs-2023-01-03"
    shutil.copytree(
        avro_file.parent, partial_dir, ignore=shutil.ignore_patterns("*.avro")
    )
    assert restore_jobs(workspace, TUE) == "missing"


def test_repeated_backup_overwrites_only_same_date(workspace, jobs):
    backup.back_up_object(workspace, JOBS, TUE)
    jobs.replace(jobs.read().filter("id = 2"))
    backup.back_up_object(workspace, JOBS, TUE)
    assert row_multiset(backup.read_backup(workspace, JOBS, TUE)) == {(2, None): 1}
    assert row_multiset(backup.read_backup(workspace, JOBS, MON)) == Counter(ROWS)


def test_failed_backup_is_not_committed_and_preserves_previous_snapshot(
    workspace, jobs
):
    for snapshot_date in (MON, TUE):
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            workspace.backups.write(
                jobs.name, snapshot_date, with_injected_failure(jobs.read())
            )
    assert row_multiset(workspace.backups.find(jobs.name, MON)) == Counter(ROWS)
    assert workspace.backups.find(jobs.name, TUE) is None


@pytest.mark.parametrize("moves", [0, 1, 2], ids=["receipt", "old away", "new in"])
def test_interrupted_overwrite_preserves_previous_snapshot(
    workspace, jobs, monkeypatch, moves
):
    original_move = Location.move_to
    allowed_moves = iter(range(moves))

    def move_or_interrupt(source, target):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(source, target)

    jobs.replace(jobs.read().filter("id = 2"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_interrupt)
        backup.back_up_object(workspace, JOBS, MON)
    backup_df = backup.read_backup(workspace, JOBS, MON)
    assert row_multiset(backup_df) == Counter(ROWS) and workspace.backups.dates(
        jobs.name
    ) == [MON]
    backup_dir = backup_df.inputFiles()[0].split("/")[-2]
    assert not any(
        unused_dir.endswith(backup_dir) for unused_dir in workspace.unused_folders()
    )
    backup.back_up_objects(workspace, MON, JOBS, current=True)
    assert row_multiset(backup.read_backup(workspace, JOBS, MON)) == {(2, None): 1}


def test_backup_reruns_when_marked_complete_but_snapshot_is_missing(workspace, jobs):
    workspace.marks.add(TUE, BACKUP, JOBS)
    backup.back_up_objects(workspace, TUE, JOBS)
    assert row_multiset(backup.read_backup(workspace, JOBS, TUE)) == Counter(ROWS)


def test_restarted_backup_skips_completed_tables(workspace, jobs):
    assert workspace.marks.has(MON, BACKUP, JOBS)
    jobs.replace(jobs.read().limit(0))
    backup.back_up_objects(workspace, MON, JOBS)
    assert row_multiset(backup.read_backup(workspace, JOBS, MON)) == Counter(ROWS)


def test_restore_appends_once_per_run_date(workspace, jobs):
    assert [restore_jobs(workspace), restore_jobs(workspace)] == ["restored", "skipped"]
    assert row_multiset(jobs.read()) == Counter(ROWS * 2)
    assert restore_jobs(workspace, run_date=TUE) == "restored"
    assert row_multiset(jobs.read()) == Counter(ROWS * 3)


def test_restore_interrupted_before_task_mark_does_not_append_twice(
    workspace, jobs, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workspace.marks, "add", interrupt)
        restore_jobs(workspace)
    assert not workspace.marks.has(MON, RESTORE, JOBS)
    assert restore_jobs(workspace) == "skipped"
    assert workspace.marks.has(MON, RESTORE, JOBS)
    assert row_multiset(jobs.read()) == Counter(ROWS * 2)


def test_restore_with_replace_is_idempotent(spark, workspace, jobs):
    for _ in range(2):
        jobs.append(samples.make_df(spark, JOBS, [(9, "Later")]))
        assert restore_jobs(workspace, replace=True) == "restored"
        assert row_multiset(jobs.read()) == Counter(ROWS)


def test_missing_snapshot_is_reported_without_blocking_other_restores(workspace, jobs):
    outcomes = restore.restore_objects(workspace, workspace.backups, MON)
    assert [outcome.status for outcome in outcomes] == [
        "missing",
        "restored",
        "missing",
    ]
    assert not workspace.marks.has(MON, RESTORE, DEPARTMENTS)
    assert restore_jobs(workspace, TUE, replace=True) == "missing"
    assert row_multiset(jobs.read()) == Counter(ROWS * 2)


def test_restore_rejects_snapshot_with_schema_mismatch(spark, workspace, jobs):
    workspace.backups.write(jobs.name, TUE, spark.range(3))
    with pytest.raises(ValueError, match="has columns"):
        restore_jobs(workspace, TUE, replace=True)
    assert row_multiset(jobs.read()) == Counter(ROWS)


def test_importing_task_marks_requires_exact_object_name(spark, workspace):
    marks = [(MON, RESTORE, "Jobs"), (MON, RESTORE, DEPARTMENTS), (TUE, RESTORE, HIRES)]
    marks_df = samples.make_df(
        spark, "task_marks", [(*mark, datetime(2023, 1, 2)) for mark in marks]
    )
    workspace.marks.adopt(marks_df, MON, RESTORE)
    assert row_multiset(
        workspace.marks.read().select("run_date", "task", "object_name")
    ) == {marks[1]: 1}


def test_missing_ids_are_restored_once_from_their_latest_snapshot(
    spark, workspace, jobs
):
    snapshot_rows = [
        (1, "Other", TUE),
        (7, "Old", MON),
        (7, "New", TUE),
        (7, "New", TUE),
        (7, None, TUE),
    ]
    snapshots_df = samples.make_df(spark, "job_snapshots", snapshot_rows)
    inserted_df = restore.restore_missing_ids(workspace, JOBS, snapshots_df)
    assert row_multiset(inserted_df) == {(7, "New", TUE): 1, (7, None, TUE): 1}
    assert restore.restore_missing_ids(workspace, JOBS, snapshots_df).isEmpty()
    assert row_multiset(jobs.read()) == Counter([*ROWS, (7, "New"), (7, None)])


def test_restore_drill_reports_differences_without_modifying_tables(
    spark, workspace, jobs
):
    for name in (DEPARTMENTS, HIRES):
        workspace.landing(name).replace(samples.make_df(spark, name, []))
    current_rows = [(1, "Clerk"), (2, "Named"), (8, "New"), (9, "New")]
    jobs.replace(samples.make_df(spark, JOBS, current_rows))
    report = {
        row[0]: tuple(row[1:]) for row in run_restore_drill(workspace, MON).collect()
    }
    assert report[JOBS] == ("restored", 1, 2, 1, 1)
    assert report[HIRES][0] == "missing"
    assert row_multiset(jobs.read()) == Counter(current_rows)
