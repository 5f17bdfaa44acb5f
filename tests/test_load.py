"""Tests for loading uploads. All invalid records are synthetic."""

import gzip
from datetime import date

import pytest

from musterbook.sources.csv_records import UnsupportedFileError
from musterbook.sources.marks import LOAD
from musterbook.sources.schema import DEPARTMENTS, HIRES, JOBS
from musterbook.sources.uploads import Inbox, UploadLog
from musterbook.storage import Location
from musterbook.workflows import lenient_load, load
from tests.comparing import row_multiset, with_injected_failure
from tests.samples import INVALID_IDS, records, make_upload_log

MON, TUE, WED = (date(2023, 1, day) for day in (2, 3, 4))


@pytest.fixture
def load_jobs(spark, workspace):
    return lambda uploads: load.load_object(
        workspace, make_upload_log(spark, uploads), JOBS
    )


def test_upload_overwrites_table_atomically(workspace, load_jobs):
    outcomes = load_jobs(
        {MON: ["1,a", "x"], TUE: ["2,b", "2,b"], WED: ["id,job", "3,c", ",d"]}
    )
    assert outcomes == [
        (JOBS, MON, 2, 1, "failed", 0),
        (JOBS, TUE, 2, 0, "loaded", 2),
        (JOBS, WED, 3, 2, "failed", 2),
    ]
    assert row_multiset(workspace.table("sdz.sdz_hr_jobs").read()) == {(2, "b"): 2}
    assert workspace.upload_marks.dates(LOAD, JOBS) == [TUE]
    assert workspace.marks.dates(LOAD, JOBS) == []


def test_single_uploads_are_validated_like_a_backlog(workspace, load_jobs):
    invalid_records = ["", "7", *(f"{invalid_id},a" for invalid_id in INVALID_IDS)]
    assert load_jobs({MON: ["1,a", '"+2",""']}) == [(JOBS, MON, 2, 0, "loaded", 2)]
    assert load_jobs({TUE: ["3,c", *invalid_records]})[-1] == (
        JOBS,
        TUE,
        len(invalid_records) + 1,
        len(invalid_records),
        "failed",
        2,
    )
    assert row_multiset(workspace.landing(JOBS).read()) == {(1, "a"): 1, (2, ""): 1}


@pytest.mark.parametrize("bad_day", [MON, TUE, WED])
def test_rerun_skips_loaded_uploads_and_returns_same_outcomes(
    workspace, load_jobs, bad_day
):
    uploads = {MON: ["1,a"], TUE: ["2,b"], WED: ["3,c"]} | {bad_day: ["x"]}
    first_outcomes = load_jobs(uploads)
    version = workspace.landing(JOBS).version()
    assert load_jobs(uploads) == first_outcomes
    assert workspace.landing(JOBS).version() == version


def test_same_day_reupload_is_revalidated(spark, workspace, tmp_path):
    inbox = Inbox(Location(spark, tmp_path), MON)
    table = workspace.landing(JOBS)
    for text, outcome, names in [
        ("1,a\n", (1, 0, "loaded", 1), "a"),
        ("1,b\n2,c\n", (2, 0, "loaded", 2), "bc"),
        ("1,d\nx\ny\n\n", (4, 3, "failed", 2), "bc"),
        ("1,e\n", (1, 0, "loaded", 1), "e"),
    ]:
        (tmp_path / "jobs.csv").write_text(text)
        assert load.load_object(workspace, inbox, JOBS) == [(JOBS, MON, *outcome)]
        version = table.version()
        assert load.load_object(workspace, inbox, JOBS) == [(JOBS, MON, *outcome)]
        assert table.version() == version
        assert sorted(row.job for row in table.read().collect()) == list(names)


@pytest.mark.parametrize("job", [load.load_objects, lenient_load.load_leniently])
def test_large_multiline_value_loads_as_one_row(spark, workspace, tmp_path, job):
    name = f"{'x' * 17 * 2**20}\n99,only a line of the name\nend"
    (tmp_path / "jobs.csv").write_text(f'1,"{name}"\n2,b\n')
    job(workspace, Inbox(Location(spark, tmp_path), MON), JOBS)
    lengths_df = workspace.landing(JOBS).read().selectExpr("id", "length(job)")
    assert row_multiset(lengths_df) == {(1, len(name)): 1, (2, 1): 1}


def test_corrected_older_upload_does_not_overwrite_newer_upload(workspace, load_jobs):
    load_jobs({MON: ["x"], TUE: ["2,b"]})
    load_jobs({MON: ["1,a"]})
    assert row_multiset(workspace.landing(JOBS).read()) == {(2, "b"): 1}


@pytest.mark.parametrize("later", [{}, {WED: ["x"]}], ids=["one upload", "backlog"])
def test_interrupted_load_preserves_existing_rows_and_writes_no_marker(
    workspace, load_jobs, monkeypatch, later
):
    load_jobs({MON: ["1,a"]})
    original_typed_rows = load.typed_rows
    uploads = {TUE: ["2,b"]} | later
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="USER_RAISED_EXCEPTION"
    ):
        patch.setattr(
            load,
            "typed_rows",
            lambda *args: with_injected_failure(original_typed_rows(*args)),
        )
        load_jobs(uploads)
    assert row_multiset(workspace.landing(JOBS).read()) == {(1, "a"): 1}
    assert (
        workspace.upload_marks.dates(LOAD, JOBS)
        == workspace.marks.dates(LOAD, JOBS)
        == [MON]
    )
    load_jobs(uploads)
    assert row_multiset(workspace.landing(JOBS).read()) == {(2, "b"): 1}


@pytest.mark.parametrize("job", [load.load_objects, lenient_load.load_leniently])
def test_empty_file_does_not_truncate_table(spark, workspace, load_jobs, tmp_path, job):
    load_jobs({MON: ["1,a"]})
    (tmp_path / "jobs.csv").touch()
    job(workspace, Inbox(Location(spark, tmp_path), TUE), JOBS)
    assert row_multiset(workspace.landing(JOBS).read()) == {(1, "a"): 1}


def test_upload_with_unsupported_file_is_not_partially_loaded(
    spark, workspace, tmp_path
):
    (tmp_path / JOBS).mkdir()
    (tmp_path / JOBS / "first.csv").write_text("1,a\n")
    (tmp_path / JOBS / "second.csv.gz").write_bytes(gzip.compress(b"2,b\n"))
    with pytest.raises(UnsupportedFileError, match="second.csv.gz"):
        load.load_object(workspace, Inbox(Location(spark, tmp_path), MON), JOBS)
    assert workspace.landing(JOBS).read().isEmpty()


def test_unreadable_object_does_not_block_other_objects(spark, workspace):
    def read_uploads(name):
        if name == DEPARTMENTS:
            raise OSError("unreadable")
        return records(spark, {MON: ["1,a"]})

    with pytest.raises(OSError, match="unreadable"):
        load.load_objects(workspace, UploadLog(read_uploads))
    assert row_multiset(workspace.landing(JOBS).read()) == {(1, "a"): 1}
    assert workspace.landing(HIRES).read().isEmpty()


def test_loads_only_the_requested_object(spark, workspace):
    uploads = make_upload_log(spark, {MON: ["1,a"]})
    load.load_objects(workspace, uploads, JOBS)
    assert (
        workspace.landing(JOBS).exists() and not workspace.landing(DEPARTMENTS).exists()
    )
    with pytest.raises(ValueError, match="unknown object"):
        load.load_objects(workspace, uploads, "Jobs")


def test_every_record_in_upload_is_loaded_or_quarantined(spark, workspace):
    def assert_loaded():
        assert row_multiset(workspace.landing(JOBS).read()) == {(1, "a"): 2}
        rejected_df = lenient_load.quarantine(workspace, JOBS).read()
        assert row_multiset(rejected_df) == {
            (3, TUE, f"{TUE}.csv", '2,"b', "bad_quoting"): 1
        }

    uploads = make_upload_log(
        spark, {MON: ["9,old", "bad"], TUE: ["1,a", '2,"b', "1,a"]}
    )
    lenient_load.load_leniently(workspace, uploads, JOBS)
    assert_loaded()
    lenient_load.load_valid_records(workspace, JOBS, uploads.records(JOBS, [TUE]))
    assert_loaded()


@pytest.mark.parametrize("step", ["good_rows", "bad_records"])
def test_interrupted_lenient_load_preserves_landing_and_quarantine(
    spark, workspace, monkeypatch, step
):
    lenient_load.load_valid_records(
        workspace, JOBS, records(spark, {MON: ["1,a", "old"]})
    )
    original_step = getattr(lenient_load, step)
    monkeypatch.setattr(
        lenient_load, step, lambda *args: with_injected_failure(original_step(*args))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        lenient_load.load_valid_records(
            workspace, JOBS, records(spark, {TUE: ["2,b", "new"]})
        )
    assert row_multiset(workspace.landing(JOBS).read()) == {(1, "a"): 1}
    assert lenient_load.quarantine(workspace, JOBS).read().first().record_text == "old"


def test_upsert_replaces_all_rows_for_an_id_and_is_idempotent(
    spark, workspace, load_jobs
):
    load_jobs({MON: ["1,a", "1,b", "2,c", "2,c"]})
    uploads = records(spark, {WED: ["1,x", "1,", "bad"], TUE: ["1,earlier", "3,new"]})
    merged_df = lenient_load.upsert_records(workspace, JOBS, uploads)
    assert row_multiset(merged_df) == {
        (1, None, "updated"): 1,
        (2, "c", "kept"): 2,
        (3, "new", "inserted"): 1,
    }
    lenient_load.upsert_records(workspace, JOBS, uploads)
    assert row_multiset(workspace.landing(JOBS).read()) == row_multiset(
        merged_df.drop("action")
    )
    assert lenient_load.quarantine(workspace, JOBS).read().count() == 1


def test_older_upload_never_overwrites_newer_in_strict_or_lenient_load(
    spark, workspace
):
    older = {MON: ["1,old"], TUE: ["2,old", "bad"]}
    newer = {WED: ["3,new", "bad"]}
    lenient_load.load_leniently(workspace, make_upload_log(spark, older | newer), JOBS)
    load.load_objects(workspace, make_upload_log(spark, older), JOBS)
    lenient_load.load_leniently(workspace, make_upload_log(spark, older), JOBS)
    assert row_multiset(workspace.landing(JOBS).read()) == {(3, "new"): 1}
