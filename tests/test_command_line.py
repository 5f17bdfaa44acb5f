"""CLI tests that invoke jobs as a scheduler would. All people and invalid records are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from musterbook.cli import main
from musterbook.queries import get_all_queries
from musterbook.sources.schema import HIRES, JOBS
from musterbook.sources.uploads import Inbox
from musterbook.workflows import backup, end_to_end
from tests import samples
from tests.comparing import row_multiset


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    (inbox_dir / "departments.csv").write_text("1,Sales\n")
    (inbox_dir / "jobs.csv").write_text('1,"Clerk, Senior"\n')
    (inbox_dir / "hired_employees.csv").write_text(
        '1,"Ana\nBel",2021-11-07T02:48:42Z,1,1\n2,,,1,\n'
    )
    return inbox_dir


@pytest.fixture
def run(workspace):
    def run_command(name, *options, day="2023-01-16"):
        common_args = ["--workspace", str(workspace.root), "--run-date", day]
        return main([name, *common_args, *map(str, options)])

    return run_command


def test_load_backup_restore_and_transform_run_individually(
    workspace, inbox, run, capsys
):
    assert run("transform") == 1
    assert run("load", "--inbox", inbox) == 0
    assert run("backup", "--object", JOBS) == 0
    capsys.readouterr()
    run("pending")
    assert [line.split()[1:] for line in capsys.readouterr().out.splitlines()] == [
        ["backup", "departments"],
        ["backup", "hired_employees"],
        ["transform"],
    ]
    assert run("backup") == run("restore") == run("transform", "--tag", "rdz") == 0
    assert workspace.landing(HIRES).read().count() == 4
    assert row_multiset(workspace.table("rdz.rdz_total_hires_above_mean").read()) == {
        (1, "Sales", 2, 1): 1
    }
    assert run("restore", "--snapshot-date", "2020-01-01", day="2023-01-17") == 1


def test_restarted_run_skips_completed_tasks(workspace, inbox, run, monkeypatch):
    def interrupt(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "back_up_objects", interrupt)
        run("run", "--inbox", inbox)
    loaded_version = workspace.landing(HIRES).version()
    monkeypatch.setattr(end_to_end, "run_models", interrupt)
    assert run("run", "--inbox", inbox) == 0
    assert workspace.landing(HIRES).version() == loaded_version
    assert backup.read_backup(workspace, HIRES, date(2023, 1, 16)).count() == 2
    report_df = workspace.table("rdz.rdz_new_hires_qtr").read()
    assert row_multiset(report_df) == {("Sales", "Clerk, Senior", 0, 0, 0, 1): 1}


def test_rerun_with_corrected_upload_refreshes_reports_and_backup(
    workspace, inbox, run
):
    (inbox / "jobs.csv").write_text("id,job\n1,Clerk\n")
    assert run("run", "--inbox", inbox) == 1
    assert run("rejects", "--inbox", inbox) == 0
    rejects_df = workspace.table("quarantine.upload_rejects").read()
    assert row_multiset(rejects_df.select("file_name", "reason")) == {
        ("jobs.csv", "bad_integer"): 1
    }
    (inbox / "jobs.csv").write_text("1,Clerk\n")
    assert run("run", "--inbox", inbox) == 0
    assert workspace.table("rdz.rdz_new_hires_qtr").read().first().job == "Clerk"
    backup_signatures = workspace.backups.signatures("sdz.sdz_hr_jobs")
    assert run("run", "--inbox", inbox) == 0
    assert workspace.backups.signatures("sdz.sdz_hr_jobs") == backup_signatures
    assert run("recover") == 0
    assert row_multiset(workspace.landing(JOBS).read()) == {(1, "Clerk"): 1}


def test_partitioned_uploads_are_not_reread_and_leave_no_pending_tasks(
    inbox, run, tmp_path, capsys
):
    partitioned_inbox = tmp_path / "dated"
    for upload in inbox.iterdir():
        for upload_date, text in {
            "2023-01-09": "refused\n",
            "2023-01-10": upload.read_text(),
        }.items():
            partition_dir = (
                partitioned_inbox / upload.stem / f"upload_date={upload_date}"
            )
            partition_dir.mkdir(parents=True)
            (partition_dir / "part.csv").write_text(text)
    assert run("run", "--inbox", partitioned_inbox) == 0
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(Inbox, "records")
        assert run("run", "--inbox", partitioned_inbox, day="2023-01-17") == 0
    capsys.readouterr()
    assert run("pending") == 0
    assert capsys.readouterr().out == ""


def test_new_hires_are_appended_once_and_appear_in_published_report(
    inbox, run, tmp_path
):
    assert run("load", "--inbox", inbox) == 0
    new_hires_path = tmp_path / "further.csv"
    new_hires_path.write_text("3,Cy,2021-01-05T00:00:00Z,1,1\nbad\n")
    assert run("append", "--path", new_hires_path) == 1
    new_hires_path.write_text("3,Cy,2021-01-05T00:00:00Z,1,1\n")
    assert (
        run("append", "--path", new_hires_path)
        == run("append", "--path", new_hires_path)
        == 0
    )
    assert run("publish") == 0
    (file,) = (tmp_path / "workspace" / "exports" / "new_hires_qtr").glob("*.csv")
    assert file.read_text().splitlines()[1:] == ['1,Sales,"Clerk, Senior",1,0,0,1']


def test_derived_tables_and_model_are_persisted_in_workspace(workspace, inbox, run):
    (inbox / "hired_employees.csv").write_text(
        "1,Ana,2021-11-07T02:48:42Z,1,1\n2,Bo,,,1\n"
    )
    assert run("load", "--inbox", inbox) == run("backup") == 0
    assert run("base-hires") == run("history") == run("summarize") == 0
    table_names = [
        "rdz.rdz_base_hires",
        "rdz.rdz_hire_history",
        "summaries.snapshot_sketches",
    ]
    assert [workspace.table(name).read().count() for name in table_names] == [1, 2, 1]
    assert run("suggest") == 1
    assert run("train", "--test-from", "2022-01-01") == run("suggest") == 0
    suggestions_df = workspace.table("audit.suggested_departments").read()
    assert row_multiset(suggestions_df.select("id", "predicted_department_id")) == {
        (2, 1): 1
    }


def test_arbitrary_csv_can_be_imported_and_backed_up(workspace, run, tmp_path):
    (tmp_path / "plan.csv").write_bytes(b"site,seats\r\nNorth,12\r\n")
    table_args = ["--table", "mart.plan"]
    assert run("import", "--path", tmp_path / "plan.csv", *table_args) == 0
    assert run("compact", *table_args) == run("backup-table", *table_args) == 0
    backup_df = workspace.backups.find("mart.plan", date(2023, 1, 16))
    assert (backup_df.columns, backup_df.first()[:2]) == (
        ["site", "seats", "__exec_ts__"],
        ("North", 12),
    )


def test_invalid_upload_fails_load_unless_in_quarantine_mode(workspace, inbox, run):
    (inbox / "jobs.csv").write_text("id,job\n1,Clerk\n")
    assert run("load", "--inbox", inbox, "--object", JOBS) == 1
    assert run("load", "--inbox", inbox, "--object", JOBS, "--mode", "quarantine") == 0
    assert run("load", "--inbox", inbox, "--object", JOBS) == 0
    (inbox / "jobs.csv").write_text("2,Cook\n2,Chef\n")
    upsert_args = ["--inbox", inbox, "--object", JOBS, "--mode", "upsert"]
    assert run("load", *upsert_args, day="2023-01-17") == 0
    assert row_multiset(workspace.landing(JOBS).read()) == {
        (1, "Clerk"): 1,
        (2, "Chef"): 1,
    }


def test_query_result_is_persisted_and_exported(workspace, typical_data, run, tmp_path):
    table_name = "audit.outcomes"
    query_args = ["--name", "report_row_accounting", "--data", typical_data]
    assert run("query", *query_args, "--table", table_name) == 0
    assert run("export", "--table", table_name) == 0
    (file,) = (tmp_path / "workspace" / "exports" / table_name).glob("*.csv")
    lines = file.read_text().splitlines()
    assert (lines[0], len(lines)) == ("outcome,row_count,share,__exec_ts__", 9)


def test_query_reads_workspace_and_accepts_parameters(workspace, inbox, run):
    assert run("load", "--inbox", inbox) == 0
    query_args = ["query", "--name", "top_jobs_per_department", "--table", "mart.top"]
    assert run(*query_args) == 0
    assert workspace.table("mart.top").read().first()[:3] == (
        "Sales",
        "Clerk, Senior",
        1,
    )
    assert run(*query_args, "--set", "year=2020", "--set", "top=1") == 0
    assert workspace.table("mart.top").read().isEmpty()
    assert (
        run(*query_args, "--set", "year=soon")
        == run(*query_args, "--set", "colour=red")
        == 1
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in get_all_queries())


def test_recovery_commands_repair_duplicate_and_missing_rows(workspace, inbox, run):
    assert run("run", "--inbox", inbox) == run("drill") == 0
    hires = workspace.landing(HIRES)
    expected = row_multiset(hires.read())

    assert run("restore") == run("dedupe") == 0
    assert row_multiset(hires.read()) == expected
    for command in ("restore-lost", "recover"):
        hires.replace(hires.read().filter("id = 2"))
        assert run(command) == 0
        assert row_multiset(hires.read()) == expected
    assert run("drill", "--snapshot-date", "2020-01-01") == 1


def test_repaired_dates_pass_strict_build_and_backfill_to_correct_year(
    workspace, inbox, run
):
    (inbox / "hired_employees.csv").write_text("1,Ana,2021-01-01 00:30:00+01:00,1,1\n")
    assert run("run", "--inbox", inbox, "--strict") == 1
    assert (
        run("repair-dates")
        == run("run", "--inbox", inbox, "--strict")
        == run("backfill")
        == 0
    )
    by_year_df = workspace.table("rdz.rdz_new_hires_qtr_by_year").read()
    assert row_multiset(by_year_df) == {(2020, "Sales", "Clerk, Senior", 0, 0, 0, 1): 1}


def test_stream_command_resumes_from_checkpoint(workspace, run, tmp_path):
    source_dir = tmp_path / "workspace" / "arrivals" / HIRES
    source_dir.mkdir(parents=True)
    for batch_id, ids in enumerate([(1, 2), (2, 3)]):
        rows = [(id_, "Ana", "2021-01-05T00:00:00Z", 1, 1) for id_ in ids]
        pq.write_table(
            samples.make_arrow_table(HIRES, rows), source_dir / f"{batch_id}.parquet"
        )
        assert run("stream", "--job", "weekly_hires") == 0
    assert row_multiset(workspace.table("live.weekly_hires").read()) == {
        (1, date(2021, 1, 4), 3): 1
    }


def test_only_replaced_data_is_listed_as_unused(workspace, inbox, run, capsys):
    run("load", "--inbox", inbox)
    replaced_dirs = workspace.landing(JOBS).folders()
    run("load", "--inbox", inbox, "--object", JOBS, day="2023-01-17")
    capsys.readouterr()
    assert run("unused") == 0
    assert capsys.readouterr().out.splitlines() == replaced_dirs
