"""Failed multi-table builds leave the previous table versions readable."""

from dataclasses import replace
from datetime import date

import pytest

from musterbook.cli import main
from musterbook.sources.schema import DEPARTMENTS, HIRES, JOBS
from musterbook.sources.tables import MissingTableError, Table
from musterbook.workflows import star
from musterbook.workflows.catalog import Sources, build_reports
from musterbook.workflows.transform import DEPARTMENT_REPORT, QUARTERLY_REPORT
from tests import samples
from tests.comparing import row_multiset, with_injected_failure

HIRE = (1, "Ana", "2021-01-05T00:00:00Z", 1, 1)


def test_catalog_reports_refresh_only_when_entire_build_succeeds(
    spark, workspace, tmp_path
):
    def get_q1_hires():
        return spark.table("ours.rdz_new_hires_qtr").first().Q1

    sources = Sources("theirs", {JOBS: "roles"})
    spark.sql("CREATE SCHEMA theirs")
    for name, rows in {
        HIRES: [HIRE],
        DEPARTMENTS: [(1, "Sales")],
        JOBS: [(1, "Clerk")],
    }.items():
        samples.make_df(spark, name, rows).write.saveAsTable(sources.name(name))
    build_reports(workspace, sources, "ours")
    assert spark.catalog.getTable("ours.rdz_new_hires_qtr").tableType == "EXTERNAL"
    samples.hires(spark.newSession(), [(2, *HIRE[1:])]).write.insertInto(
        sources.name(HIRES)
    )

    with pytest.raises(
        MissingTableError, match="theirs.sdz_hr_jobs is not in the catalog"
    ):
        build_reports(workspace, Sources("theirs"), "ours")
    with pytest.raises(
        MissingTableError, match="theirs.roles has no column department"
    ):
        build_reports(workspace, Sources("theirs", {DEPARTMENTS: "roles"}), "ours")
    failing_model = replace(
        DEPARTMENT_REPORT,
        plan=lambda hires, departments, year: with_injected_failure(departments),
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        build_reports(
            workspace, sources, "ours", models=[QUARTERLY_REPORT, failing_model]
        )
    assert get_q1_hires() == 1

    config_path = tmp_path / "sources.json"
    config_path.write_text('{"schema": "theirs", "tables": {"jobs": "roles"}}')
    options = [
        "--workspace",
        str(workspace.root),
        "--sources",
        str(config_path),
        "--schema",
        "ours",
    ]
    assert main(["transform-catalog", *options]) == 0
    assert get_q1_hires() == 2


def test_star_rebuild_interrupted_before_fact_publish_keeps_previous_version(
    spark, workspace, monkeypatch
):
    def rebuild(department_name, snapshot_date):
        departments_df = samples.make_df(
            spark, "department_snapshots", [(1, department_name, snapshot_date)]
        )
        jobs_df = samples.make_df(spark, "job_snapshots", [])
        star.rebuild_star_schema(
            workspace, samples.hires(spark, [HIRE]), departments_df, jobs_df
        )

    def fail_on_fact_publish(table, *args):
        if table.name == star.FACT_TABLE:
            raise InterruptedError
        original_publish(table, *args)

    rebuild("Old", date(2020, 1, 1))
    original_publish = Table._publish
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", fail_on_fact_publish)
        rebuild("New", date(2021, 1, 1))
    assert row_multiset(star.read_star_schema(workspace).select("department")) == {
        ("Old",): 1
    }
    rebuild("New", date(2021, 1, 1))
    assert row_multiset(star.read_star_schema(workspace).select("department")) == {
        ("New",): 1
    }
