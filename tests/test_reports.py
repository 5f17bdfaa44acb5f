"""Tests for the quarterly and department reports: counting rules, table builds and refreshes."""

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest

from musterbook.plans.reports import department_totals, hires_by_quarter
from musterbook.plans.runs import with_run_start
from musterbook.queries import reports
from musterbook.sources.marks import TRANSFORM
from musterbook.sources.schema import DEPARTMENTS, HIRES, JOBS
from musterbook.sources.tables import MissingTableError
from musterbook.workflows import refresh, transform
from musterbook.workflows.transform import (
    DEPARTMENT_REPORT,
    QUARTERLY_REPORT,
    run_models,
)
from tests import samples
from tests.comparing import row_multiset, with_injected_failure

DAY = date(2023, 1, 16)
SPRING = "2021-04-01T00:00:00Z"
AUTUMN = "2021-12-31T23:59:59Z"
BEFORE = "2020-12-31T23:59:59Z"
DEPARTMENT_ROWS = [
    (1, "Sales"),
    (1, "Sales"),
    (2, "Sales"),
    (3, None),
    (4, "Old"),
    (4, "New"),
]
HIRE_ROW = (1, "Ana", SPRING, 1, 1)
EARLIER_HIRE_ROW = (2, "Bo", BEFORE, 1, 1)

# Each case is (input hires, expected quarterly report, expected department report).
# EARLIER_HIRE_ROW is appended to every input.
REPORT_CASES = {
    "a repeated row counts once": (
        [HIRE_ROW, HIRE_ROW],
        [("Sales", "Clerk", 0, 1, 0, 0)],
        [(1, "Sales", 2, 1)],
    ),
    "an id with two times counts twice": (
        [HIRE_ROW, (1, "Ana", AUTUMN, 1, 1)],
        [("Sales", "Clerk", 0, 1, 0, 1)],
        [(1, "Sales", 3, 2)],
    ),
    "only the quarterly report tells names apart": (
        [HIRE_ROW, (1, "ana", SPRING, 1, 1)],
        [("Sales", "Clerk", 0, 2, 0, 0)],
        [(1, "Sales", 2, 1)],
    ),
    "ids that share a name merge in the quarterly report": (
        [HIRE_ROW, (1, "Ana", SPRING, 2, 1)],
        [("Sales", "Clerk", 0, 1, 0, 0)],
        [(1, "Sales", 2, 1)],
    ),
    "undated rows count only towards the total": (
        [HIRE_ROW, (3, "Cy", None, 1, 1), (3, "Cy", "pending", 1, 1)],
        [("Sales", "Clerk", 0, 1, 0, 0)],
        [(1, "Sales", 3, 1)],
    ),
    "an unknown job is a group": (
        [(1, "Ana", SPRING, 1, 9), (3, "Cy", SPRING, 1, None)],
        [("Sales", None, 0, 2, 0, 0)],
        [(1, "Sales", 3, 2)],
    ),
    "a department without a name is dropped": (
        [(1, "Ana", SPRING, department, 1) for department in (3, 9, None)],
        [],
        [],
    ),
    "times in a local clock change stay apart": (
        [(1, "Ana", f"2021-03-14T0{hour}:30:00Z", 1, 1) for hour in (2, 3)],
        [("Sales", "Clerk", 2, 0, 0, 0)],
        [(1, "Sales", 3, 2)],
    ),
    "an id with two names gives both the combined year": (
        [(1, "Ana", SPRING, 4, 1), (2, "Bo", BEFORE, 4, 1), (3, "Cy", None, 4, 1)],
        [("New", "Clerk", 0, 1, 0, 0), ("Old", "Clerk", 0, 1, 0, 0)],
        [(4, "New", 3, 2), (4, "Old", 3, 2)],
    ),
}


@pytest.fixture
def lookups(spark):
    departments = samples.make_df(spark, DEPARTMENTS, DEPARTMENT_ROWS)
    return departments, samples.make_df(spark, JOBS, [(1, "Clerk")])


@pytest.fixture
def loaded(spark, workspace, lookups):
    """Return a workspace with all three landing tables populated."""
    dfs = (samples.hires(spark, [HIRE_ROW, EARLIER_HIRE_ROW]), *lookups)
    for name, df in zip((HIRES, DEPARTMENTS, JOBS), dfs):
        workspace.landing(name).replace(df)
    return workspace


def stored(workspace, model):
    return row_multiset(workspace.table(model.table_name).read())


@pytest.mark.parametrize(
    ("rows", "quarterly", "totals"), REPORT_CASES.values(), ids=REPORT_CASES
)
def test_reports_return_expected_counts(spark, lookups, rows, quarterly, totals):
    hires = samples.hires(spark, [*rows, EARLIER_HIRE_ROW])
    assert sorted(hires_by_quarter(hires, *lookups).collect()) == quarterly
    assert sorted(department_totals(hires, lookups[0]).collect()) == totals


def test_reports_are_sorted(spark, awkward_data):
    groups = [row[:2] for row in reports.new_hires_qtr(spark, awkward_data).collect()]
    assert groups == sorted(
        groups, key=lambda group: (group[0], group[1] is not None, group[1])
    )
    report = reports.total_hires_above_mean(spark, awkward_data)
    totals = [row.total_hires for row in report.collect()]
    assert totals == sorted(totals, reverse=True)


def test_models_are_selected_by_tag_and_written_to_target_schema(loaded):
    models = [
        replace(QUARTERLY_REPORT, schema=" mart ", tags=("daily",)),
        replace(DEPARTMENT_REPORT, schema=None, tags=("Daily",)),
    ]
    quarterly_table, department_table = map(
        loaded.table, ["mart.rdz_new_hires_qtr", "sdz.rdz_total_hires_above_mean"]
    )
    assert run_models(loaded, DAY, "other", models=models) == []
    assert not loaded.marks.has(DAY, TRANSFORM, None)
    run_models(loaded, DAY, "daily", models=models)
    assert (quarterly_table.exists(), department_table.exists()) == (True, False)
    run_models(loaded, DAY, "<NA>", models=models)
    assert department_table.exists() and loaded.marks.has(DAY, TRANSFORM, None)


def test_only_stale_models_are_rebuilt_without_full_refresh(spark, loaded):
    table = loaded.table(QUARTERLY_REPORT.table_name)

    def run_and_get_version(**options):
        run_models(loaded, DAY, models=[QUARTERLY_REPORT], **options)
        return table.version().number

    assert [
        run_and_get_version(),
        run_and_get_version(),
        run_and_get_version(full_refresh=True),
        run_and_get_version(year=2020),
    ] == [1, 1, 2, 3]
    loaded.landing(HIRES).append(samples.hires(spark, [(3, "Cy", BEFORE, 1, 1)]))
    assert run_and_get_version(year=2020) == 4
    assert row_multiset(table.read()) == {("Sales", "Clerk", 0, 0, 0, 2): 1}


def test_missing_source_table_prevents_all_builds(spark, workspace, lookups):
    workspace.landing(HIRES).replace(samples.hires(spark, [HIRE_ROW]))
    workspace.landing(DEPARTMENTS).replace(lookups[0])
    with pytest.raises(MissingTableError, match="sdz_hr_jobs"):
        run_models(workspace, DAY)
    assert not workspace.table(DEPARTMENT_REPORT.table_name).exists()


def test_model_failure_fails_run_and_preserves_existing_table(loaded):
    transform.build_models(loaded, [QUARTERLY_REPORT])
    failing_model = replace(
        QUARTERLY_REPORT,
        plan=lambda *inputs: with_injected_failure(hires_by_quarter(*inputs)),
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_models(
            loaded, DAY, full_refresh=True, models=[failing_model, DEPARTMENT_REPORT]
        )
    assert stored(loaded, QUARTERLY_REPORT) == {("Sales", "Clerk", 0, 1, 0, 0): 1}
    assert not loaded.marks.has(DAY, TRANSFORM, None)


def test_strict_build_fails_only_on_malformed_dates_in_included_rows(spark, loaded):
    hires = loaded.landing(HIRES)
    hires.append(samples.hires(spark, [(3, "Cy", "soon", 3, 1), (4, "Di", None, 1, 1)]))
    run_models(loaded, DAY, strict=True)
    hires.append(samples.hires(spark, [(5, "Ed", "soon", 1, 1)]))
    with pytest.raises(transform.MalformedDatesError):
        run_models(loaded, DAY, strict=True)
    assert stored(loaded, DEPARTMENT_REPORT) == {(1, "Sales", 3, 1): 1}
    run_models(loaded, DAY)
    assert stored(loaded, DEPARTMENT_REPORT) == {(1, "Sales", 4, 1): 1}
    assert row_multiset(loaded.table(transform.MALFORMED_DATES_TABLE).read()) == {
        (5, "soon", 1, 1): 1
    }


def test_incremental_refresh_is_idempotent_and_matches_full_refresh(spark, loaded):
    batch_df = samples.hires(
        spark, [HIRE_ROW, (1, "Ana", SPRING, 2, 1), (3, None, AUTUMN, 1, None)]
    )
    changed = refresh.append_and_refresh(loaded, batch_df, "first")
    assert row_multiset(changed) == {("Sales", None, 0, 0, 0, 1, 1): 1}
    assert refresh.append_and_refresh(loaded, batch_df, "first").isEmpty()
    assert loaded.landing(HIRES).read().count() == 5
    assert refresh.append_and_refresh(loaded, batch_df, "sent again").isEmpty()
    refreshed = stored(loaded, QUARTERLY_REPORT)
    run_models(loaded, DAY, full_refresh=True)
    assert stored(loaded, QUARTERLY_REPORT) == refreshed


def test_refresh_retry_recovers_from_failure_after_append(spark, loaded, monkeypatch):
    batch_df = samples.hires(spark, [(3, "Cy", AUTUMN, 1, 1)])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="USER_RAISED_EXCEPTION"
    ):
        patch.setattr(
            refresh, "add_counts", lambda dfs, _: with_injected_failure(dfs[0])
        )
        refresh.append_and_refresh(loaded, batch_df, "first")
    refresh.append_and_refresh(loaded, batch_df, "first")
    assert loaded.landing(HIRES).read().count() == 3
    assert stored(loaded, QUARTERLY_REPORT) == {("Sales", "Clerk", 0, 1, 0, 1): 1}


def test_rebuilding_one_year_preserves_other_years(spark, loaded):
    refresh.rebuild_yearly_report(loaded)
    loaded.landing(HIRES).replace(samples.hires(spark, [(3, "Cy", AUTUMN, 1, 1)]))
    assert row_multiset(refresh.rebuild_yearly_report(loaded, 2021)) == {
        (2020, "Sales", "Clerk", 0, 0, 0, 1): 1,
        (2021, "Sales", "Clerk", 0, 0, 0, 1): 1,
    }
    assert row_multiset(
        refresh.rebuild_yearly_report(loaded, 2020).select("hire_year")
    ) == {(2021,): 1}


def test_run_start_is_utc_truncated_to_seconds_and_overwrites_existing_column(spark):
    tokyo_time = datetime(2023, 1, 16, 10, 1, 7, 999_999, timezone(timedelta(hours=9)))
    assert row_multiset(with_run_start(spark.range(1))) == row_multiset(
        with_run_start(spark.range(1))
    )
    df = with_run_start(with_run_start(spark.range(1)), tokyo_time)
    assert df.dtypes == [("id", "bigint"), ("__exec_ts__", "timestamp_ntz")]
    assert row_multiset(df) == {(0, datetime(2023, 1, 16, 1, 1, 7)): 1}
