"""Edge-case tests for each query, with hand-computed expected results.

All employee records and malformed dates are synthetic.
"""

from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from musterbook.plans.job_mix import refine_clusters
from musterbook.plans.trends import seniority
from musterbook.queries import history, loading, quality, trends
from tests import samples
from tests.comparing import row_multiset

MARCH = date(2021, 3, 31)
JUNE = date(2021, 6, 30)
SEPTEMBER = date(2021, 9, 30)


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, **tables: row_multiset(
        query(spark, samples.write_dataset(tmp_path, tables))
    )


def hire(id_, hired_at=None, department_id=1, job_id=1, name="Ana"):
    return id_, name, hired_at and f"{at(hired_at).isoformat()}Z", department_id, job_id


def at(timestamp):
    return datetime.fromisoformat(timestamp)


def kept(rows_by_date):
    return [(*row, day) for day, rows in rows_by_date.items() for row in rows]


def build_uploaded_rows(lines_by_date):
    records = [
        (day, "a.csv", line) for day, lines in lines_by_date.items() for line in lines
    ]
    return [(index, *record) for index, record in enumerate(records)]


def test_90_day_window_excludes_lower_bound_and_includes_ties(result):
    times = {
        5: "2021-01-01",
        4: "2021-01-01T00:00:01",
        2: "2021-04-01",
        3: "2021-04-01",
    }
    rows = [hire(*pair) for pair in times.items()] * 2 + [
        hire(6),
        hire(7, "2021-01-01", None),
    ]
    expected = [(5, 1, None, 1), (4, 2, 1, 2), (2, 3, 90 * 86_400 - 1, 3), (3, 4, 0, 3)]
    assert result(trends.hiring_sequence, hired_employees=rows) == Counter(
        (1, id_, at(times[id_]), *metrics) for id_, *metrics in expected
    )


def test_null_id_hires_are_deduplicated_and_sort_first_on_timestamp_ties(spark):
    rows = [
        hire(None, "2021-01-01"),
        hire(-1, "2021-01-01"),
        hire(None, "2021-01-02"),
        hire(None),
    ]
    schema = (
        "id bigint, name string, datetime string, department_id bigint, job_id bigint"
    )
    assert row_multiset(seniority(spark.createDataFrame(rows * 2, schema))) == {
        (1, None, at("2021-01-01"), 1, None, 2): 1,
        (1, -1, at("2021-01-01"), 2, 0, 2): 1,
        (1, None, at("2021-01-02"), 3, 86_400, 3): 1,
    }


def test_spike_requires_three_hires_and_over_one_seventh_of_prior_28_day_total(result):
    daily_counts = [
        (1, "01-01", 21),
        (1, "01-29", 3),
        (2, "01-01", 20),
        (2, "01-29", 3),
    ]
    daily_counts += [(3, "01-01", 21), (3, "01-30", 3), (4, "01-01", 2)]
    rows = [
        hire(n, f"2021-{day}", dept)
        for dept, day, count in daily_counts
        for n in range(count)
    ]
    first = [
        (dept, date(2021, 1, 1), count, 0)
        for dept, count in [(1, 21), (2, 20), (3, 21)]
    ]
    later = [(2, date(2021, 1, 29), 3, 20), (3, date(2021, 1, 30), 3, 0)]
    assert result(trends.hiring_spikes, hired_employees=rows * 2) == Counter(
        first + later
    )


def test_rehires_count_calendar_days_and_flag_department_overlap(result):
    times = ["2021-01-01T23:59:59", "2021-01-02", "2021-01-02T23:00:00", "2021-03-01"]
    departments = [[1, 2], [2, 3], [None], [None, 3]]
    rows = [
        hire(0, time, dept) for time, depts in zip(times, departments) for dept in depts
    ]
    expected = [(2, 1, True), (3, 0, False), (4, 58, False)]
    assert result(
        trends.rehires, hired_employees=[*rows, hire(0), hire(9, times[0])]
    ) == Counter(
        (0, at(time), at(prev), *metrics)
        for prev, time, metrics in zip(times, times[1:], expected)
    )


def test_monthly_trend_uses_prior_year_hires(result):
    days = [
        "2020-01-31",
        "2020-01-01",
        "2020-11-01",
        "2020-12-31",
        "2021-01-01",
        "2022-01-01",
    ]
    rows = [hire(n, day) for n, day in enumerate(days)] + [hire(9, "2019-12-31", 2)]
    months = {month: (0, 1, 0.0, 0, None) for month in range(1, 13)}
    months |= {
        1: (1, 1, 1.0, 2, -0.5),
        2: (0, 1, 2 / 3, 0, None),
        3: (0, 1, 1 / 3, 0, None),
    }
    months |= dict.fromkeys((11, 12), (0, 1, 0.0, 1, -1.0))
    expected = Counter((1, month, *metrics) for month, metrics in months.items())
    assert result(trends.monthly_hiring_trend, hired_employees=rows) == expected


def test_parses_only_valid_timestamps_in_exact_format(result):
    valid = {
        "2020-02-29T23:59:59": 1,
        "2021-03-14T02:30:00": 1,
        "0001-04-01T00:00:00": 2,
    }
    malformed = [
        "",
        "2021-02-29T00:00:00Z",
        "2021-01-01T24:00:00Z",
        "2021-01-01T00:00:00Z\n",
    ]
    expected = [
        (1, f"{t}Z", "ok", at(t), at(t).year, quarter) for t, quarter in valid.items()
    ]
    expected += [(1, text, "malformed", None, None, None) for text in malformed]
    expected += [(1, None, "missing", None, None, None)] * 2
    rows = [(1, "Ana", row[1], 1, 1) for row in expected]
    assert result(quality.parse_hire_dates, hired_employees=rows) == Counter(expected)


def test_repairs_only_unambiguous_dates(result):
    repairs = {
        "2021-06-14": "2021-06-14T00:00:00Z",
        "\t2021-06-14t08:15:00.999z\r\n": "2021-06-14T08:15:00Z",
        "2022-01-01 05:00:00+14:00": "2021-12-31T15:00:00Z",
        "2021-06-14T23:45:00-00:30": "2021-06-15T00:15:00Z",
        "2021-06-14T08:15:00+14:01": None,
        "0001-01-01T00:00:00+01:00": None,
        "2021-02-30": None,
        "02/03/2021": None,
    }
    rows = [
        (1, "Ana", text, 1, 1)
        for text in [*repairs, *repairs, None, "2021-06-14T08:15:00Z"]
    ]
    expected = Counter((1, *pair) for pair in repairs.items())
    assert result(quality.repair_hire_dates, hired_employees=rows) == expected


def test_snapshot_changes_compare_distinct_rows_per_id(result):
    snapshots = {
        MARCH: [hire(1), hire(2), hire(3)],
        JUNE: [hire(1), hire(1), hire(3), hire(3, name="ANA")],
        SEPTEMBER: [hire(1), hire(2), hire(3, name="ANA"), hire(3)],
    }
    assert result(history.snapshot_changes, hire_snapshots=kept(snapshots)) == {
        (JUNE, 2, MARCH, "removed", 1, 0): 1,
        (JUNE, 3, MARCH, "changed", 1, 2): 1,
        (SEPTEMBER, 2, JUNE, "added", 0, 1): 1,
    }


def test_hire_is_late_if_missing_from_snapshot_on_hire_date(result):
    snapshots = {
        MARCH: [hire(1, "2020-01-01")],
        JUNE: [hire(2, "2021-03-31T23:59:59"), hire(3, "2021-04-01"), hire(4)],
        SEPTEMBER: [
            hire(3, "2020-01-01"),
            hire(5, "2021-03-30"),
            hire(5, "2021-09-01"),
        ],
    }
    assert result(history.late_reported_hires, hire_snapshots=kept(snapshots)) == {
        (2, JUNE, MARCH, 1, 91): 1,
        (5, SEPTEMBER, date(2021, 3, 30), 2, 184): 1,
    }


def test_department_transfers_are_consistent_with_headcount_flow(result):
    rosters = {
        MARCH: [(1, 1), (2, 1), (3, 1), (4, 1), (5, None)],
        JUNE: [(1, 2), (2, 2), (2, None), (3, 1), (3, 2), (5, 2), (6, 2)],
    }
    rows = kept(
        {
            day: [hire(n, None, dept) for n, dept in pairs]
            for day, pairs in rosters.items()
        }
    )
    assert result(history.department_transfers, hire_snapshots=rows) == {
        (JUNE, 1, 2, 2): 1
    }
    assert result(history.headcount_flow, hire_snapshots=rows) == {
        (JUNE, 1, 4, 0, 0, 2, 1, 1): 1,
        (JUNE, 2, 0, 1, 4, 0, 0, 5): 1,
        (JUNE, None, 1, 0, 1, 1, 0, 1): 1,
    }


def test_historical_reports_use_point_in_time_lookups_and_show_restatements(result):
    q1 = hire(1, "2021-01-05")
    q2 = hire(2, "2021-05-05")
    september_hires = [q1, q2, hire(3, "2021-06-30"), hire(4, "2021-07-01")]
    tables = {
        "hire_snapshots": kept(
            {MARCH: [q1], JUNE: [q1, q2], SEPTEMBER: september_hires}
        ),
        "department_snapshots": [(1, "Sales", JUNE), (1, "Future", date(2022, 1, 1))],
        "job_snapshots": [(1, "Clerk", MARCH), (2, "Other", JUNE)],
    }
    assert result(history.report_per_snapshot, **tables) == {
        (JUNE, "Sales", None, 1, 1, 0, 0): 1,
        (SEPTEMBER, "Sales", None, 1, 2, 1, 0): 1,
    }
    assert result(history.report_restatements, **tables) == {
        (JUNE, MARCH, "Sales", None, 1, 0, 1): 1,
        (SEPTEMBER, JUNE, "Sales", None, 2, 1, 2): 1,
    }


def test_verification_counts_duplicates_but_at_risk_rows_are_deduplicated(result):
    live = [hire(1), hire(1), hire(2)]
    old = [hire(1), hire(2, name="Bo"), hire(3), hire(3), hire(4)]
    rows = kept({MARCH: old, JUNE: [hire(4)], SEPTEMBER: live})
    assert result(
        history.verify_snapshots, hired_employees=live, hire_snapshots=rows
    ) == {
        ("hired_employees", MARCH, 1, 2, 4, False): 1,
        ("hired_employees", JUNE, 0, 3, 1, False): 1,
        ("hired_employees", SEPTEMBER, 3, 0, 0, True): 1,
    }
    at_risk = result(
        history.snapshots_at_stake, hired_employees=live, hire_snapshots=rows
    )
    assert at_risk == Counter([(MARCH, 5, 2, 1), (JUNE, 1, 0, 0), (SEPTEMBER, 3, 0, 0)])


def test_lookup_conflicts_are_non_transitive_and_use_exact_matching(result):
    names = [
        (1, "A"),
        (2, "A"),
        (2, ""),
        (3, ""),
        (4, "a"),
        (5, None),
        (5, None),
        (6, None),
    ]
    actual = result(
        quality.lookup_conflicts, departments=names, hired_employees=[hire(1)] * 2
    )
    expected = [(1, 1, 1, 1, 2), (2, 2, 2, 2, 0), (3, 1, 1, 1, 0), (5, 2, 0, 0, 0)]
    assert actual == Counter(("departments", *metrics) for metrics in expected)


def test_preview_counts_ids_from_valid_records_in_latest_upload(result):
    live = [(1, "same"), (1, "same"), (2, "old"), (3, "lost"), (4, None)]
    uploads = build_uploaded_rows(
        {MARCH: ["9,x"], JUNE: ["01,same", "2,new", "3,a,b", '4,""', "5,added"]}
    )
    preview = result(loading.upload_preview, jobs=live, job_uploads=uploads)
    assert preview == {("jobs", JUNE, 1, 1, 2, 1): 1}


def test_unparseable_upload_is_reported_without_affecting_drift(result):
    lines = ["1,a,2021-01-01T00:00:00Z,1,1", "2,b,,,1"]
    december = date(2021, 12, 31)
    uploads = build_uploaded_rows(
        {MARCH: lines, JUNE: ["id;name"], SEPTEMBER: lines * 2, december: lines[:1]}
    )
    assert result(loading.upload_drift, hire_uploads=uploads) == {
        (MARCH, 2, 0.5, 0.5, None): 1,
        (JUNE, 0, None, None, None): 1,
        (SEPTEMBER, 4, 0.5, 0.5, 0.0): 1,
        (december, 1, 0.0, 0.0, 0.5): 1,
    }


def test_hiring_star_uses_department_name_as_of_hire_date(result):
    names = [
        (1, "Old", MARCH),
        (1, "Other", MARCH),
        (1, None, JUNE),
        (1, "New", SEPTEMBER),
    ]
    times = {1: "2019-01-01", 2: "2021-09-29T23:59:59", 3: "2021-09-30", 4: None}
    rows = [hire(*pair) for pair in times.items()] * 2
    versions = [("Old", MARCH)] * 2 + [("New", SEPTEMBER)] * 2
    star = result(
        history.build_hiring_star, hired_employees=rows, department_snapshots=names
    )
    assert star == Counter(
        (id_, time and at(time), 1, 1, *version, None, None)
        for (id_, time), version in zip(times.items(), versions)
    )


def test_empty_clusters_are_reseeded_from_farthest_points(spark):
    df = spark.sql(
        "SELECT array(double(x)) AS profile FROM VALUES 0, 1, 10, 11, 30 AS t(x)"
    )
    df = df.withColumn("features", array_to_vector("profile"))
    clustered_df = refine_clusters(
        df, [np.array([x]) for x in (0.0, 500.0, 900.0)], wanted=3
    )
    assert sorted(row.squared for row in clustered_df.collect()) == [
        0,
        0.25,
        0.25,
        0.25,
        0.25,
    ]
