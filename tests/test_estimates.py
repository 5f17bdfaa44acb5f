"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from musterbook.plans.estimates import (
    estimate_distinct_employees,
    employee_sketches,
    estimate_snapshot_overlaps,
)
from musterbook.queries import estimates
from musterbook.queries.sql_parts import WITH_ENTRIES
from musterbook.workflows.summaries import store_snapshot_sketches
from tests import samples
from tests.comparing import fetch_sql_rows

MON, TUE = date(2023, 1, 2), date(2023, 1, 3)


def make_sequential_hires(spark, start, end):
    columns = ("string(NULL) AS name", "'2021-01-01T00:00:00Z' AS datetime")
    foreign_keys = ("id % 3 AS department_id", "1L AS job_id")
    return spark.range(start, end).selectExpr("id", *columns, *foreign_keys)


def test_distinct_employee_estimates_are_within_five_percent(spark, any_data):
    exact = defaultdict(set)
    for id_, hire_time, department in fetch_sql_rows(
        f"{WITH_ENTRIES} FROM department_hires", any_data
    ):
        exact["detail", department, hire_time.year].add(id_)
        exact["department", department, None].add(id_)
        exact["year", None, hire_time.year].add(id_)
        exact["all", None, None].add(id_)
    rows = estimates.approx_distinct_employees(spark, any_data).collect()
    assert len(rows) == len(exact) and {row[:3] for row in rows} == set(exact)
    for row in rows:
        assert row.employees == pytest.approx(len(exact[row[:3]]), rel=0.05, abs=2)


def test_employee_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sketches = employee_sketches(make_sequential_hires(spark, 0, 900_000))
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 20_000
    total = estimate_distinct_employees(sketches).filter("total_level = 'all'").first()
    assert total.employees == pytest.approx(900_000, rel=0.05)


def test_quantiles_are_observed_hire_times_within_one_percent_rank_error(
    spark, any_data
):
    statement = f"{WITH_ENTRIES} SELECT department_id, list_sort(list(hire_date)) "
    times_by_department = dict(
        fetch_sql_rows(statement + "FROM department_hires GROUP BY ALL", any_data)
    )
    result = estimates.approx_hire_time_quantiles(spark, any_data).toArrow().to_pylist()
    quantiles = {(row["department_id"], row["percentile"]): row for row in result}
    assert len(result) == 5 * len(times_by_department)
    for department, sorted_times in times_by_department.items():
        rows, n = [quantiles[department, p] for p in (10, 25, 50, 75, 90)], len(
            sorted_times
        )
        assert [row["hire_date"] for row in rows] == sorted(
            row["hire_date"] for row in rows
        )
        for row in rows:
            hire_time, target_rank = row["hire_date"], n * row["percentile"] / 100
            ranks = range(
                bisect_left(sorted_times, hire_time) + 1,
                bisect_right(sorted_times, hire_time) + 1,
            )
            assert row["hires"] == n
            assert any(abs(rank - target_rank) <= n / 100 + 1 for rank in ranks)


def test_snapshot_overlaps_approximate_jaccard_similarity(spark, any_data):
    snapshots = defaultdict(set)
    for *row, day in fetch_sql_rows("FROM hire_snapshots", any_data):
        snapshots[day].add(tuple(row))
    rows = sorted(estimates.approx_snapshot_overlap(spark, any_data).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(snapshots), 2))
    for a, b, overlap in rows:
        exact = len(snapshots[a] & snapshots[b]) / len(snapshots[a] | snapshots[b])
        assert overlap == pytest.approx(exact, abs=0.03)


def test_new_snapshot_is_compared_using_only_stored_sketches(spark, workspace):
    for day, start in ((MON, 0), (TUE, 100_000), (TUE, 100_000)):
        snapshot_df = make_sequential_hires(spark, start, start + 300_000).withColumn(
            "snapshot_date", lit(day)
        )
        sketches = store_snapshot_sketches(workspace, snapshot_df)
    assert estimate_snapshot_overlaps(sketches).collect() == [
        (MON, TUE, pytest.approx(0.5, abs=0.03))
    ]


def test_sketch_is_recomputed_when_snapshot_is_replaced(spark, workspace):
    overlaps = []
    for second_id in (2, 1):
        rows = [(1, "x", None, 5, None, MON), (second_id, "x", None, 5, None, TUE)]
        snapshots = samples.make_df(spark, "hire_snapshots", rows)
        sketches = store_snapshot_sketches(
            workspace, snapshots, {MON: "1", TUE: str(second_id)}
        )
        overlaps += estimate_snapshot_overlaps(sketches).collect()
    assert overlaps == [(MON, TUE, 0), (MON, TUE, 1)]


def test_rows_differing_only_in_null_position_do_not_overlap(spark, workspace):
    rows = [(1, "x", None, 5, None, MON), (1, None, "x", None, 5, TUE)]
    sketches = store_snapshot_sketches(
        workspace, samples.make_df(spark, "hire_snapshots", rows)
    )
    assert estimate_snapshot_overlaps(sketches).first().overlap == 0
