"""Tests for correctness and partition balance under data skew and executor loss."""

import hashlib
import random
from datetime import date, datetime, timedelta

import pytest

from musterbook.operators import skew
from musterbook.plans.reports import hires_by_quarter
from musterbook.queries import (
    backups,
    estimates,
    history,
    loading,
    matching,
    reports,
    streams,
    trends,
)
from musterbook.sources.dataset import open_dataset
from tests import samples
from tests.comparing import (
    assert_matches_sql,
    row_multiset,
    executed_plans,
    largest_partition_share,
    row_counts,
    session_settings,
)

ROW_COUNT = 60_000


def hire(number):
    """Build a hire row. A third share id 0; another third share a department and timestamp."""
    hired_at = datetime(2020, 6, 1) + timedelta(minutes=17 * number)
    name = hashlib.sha256(str(number).encode()).hexdigest()[:14]
    if number % 3 == 1:
        return (number, name, "2021-06-14T00:00:00Z", 1, 1)
    return (
        number if number % 3 else 0,
        name,
        f"{hired_at.isoformat()}Z",
        number % 40,
        number % 7,
    )


@pytest.fixture(scope="module")
def skewed_data(tmp_path_factory):
    """Write a skewed dataset where ids -1 and -2 duplicate a mass-hiring row, -2 with a typo."""
    _, name, *rest = hire(1)
    hires = [
        *map(hire, range(ROW_COUNT)),
        (-1, name, *rest),
        (-2, name[1:] + "x", *rest),
    ]
    day = date(2022, 12, 31)
    tables = {
        "hired_employees": hires,
        "departments": [(number, f"Department {number}") for number in range(40)],
        "hire_uploads": [(1, day, "a.csv", "1,Ana,,,"), (2, day, "a.csv", "-5,Bo,,,")],
        "hire_snapshots": [
            (*hire(number), day) for number in range(ROW_COUNT - 100, ROW_COUNT + 100)
        ],
    }
    return samples.write_dataset(tmp_path_factory.mktemp("skewed"), tables)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (trends.hiring_sequence, trends.HIRING_SEQUENCE_SQL),
        (trends.rehires, trends.REHIRES_SQL),
        (loading.upsert_uploads, loading.UPSERT_UPLOADS_SQL),
        (matching.link_person_records, matching.LINK_PERSON_RECORDS_SQL),
        (estimates.audit_sample, estimates.AUDIT_SAMPLE_SQL),
        (backups.restore_missing_rows, backups.RESTORE_MISSING_ROWS_SQL),
        (reports.incremental_report_refresh, reports.INCREMENTAL_REPORT_REFRESH_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql_with_hot_keys(
    spark, no_broadcast, skewed_data, query, statement
):
    assert_matches_sql(query(spark, skewed_data), statement, skewed_data)


@pytest.mark.parametrize(
    "query", [trends.hiring_sequence, trends.rehires, estimates.audit_sample]
)
@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_hot_keys_are_split_across_partitions(
    spark, skewed_data, query, broadcast_limit
):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert largest_partition_share(query(spark, skewed_data)) < 0.3


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (loading.upsert_uploads, loading.UPSERT_UPLOADS_SQL),
        (reports.base_hires_clustered, reports.BASE_HIRES_CLUSTERED_SQL),
        (matching.link_person_records, matching.LINK_PERSON_RECORDS_SQL),
        (streams.stream_weekly_hires, streams.STREAM_WEEKLY_HIRES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql_after_executor_loss(
    spark, lost_shuffles, skewed_data, query, statement
):
    assert_matches_sql(query(spark, skewed_data), statement, skewed_data)
    assert lost_shuffles


def test_duplicates_are_detected_within_mass_hiring(spark, no_broadcast, skewed_data):
    duplicates = matching.likely_duplicate_hires(spark, skewed_data)
    assert row_multiset(duplicates) == {(-2, -1, 2): 1, (-2, 1, 2): 1, (-1, 1, 0): 1}


def test_ids_with_skewed_name_are_repartitioned_before_replication(
    spark, no_broadcast, tmp_path, monkeypatch
):
    original_spread_by = skew.spread_by
    captured_dfs = []
    monkeypatch.setattr(
        skew,
        "spread_by",
        lambda *args: captured_dfs.append(original_spread_by(*args))
        or captured_dfs[-1],
    )
    rows = [(id_, "N/A", "1970-01-01T00:00:00Z", 1, None) for id_ in range(2000)]
    data_dir = samples.write_dataset(tmp_path, {"hired_employees": rows})
    matching.likely_duplicate_hires(spark, data_dir)
    assert (
        captured_dfs[0].count() == len(rows)
        and largest_partition_share(captured_dfs[0]) < 0.2
    )


def test_hiring_sequence_shuffles_each_row_once(spark, skewed_data):
    with (
        row_counts(spark, "Exchange", "shuffle records written") as records_written,
        row_counts(spark, "Exchange", "records read") as records_read,
    ):
        trends.hiring_sequence(spark, skewed_data).toArrow()
    assert ROW_COUNT < sum(records_written) < 1.3 * ROW_COUNT
    assert ROW_COUNT < sum(records_read) < 2.5 * ROW_COUNT


def test_hiring_sequence_aggregates_duplicates_before_shuffle(spark, tmp_path):
    rows = [*map(hire, range(1000)), *[hire(2)] * ROW_COUNT]
    data_dir = samples.write_dataset(tmp_path, {"hired_employees": rows})
    with row_counts(spark, "Exchange", "shuffle records written") as records_written:
        assert_matches_sql(
            trends.hiring_sequence(spark, data_dir),
            trends.HIRING_SEQUENCE_SQL,
            data_dir,
        )
    assert 0 < sum(records_written) < ROW_COUNT / 10


@pytest.mark.parametrize("partitions", [1, 8])
def test_hiring_sequence_is_exact_for_mass_hirings_90_days_apart(
    spark, tmp_path, partitions
):
    rng, rows = random.Random(0), []
    for _ in range(6000):
        seconds = rng.choice([0, 0, 0, -1, 1, rng.randrange(90 * 86_400)])
        hired_at = datetime(1970, 1, 1) + timedelta(
            90 * rng.choice([-300, -1, 0, 1, 3]), seconds
        )
        department = rng.choice([-1, 0, 2**30])
        rows.append(
            (rng.randrange(2000), "Ana", f"{hired_at.isoformat()}Z", department, 1)
        )
    data_dir = samples.write_dataset(tmp_path, {"hired_employees": rows + rows[::3]})
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_matches_sql(
            trends.hiring_sequence(spark, data_dir),
            trends.HIRING_SEQUENCE_SQL,
            data_dir,
        )


def test_upsert_scans_landing_table_twice(spark, no_broadcast, skewed_data):
    with executed_plans(spark) as plans:
        loading.upsert_uploads(spark, skewed_data)
    assert "".join(plans).count("hired_employees.parquet") == 2


def test_snapshots_at_stake_scans_rows_of_each_source_once(
    spark, no_broadcast, skewed_data
):
    with executed_plans(spark) as plans:
        history.snapshots_at_stake(spark, skewed_data).collect()
    scans = [
        line
        for line in "\n".join(plans).splitlines()
        if "ReadSchema: struct<id:" in line
    ]
    assert sorted("hire_snapshots.parquet" in scan for scan in scans) == [False, True]


def test_quarterly_report_uses_predicate_pushdown_and_no_python_udfs(
    spark, typical_data, capsys
):
    data = open_dataset(spark, typical_data)
    hires_by_quarter(data.hires, data.departments, data.jobs).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(datetime,2021-)" in plan
    assert plan.count("RLIKE") == 1
    assert not any(
        node in plan for node in ("Python", "Cartesian", "NestedLoop", "SortMergeJoin")
    )
