"""Tests for duplicate hire detection and job title standardization. Misspellings are synthetic."""

from datetime import date

import pytest

from musterbook.plans.identity import find_duplicate_hires
from musterbook.plans.titles import build_title_mapping
from musterbook.queries import matching
from musterbook.queries import sql_parts as sql
from musterbook.sources.dataset import open_dataset
from tests import samples
from tests.comparing import assert_matches_sql, row_multiset, connect

OLD, NEWER = date(2021, 9, 30), date(2021, 12, 31)

# (job id, title, expected standard title, mapping reason)
CURRENT_TITLES = [
    (1, "Dock Inspector I", "Dock Inspector I", "standard"),
    (2, "Dock Inspector II", "Dock Inspector II", "standard"),
    (3, "Dock Inspector III", "Dock Inspector III", "standard"),
    (4, "DOCK INSPECTOR I", "Dock Inspector I", "respelt"),
    (
        5,
        " Dóck  Inspecto\N{COMBINING ACUTE ACCENT}r II 🌱",
        "Dock Inspector II",
        "respelt",
    ),
    (6, "Dock Insppector III", "Dock Inspector III", "misspelt"),
    (7, "Dock Insepctor I", "Dock Inspector I", "misspelt"),
    (8, "Dock Inspector II (interim)", "Dock Inspector II", "qualified"),
    (3, "Dock Inspector III Group", "Dock Inspector III", "qualified"),
    (9, "Lock Inspector I", "Lock Inspector I", "standard"),
    (9, "Site Clerk", "Site Clerk", "standard"),
    (10, "Site Clerk Lead", "Site Clerk Lead", "standard"),
    (11, "People Partner", "People Partner", "standard"),
    (12, "C# Developer", "C# Developer", "standard"),
    (13, "C++ Developer", "C++ Developer", "standard"),
    (14, "", "", "standard"),
]
RETIRED_TITLES = [
    (11, "Personnel Officer", "People Partner", "renamed"),
    (9, "Site Clerk Team", "Site Clerk", "qualified"),
]


def test_title_mapping_merges_variants_but_not_distinct_jobs(spark):
    jobs = [row[:2] for row in CURRENT_TITLES] + [(1, "Dock Inspector I"), (15, None)]
    snapshots = [(*row[:2], OLD) for row in RETIRED_TITLES] + [
        (*row, NEWER) for row in jobs
    ]
    hires = [(id_, "", None, 1, 4) for id_ in (1, 2, 2)]
    titles = build_title_mapping(
        samples.hires(spark, hires),
        samples.make_df(spark, "jobs", jobs),
        samples.make_df(spark, "job_snapshots", snapshots),
    )
    expected = [
        (*row, row in CURRENT_TITLES, 3 if row[0] == 4 else 0)
        for row in CURRENT_TITLES + RETIRED_TITLES
    ]
    assert sorted(titles.collect()) == sorted(expected)


def test_shared_former_title_or_prefix_does_not_merge_distinct_jobs(spark, tmp_path):
    names = ["Data Analyst I", "Data Analyst II", "Engineer", "Engineer (Civil)"]
    names += ["Engineer (Software)", "Clerk", "Clerk (II)"]
    retired = [
        (0, "Data Analyst", OLD),
        (1, "Data Analyst", OLD),
        (1, "Data Analyst III", OLD),
    ]
    tables = {
        "jobs": list(enumerate(names)),
        "job_snapshots": retired,
        "departments": [(1, "Sales")],
        "hired_employees": [
            (n, "", "2021-01-05T00:00:00Z", 1, n) for n in range(len(names))
        ],
    }
    data = samples.write_dataset(tmp_path, tables)
    titles = matching.standardize_job_titles(spark, data).select(
        "job_id", "job", "standard_job"
    )
    remapped = [(0, "Data Analyst", names[0]), (1, "Data Analyst", names[1])]
    unchanged = [
        (n, name, name) for n, name in [*enumerate(names), (1, "Data Analyst III")]
    ]
    assert sorted(titles.collect()) == sorted(remapped + unchanged)
    report = matching.new_hires_qtr_standard_titles(spark, data)
    assert row_multiset(report.select("job", "Q1")) == {(name, 1): 1 for name in names}


def test_deduplicates_name_variants_without_linking_on_placeholder_id(spark, tmp_path):
    q1_time = "2021-01-05T00:00:00Z"
    q2_time = "2021-04-05T00:00:00Z"
    transitive_matches = [
        (1, "Ana Bel"),
        (2, "Ana Bel"),
        (2, "ANA BEL"),
        (3, "ANA BEL"),
    ]
    placeholder_cases = [(0, "Bo"), (4, "Bo"), (0, "Cy"), (5, "Cy"), (0, "Di")]
    rows = [(*person, q1_time, 1, 1) for person in transitive_matches] + [
        (*person, q2_time, 1, 1) for person in placeholder_cases
    ]
    data = samples.write_dataset(
        tmp_path, {"hired_employees": rows, "departments": [(1, "Sales")]}
    )
    assert matching.new_hires_qtr_by_person(spark, data).collect() == [
        ("Sales", None, 1, 3, 0, 0)
    ]


def test_standard_title_report_matches_sql_on_mapped_job_lookup(spark, any_data):
    titles = matching.standardize_job_titles(spark, any_data).toArrow()
    with connect(any_data) as connection:
        connection.register("titles", titles)
        known_titles = connection.sql(
            "FROM (SELECT id, job FROM jobs UNION SELECT id, job FROM job_snapshots) "
            "WHERE job IS NOT NULL"
        ).fetchall()
        assert sorted(
            connection.sql("SELECT job_id, job FROM titles").fetchall()
        ) == sorted(known_titles)
        expected = connection.sql(f"""
            WITH hire_rows AS (FROM hired_employees), department_rows AS (FROM departments),
            job_rows AS (SELECT id, standard_job AS job
                         FROM jobs LEFT JOIN titles ON id = job_id AND jobs.job = titles.job),
            {sql.ENTRIES_CTES} {sql.QUARTERLY_REPORT}""").fetchall()
    report = matching.new_hires_qtr_standard_titles(spark, any_data)
    assert row_multiset(report) == dict.fromkeys(expected, 1)


def test_finds_all_duplicate_pairs_when_many_ids_share_a_placeholder_name(
    spark, tmp_path
):
    names = ["N/A", "N/A", "n/a", "unknown"]
    rows = [
        (id_ % 590, names[id_ % 4], "1970-01-01T00:00:00Z", 1, None)
        for id_ in range(600)
    ]
    data = samples.write_dataset(tmp_path, {"hired_employees": rows})
    duplicates_df = matching.likely_duplicate_hires(spark, data)
    assert_matches_sql(duplicates_df, matching.LIKELY_DUPLICATE_HIRES_SQL, data)


@pytest.mark.parametrize("direct_rows", [0, 4])
def test_duplicates_are_independent_of_block_size_threshold(
    spark, awkward_data, direct_rows
):
    duplicates_df = find_duplicate_hires(
        open_dataset(spark, awkward_data).hires, direct_rows=direct_rows
    )
    assert_matches_sql(duplicates_df, matching.LIKELY_DUPLICATE_HIRES_SQL, awkward_data)
