"""Entity resolution and similarity queries for people, departments and job titles."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans import identity, job_mix, titles
from musterbook.plans.entries import REPORT_YEAR, filter_by_raw_year
from musterbook.plans.reports import hires_by_quarter
from musterbook.queries import sql_parts as sql
from musterbook.sources.dataset import open_dataset
from musterbook.sources.schema import JOBS

STANDARD_JOBS_TABLE = "rdz.rdz_standard_jobs"

# Label each of ``ids`` with the minimum id and size of its connected component over ``links``.
_GROUPS_SQL = """
reach(id, other) AS (
    SELECT id, id FROM ids UNION SELECT reach.id, b FROM reach JOIN links ON a = other),
groups AS (SELECT id, min(other) AS first_id, count(*) AS size FROM reach GROUP BY id)"""


def likely_duplicate_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id pairs that are likely duplicate hires, with the edit distance between their names."""
    return identity.find_duplicate_hires(open_dataset(spark, data_dir).hires)


# DuckDB's edit distance is byte-based, so each pair is first re-encoded as one byte per code point.
LIKELY_DUPLICATE_HIRES_SQL = f"""
{sql.WITH_ENTRIES},
named AS (
    SELECT DISTINCT id, hire_date, department_id, regexp_extract_all(name, '(?s).') AS letters
    FROM parsed WHERE trim(name, ' ') <> ''),
pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, a.letters AS x, b.letters AS y,
           list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM named a JOIN named b USING (hire_date, department_id) WHERE a.id < b.id)
SELECT id_a, id_b, min(edits) AS distance
FROM (SELECT id_a, id_b, levenshtein(
          array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
          array_to_string([chr(list_position(alphabet, c)) FOR c IN y], '')) AS edits
      FROM pairs)
WHERE edits <= 2 GROUP BY ALL"""


def link_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one person id to all employee ids transitively linked by duplicate records."""
    return identity.resolve_person_ids(open_dataset(spark, data_dir).hires)


LINK_PERSON_RECORDS_SQL = f"""
{sql.WITH_ENTRIES},
ids AS (SELECT DISTINCT id FROM hired_employees),
named AS (SELECT DISTINCT id, hire_date, name FROM parsed WHERE trim(name, ' ') <> ''),
links AS (SELECT x.id AS a, y.id AS b FROM named x JOIN named y USING (hire_date, name)),
{_GROUPS_SQL}
SELECT id, first_id AS person_id, size AS id_count FROM groups"""


def new_hires_qtr_by_person(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """The quarterly report in which a hire that was entered under several ids counts once.

    A hire is a person, a hire time, a department and a job, however the name is spelt. The many
    people under the placeholder id 0 are told apart by their names.
    """
    data = open_dataset(spark, data_dir)
    hires = identity.map_to_person_ids(
        filter_by_raw_year(data.hires, year, year), data.hires
    )
    return hires_by_quarter(hires, data.departments, data.jobs, year)


NEW_HIRES_QTR_BY_PERSON_SQL = f"""
WITH RECURSIVE entered AS (
    SELECT * REPLACE (if(id = 0, to_json([name, datetime])::TEXT, id::TEXT) AS id),
           {sql.HIRE_TIME_EXPR} AS hire_date
    FROM hired_employees),
ids AS (SELECT DISTINCT id FROM entered),
named AS (SELECT DISTINCT id, hire_date, name FROM entered WHERE trim(name, ' ') <> ''),
links AS (SELECT x.id AS a, y.id AS b FROM named x JOIN named y USING (hire_date, name)),
{_GROUPS_SQL},
hire_rows AS (
    SELECT first_id AS id, NULL AS name, datetime, department_id, job_id
    FROM entered JOIN groups USING (id)),
department_rows AS (SELECT * FROM departments),
job_rows AS (SELECT * FROM jobs),
{sql.ENTRIES_CTES}
{sql.QUARTERLY_REPORT}"""


def merge_department_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group department ids linked by shared names and count the employees in each group."""
    data = open_dataset(spark, data_dir)
    return identity.group_departments_by_name(data.hires, data.departments)


MERGE_DEPARTMENT_ALIASES_SQL = f"""
WITH RECURSIVE ids AS (SELECT DISTINCT id FROM departments),
named AS (
    SELECT id, translate(trim(department, ' '),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM departments WHERE name <> ''),
links AS (SELECT x.id AS a, y.id AS b FROM named x JOIN named y USING (name)),
{_GROUPS_SQL}
SELECT id AS department_id, first_id AS canonical_id, size AS group_size,
       (SELECT count(DISTINCT h.id) FROM hired_employees h JOIN reach ON other = h.department_id
        WHERE reach.id = groups.id) AS group_employees
FROM groups"""


def similar_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise cosine similarity of departments from their hire counts per job."""
    return job_mix.compute_department_similarities(open_dataset(spark, data_dir).hires)


SIMILAR_DEPARTMENTS_SQL = f"""
{sql.WITH_ENTRIES},
counts AS (
    SELECT department_id, job_id, count(*) AS n,
           sqrt(sum(count(*) * count(*)) OVER (PARTITION BY department_id)) AS length
    FROM job_hires GROUP BY department_id, job_id)
SELECT a.department_id AS department_a, b.department_id AS department_b, count(*) AS shared_jobs,
       sum(a.n * b.n) / max(a.length * b.length) AS similarity
FROM counts a JOIN counts b ON a.job_id = b.job_id AND a.department_id < b.department_id
GROUP BY ALL"""


def segment_departments(
    spark: SparkSession, data_dir: str, segments: int = 10
) -> DataFrame:
    """Cluster departments into segments with similar job mixes."""
    return job_mix.department_segments(open_dataset(spark, data_dir).hires, segments)


def standardize_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each current and historical job title to a standard title, with the match reason."""
    data = open_dataset(spark, data_dir)
    return titles.build_title_mapping(data.hires, data.jobs, data.snapshots(JOBS))


def new_hires_qtr_standard_titles(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """The quarterly report by standard job title, so that no job is split over several rows."""
    data = open_dataset(spark, data_dir)
    job_lookup = titles.apply_title_mapping(
        data.jobs, standardize_job_titles(spark, data_dir)
    )
    standard_jobs = (
        data.trial_workspace().table(STANDARD_JOBS_TABLE).replace(job_lookup)
    )
    return hires_by_quarter(data.hires, data.departments, standard_jobs, year)
