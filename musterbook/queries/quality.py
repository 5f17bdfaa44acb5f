"""Data quality checks for the landing tables."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans import quality
from musterbook.plans.entries import REPORT_YEAR
from musterbook.queries import sql_parts as sql
from musterbook.sources.dataset import open_dataset
from musterbook.sources.schema import DEPARTMENTS, HIRES, OBJECTS, object_schema
from musterbook.workflows.cleanup import repair_dates
from musterbook.workflows.transform import check_dates

_LOOKUPS_SQL = f"""
{sql.WITH_ENTRIES},
lookups AS (
    SELECT 'departments' AS lookup_name, id, department AS label FROM departments
    UNION ALL SELECT 'jobs', id, job FROM jobs),
pointers AS (
    SELECT 'departments' AS lookup_name, 'department_id' AS column_name, department_id AS ref_id, *
    FROM parsed
    UNION ALL SELECT 'jobs', 'job_id', job_id, * FROM parsed)"""


def parse_hire_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's hire time, year, quarter and parse status (ok, missing or malformed)."""
    return quality.classify_hire_dates(open_dataset(spark, data_dir).hires)


PARSE_HIRE_DATES_SQL = f"""
{sql.WITH_ENTRIES}
SELECT id, datetime,
       CASE WHEN hire_date IS NOT NULL THEN 'ok'
            WHEN datetime IS NULL THEN 'missing' ELSE 'malformed' END AS status,
       hire_date, year(hire_date) AS hire_year, quarter(hire_date) AS hire_quarter
FROM parsed"""


def strict_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed hire dates that fail a strict build; an empty result means it passes."""
    return check_dates(
        open_dataset(spark, data_dir).trial_workspace(HIRES, DEPARTMENTS)
    ).offenders


STRICT_DATE_CHECK_SQL = f"""
{sql.WITH_ENTRIES}
SELECT id, datetime, department_id, count(*) AS row_count FROM parsed
WHERE datetime IS NOT NULL AND hire_date IS NULL
  AND department_id IN (SELECT id FROM departments WHERE department IS NOT NULL)
GROUP BY ALL"""


def repair_hire_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed hire dates, normalized to the standard format where unambiguous."""
    return quality.suggest_date_repairs(open_dataset(spark, data_dir).hires)


REPAIR_HIRE_DATES_SQL = rf"""
{sql.WITH_ENTRIES},
pieces AS (
    SELECT DISTINCT id, datetime, regexp_extract(
        trim(datetime, E' \t\r\n'),
        '^(\d\d\d\d-\d\d-\d\d)(?:[Tt ](\d\d:\d\d:[0-5]\d)(?:\.\d+)?'
        || '(?:[Zz]|([+-])(\d\d):([0-5]\d))?)?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']) AS p
    FROM parsed WHERE datetime IS NOT NULL AND hire_date IS NULL),
moments AS (
    SELECT *, try_strptime(p.day || ' ' || coalesce(nullif(p.clock, ''), '00:00:00'),
                           '%Y-%m-%d %H:%M:%S') AS written,
           coalesce(try_cast(p.sign || p.hours AS INT) * 60
                    + try_cast(p.sign || p.minutes AS INT), 0) AS shift,
           written - to_minutes(shift) AS moment
    FROM pieces)
SELECT id, datetime,
       CASE WHEN abs(shift) <= 14 * 60 AND year(written) >= 1 AND year(moment) BETWEEN 1 AND 9999
            THEN strftime(moment, '%Y-%m-%dT%H:%M:%SZ') END AS repaired
FROM moments"""


def apply_date_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired dates to the hires table so the reports include those hires."""
    return repair_dates(open_dataset(spark, data_dir).trial_workspace(HIRES))


APPLY_DATE_REPAIRS_SQL = f"""
SELECT id, name, repaired AS datetime, department_id, job_id, h.datetime AS written_as
FROM hired_employees h JOIN ({REPAIR_HIRE_DATES_SQL}) USING (id, datetime)
WHERE repaired IS NOT NULL"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find department and job foreign keys that resolve to no name, with affected row counts."""
    data = open_dataset(spark, data_dir)
    return quality.find_orphan_references(data.hires, data.departments, data.jobs)


ORPHAN_REFERENCES_SQL = f"""
{_LOOKUPS_SQL},
judged AS (
    SELECT *, CASE
        WHEN ref_id IS NULL THEN 'null'
        WHEN NOT EXISTS (FROM lookups l WHERE l.lookup_name = p.lookup_name AND l.id = ref_id)
            THEN 'unknown'
        WHEN NOT EXISTS (FROM lookups l WHERE l.lookup_name = p.lookup_name AND l.id = ref_id
                         AND label IS NOT NULL) THEN 'unnamed' END AS problem
    FROM pointers p)
SELECT column_name, ref_id, problem, count(*) AS row_count, count(DISTINCT id) AS employee_count
FROM judged WHERE problem IS NOT NULL GROUP BY ALL"""


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup ids that are duplicated or share a name, with affected hire row counts."""
    data = open_dataset(spark, data_dir)
    return quality.find_ambiguous_lookup_ids(data.hires, data.departments, data.jobs)


LOOKUP_CONFLICTS_SQL = f"""
{_LOOKUPS_SQL},
ids AS (
    SELECT lookup_name, id, count(*) AS row_count, count(DISTINCT label) AS name_count
    FROM lookups GROUP BY ALL),
measured AS (
    SELECT *,
           (SELECT count(DISTINCT b.id) FROM lookups a JOIN lookups b USING (lookup_name, label)
            WHERE a.lookup_name = i.lookup_name AND a.id = i.id AND b.id <> i.id) AS other_ids,
           (SELECT count(*) FROM pointers p
            WHERE p.lookup_name = i.lookup_name AND ref_id = i.id) AS hire_rows
    FROM ids i)
SELECT * FROM measured WHERE row_count > 1 OR other_ids > 0"""


def conflicting_hire_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee ids with conflicting rows and list the columns that differ."""
    return quality.find_conflicting_ids(open_dataset(spark, data_dir).hires)


CONFLICTING_HIRE_IDS_SQL = """
SELECT id, count(*) AS row_count,
       count(DISTINCT (id, name, datetime, department_id, job_id)) AS versions,
       concat_ws(',', if(count(DISTINCT [name]) > 1, 'name', NULL),
                      if(count(DISTINCT [datetime]) > 1, 'datetime', NULL),
                      if(count(DISTINCT [department_id]) > 1, 'department_id', NULL),
                      if(count(DISTINCT [job_id]) > 1, 'job_id', NULL)) AS differing
FROM hired_employees GROUP BY id HAVING versions > 1"""


def report_row_accounting(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """How many landing rows reach the quarterly report, and why the others do not."""
    data = open_dataset(spark, data_dir)
    return quality.count_row_outcomes(data.hires, data.departments, year)


REPORT_ROW_ACCOUNTING_SQL = f"""
{sql.WITH_ENTRIES},
judged AS (
    SELECT id, CASE
        WHEN row_number() OVER (PARTITION BY id, name, datetime, department_id, job_id) > 1
            THEN 'repeat'
        WHEN department_id IS NULL THEN 'no_department'
        WHEN department_id NOT IN (SELECT id FROM departments) THEN 'unknown_department'
        WHEN department_id NOT IN (SELECT id FROM departments WHERE department IS NOT NULL)
            THEN 'unnamed_department'
        WHEN datetime IS NULL THEN 'no_date'
        WHEN hire_date IS NULL THEN 'bad_date'
        WHEN year(hire_date) <> 2021 THEN 'other_year'
        ELSE 'reported' END AS outcome
    FROM parsed)
SELECT outcome, count(id) AS row_count,
       count(id) / (SELECT nullif(count(*), 0) FROM judged) AS share
FROM (SELECT unnest({list(quality.OUTCOMES)}) AS outcome) LEFT JOIN judged USING (outcome)
GROUP BY outcome"""


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each landing table column: null count, distinct count, range and maximum length."""
    data = open_dataset(spark, data_dir)
    return quality.compute_column_profiles(
        {name: data.landing(name) for name in OBJECTS}
    )


LANDING_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS object_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           min({column})::TEXT AS min_value, max({column})::TEXT AS max_value,
           max(length({column}::TEXT)) AS max_length
    FROM {table}""" for table in OBJECTS for column in object_schema(table).names)


def idle_lookups(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find departments and jobs that the reports omit because they have no hires in ``year``."""
    data = open_dataset(spark, data_dir)
    return quality.find_unused_lookup_ids(data.hires, data.departments, data.jobs, year)


IDLE_LOOKUPS_SQL = f"""
{_LOOKUPS_SQL}
SELECT l.lookup_name, l.id,
       max(hire_date) FILTER (year(hire_date) < 2021) AS last_before,
       min(hire_date) FILTER (year(hire_date) > 2021) AS first_after,
       count(DISTINCT p.id) FILTER (hire_date IS NULL) AS undated_employees
FROM lookups l LEFT JOIN pointers p ON p.lookup_name = l.lookup_name AND p.ref_id = l.id
GROUP BY ALL HAVING count(*) FILTER (year(hire_date) = 2021) = 0"""
