"""Queries over the retained snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from musterbook.operators.frames import union_all
from musterbook.plans import history
from musterbook.plans.entries import REPORT_YEAR
from musterbook.queries import sql_parts as sql
from musterbook.sources.dataset import Dataset, open_dataset
from musterbook.sources.schema import DEPARTMENTS, HIRES, JOBS, OBJECTS
from musterbook.workflows.history import update_history
from musterbook.workflows.star import read_star_schema, rebuild_star_schema


def _read_hire_snapshots(data: Dataset) -> tuple[DataFrame, list[date]]:
    return data.snapshots(HIRES), data.snapshot_dates(HIRES)


def verify_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each retained snapshot with its live landing table, row by row."""
    data = open_dataset(spark, data_dir)
    return union_all(
        history.compare_with_live(
            data.landing(object_name), data.snapshots(object_name)
        ).select(lit(object_name).alias("object_name"), "*")
        for object_name in OBJECTS
    )


VERIFY_SNAPSHOTS_SQL = f"""
WITH {sql.CELLS_CTES},
totals AS (
    SELECT object_name, snapshot_date, sum(n)::BIGINT AS kept_rows,
           sum(least(n, coalesce(m, 0)))::BIGINT AS matching_rows
    FROM (SELECT *, count(*) AS n FROM kept GROUP BY ALL)
    LEFT JOIN (SELECT *, count(*) AS m FROM live GROUP BY ALL) USING (object_name, cells)
    GROUP BY ALL),
compared AS (
    SELECT object_name, snapshot_date, matching_rows,
           (SELECT count(*) FROM live WHERE object_name = t.object_name) - matching_rows
               AS only_live,
           kept_rows - matching_rows AS only_snapshot
    FROM totals t)
SELECT *, only_live = 0 AND only_snapshot = 0 AS identical FROM compared"""


def snapshots_at_stake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and employees that would be permanently lost by deleting each snapshot."""
    data = open_dataset(spark, data_dir)
    return history.count_snapshot_exclusive_rows(data.hires, data.snapshots(HIRES))


SNAPSHOTS_AT_STAKE_SQL = """
WITH held AS (
    SELECT snapshot_date, id, (id, name, datetime, department_id, job_id) AS version
    FROM (FROM hire_snapshots UNION ALL BY NAME FROM hired_employees)),
judged AS (
    SELECT *, count(DISTINCT [snapshot_date]) OVER (PARTITION BY version) AS row_holders,
           count(DISTINCT [snapshot_date]) OVER (PARTITION BY id) AS id_holders
    FROM held)
SELECT snapshot_date, count(*) AS row_count,
       count(DISTINCT version) FILTER (row_holders = 1) AS sole_rows,
       count(DISTINCT id) FILTER (id_holders = 1) AS sole_ids
FROM judged WHERE snapshot_date IS NOT NULL GROUP BY ALL"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of the employees added, removed or changed in each hire snapshot."""
    return history.build_change_feed(
        *_read_hire_snapshots(open_dataset(spark, data_dir))
    )


SNAPSHOT_CHANGES_SQL = f"""
WITH {sql.SNAPSHOT_DATES_CTES},
states AS (
    SELECT snapshot_date, id,
           list_sort(list(DISTINCT (id, name, datetime, department_id, job_id))) AS state
    FROM hire_snapshots GROUP BY snapshot_date, id),
earlier AS (
    SELECT next_date AS snapshot_date, id, state AS old
    FROM states JOIN dates USING (snapshot_date))
SELECT snapshot_date, id, previous_date,
       CASE WHEN old IS NULL THEN 'added' WHEN state IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       coalesce(len(old), 0) AS versions_before, coalesce(len(state), 0) AS versions_after
FROM (SELECT * FROM states FULL JOIN earlier USING (snapshot_date, id))
JOIN dates USING (snapshot_date)
WHERE previous_date IS NOT NULL AND state IS DISTINCT FROM old"""


def hire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 hire history: each row version with its validity period."""
    data = open_dataset(spark, data_dir)
    return update_history(data.trial_workspace(), *_read_hire_snapshots(data))


HIRE_HISTORY_SQL = f"""
WITH {sql.SNAPSHOT_DATES_CTES},
runs AS (
    SELECT *, position - row_number() OVER (
        PARTITION BY id, name, datetime, department_id, job_id ORDER BY position) AS run
    FROM (SELECT DISTINCT * FROM hire_snapshots) JOIN dates USING (snapshot_date))
SELECT id, name, datetime, department_id, job_id,
       min(snapshot_date) AS valid_from, arg_max_null(next_date, position) AS valid_to
FROM runs GROUP BY id, name, datetime, department_id, job_id, run"""


def report_per_snapshot(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """The quarterly report as it stood at each backup, with the names of that time."""
    snapshots = map(open_dataset(spark, data_dir).snapshots, (HIRES, DEPARTMENTS, JOBS))
    return history.build_snapshot_quarterly_reports(*snapshots, year)


REPORT_PER_SNAPSHOT_SQL = f"""
WITH parsed AS (
    SELECT *, {sql.HIRE_TIME_EXPR} AS hire_date,
           (SELECT max(snapshot_date) FROM department_snapshots s
            WHERE s.snapshot_date <= h.snapshot_date) AS departments_of,
           (SELECT max(snapshot_date) FROM job_snapshots s
            WHERE s.snapshot_date <= h.snapshot_date) AS jobs_of
    FROM hire_snapshots h),
entries AS (
    SELECT DISTINCT h.snapshot_date, h.id, name, hire_date, department, job
    FROM parsed h
    JOIN department_snapshots d ON d.id = department_id AND d.snapshot_date = departments_of
    LEFT JOIN job_snapshots j ON j.id = job_id AND j.snapshot_date = jobs_of
    WHERE department IS NOT NULL AND year(hire_date) = 2021)
SELECT snapshot_date, department, job, {sql.QUARTER_COUNTS} FROM entries GROUP BY ALL"""


def report_restatements(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find hire counts for closed quarters that changed between consecutive snapshots.

    Late-arriving hires, corrections and renamed lookups can alter previously published counts.
    """
    dates = open_dataset(spark, data_dir).snapshot_dates(HIRES)
    return history.find_restatements(
        report_per_snapshot(spark, data_dir, year), dates, year
    )


REPORT_RESTATEMENTS_SQL = f"""
WITH {sql.SNAPSHOT_DATES_CTES},
figures AS (
    SELECT snapshot_date, next_date, (department, job) AS line, department, job,
           unnest([1, 2, 3, 4])::BIGINT AS hire_quarter, unnest([Q1, Q2, Q3, Q4]) AS hires
    FROM ({REPORT_PER_SNAPSHOT_SQL}) JOIN dates USING (snapshot_date)),
compared AS (
    SELECT coalesce(b.snapshot_date, a.next_date) AS snapshot_date,
           coalesce(b.department, a.department) AS department, coalesce(b.job, a.job) AS job,
           coalesce(b.hire_quarter, a.hire_quarter) AS hire_quarter,
           coalesce(a.hires, 0) AS hires_before, coalesce(b.hires, 0) AS hires_after
    FROM figures a FULL JOIN figures b
      ON a.next_date = b.snapshot_date AND a.line = b.line AND a.hire_quarter = b.hire_quarter)
SELECT snapshot_date, previous_date, department, job, hire_quarter, hires_before, hires_after
FROM compared JOIN dates USING (snapshot_date)
WHERE hires_before <> hires_after
  AND previous_date >= last_day(make_date(2021, hire_quarter * 3, 1))"""


def late_reported_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who first appeared only after a snapshot that should have included them."""
    return history.find_late_arrivals(
        *_read_hire_snapshots(open_dataset(spark, data_dir))
    )


LATE_REPORTED_HIRES_SQL = f"""
WITH {sql.SNAPSHOT_DATES_CTES},
firsts AS (
    SELECT id, snapshot_date AS first_seen, min({sql.HIRE_TIME_EXPR})::DATE AS hire_day
    FROM hire_snapshots GROUP BY id, snapshot_date
    QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY id))
SELECT id, first_seen, hire_day, count(*) AS snapshots_missed, first_seen - hire_day AS days_late
FROM firsts JOIN dates ON snapshot_date >= hire_day AND snapshot_date < first_seen GROUP BY ALL"""


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the employees who changed department between consecutive snapshots."""
    return history.count_transfers(*_read_hire_snapshots(open_dataset(spark, data_dir)))


DEPARTMENT_TRANSFERS_SQL = f"""
WITH {sql.SNAPSHOT_DATES_CTES},
placed AS (
    SELECT id, snapshot_date, previous_date, min(department_id) AS department_id
    FROM hire_snapshots JOIN dates USING (snapshot_date)
    GROUP BY ALL HAVING count(DISTINCT hire_snapshots.department_id) = 1)
SELECT b.snapshot_date, a.department_id AS from_department_id, b.department_id AS to_department_id,
       count(*) AS employees
FROM placed a JOIN placed b ON a.id = b.id AND a.snapshot_date = b.previous_date
WHERE a.department_id <> b.department_id GROUP BY ALL"""


def headcount_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount per department and snapshot, with joiners, transfers and departures."""
    return history.compute_headcount_movements(
        *_read_hire_snapshots(open_dataset(spark, data_dir))
    )


HEADCOUNT_FLOW_SQL = f"""
WITH {sql.SNAPSHOT_DATES_CTES},
members AS (SELECT DISTINCT snapshot_date, id, department_id FROM hire_snapshots),
sides AS (
    SELECT snapshot_date AS reported, previous_date AS other_date, true AS closes, id, department_id
    FROM members JOIN dates USING (snapshot_date)
    UNION ALL
    SELECT next_date, next_date, false, id, department_id
    FROM members JOIN dates USING (snapshot_date)),
judged AS (
    SELECT *, EXISTS (FROM members m WHERE m.id = s.id AND snapshot_date = other_date) AS listed,
           EXISTS (FROM members m WHERE m.id = s.id AND snapshot_date = other_date
                   AND m.department_id IS NOT DISTINCT FROM s.department_id) AS stayed
    FROM sides s WHERE other_date IS NOT NULL)
SELECT reported AS snapshot_date, department_id, count(*) FILTER (NOT closes) AS opening,
       count(*) FILTER (closes AND NOT listed) AS joined,
       count(*) FILTER (closes AND listed AND NOT stayed) AS moved_in,
       count(*) FILTER (NOT closes AND listed AND NOT stayed) AS moved_out,
       count(*) FILTER (NOT closes AND NOT listed) AS departed, count(*) FILTER (closes) AS closing
FROM judged GROUP BY ALL"""


def build_hiring_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and return each hire with its dimension names as of the hire date."""
    data = open_dataset(spark, data_dir)
    workspace = data.trial_workspace()
    rebuild_star_schema(
        workspace, data.hires, data.snapshots(DEPARTMENTS), data.snapshots(JOBS)
    )
    return read_star_schema(workspace)


BUILD_HIRING_STAR_SQL = f"""
{sql.WITH_ENTRIES},
names AS (
    SELECT kind, id, snapshot_date AS since, min(name) AS name
    FROM (SELECT 'department' AS kind, id, department AS name, snapshot_date
          FROM department_snapshots
          UNION ALL SELECT 'job', id, job, snapshot_date FROM job_snapshots)
    WHERE name IS NOT NULL GROUP BY ALL),
versions AS (
    SELECT *, if(lag(name) OVER in_order IS NULL, DATE '0001-01-01', since) AS first_day
    FROM names WINDOW in_order AS (PARTITION BY kind, id ORDER BY since)
    QUALIFY name IS DISTINCT FROM lag(name) OVER in_order),
facts AS (
    SELECT DISTINCT id, hire_date, department_id, job_id,
           coalesce(hire_date::DATE, DATE '9999-12-31') AS hire_day
    FROM parsed)
SELECT facts.* EXCLUDE (hire_day), d.name AS department, d.since AS department_since,
       j.name AS job, j.since AS job_since
FROM facts
ASOF LEFT JOIN (FROM versions WHERE kind = 'department') d
    ON department_id = d.id AND hire_day >= d.first_day
ASOF LEFT JOIN (FROM versions WHERE kind = 'job') j ON job_id = j.id AND hire_day >= j.first_day"""
