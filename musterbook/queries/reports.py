"""Queries for the reporting tables and related views of the hire data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from musterbook.plans import entries, reports
from musterbook.plans.entries import REPORT_YEAR
from musterbook.queries import sql_parts as sql
from musterbook.sources.dataset import Dataset, open_dataset
from musterbook.sources.schema import HIRES, OBJECTS
from musterbook.workflows import refresh, transform


def _build_and_read_model(
    data: Dataset, model: transform.Model, year: int, strict: bool
) -> DataFrame:
    workspace = data.trial_workspace(*model.sources)
    transform.build_models(workspace, [model], year=year, strict=strict)
    return workspace.table(model.table_name).read()


def new_hires_qtr(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, strict: bool = False
) -> DataFrame:
    """Build and return the table of quarterly hire counts per department and job for ``year``."""
    report = _build_and_read_model(
        open_dataset(spark, data_dir), transform.QUARTERLY_REPORT, year, strict
    )
    return report.orderBy("department", "job")


NEW_HIRES_QTR_SQL = f"{sql.WITH_ENTRIES} {sql.QUARTERLY_REPORT}"


def total_hires_above_mean(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, strict: bool = False
) -> DataFrame:
    """Build and return the table of departments whose all-time hires exceed those in ``year``."""
    report = _build_and_read_model(
        open_dataset(spark, data_dir), transform.DEPARTMENT_REPORT, year, strict
    )
    return report.orderBy(desc("total_hires"), "dept_id", "department")


TOTAL_HIRES_ABOVE_MEAN_SQL = f"{sql.WITH_ENTRIES} {sql.DEPARTMENT_REPORT}"


def run_models_by_tag(
    spark: SparkSession, data_dir: str, tag: str = "rdz", full_refresh: bool = True
) -> DataFrame:
    """Build the reporting tables tagged with ``tag`` and return a summary of each."""
    workspace = open_dataset(spark, data_dir).trial_workspace(*OBJECTS)
    models = transform.run_models(
        workspace, date.today(), tag, full_refresh=full_refresh
    )
    return transform.describe_models(workspace, models)


RUN_MODELS_BY_TAG_SQL = f"""
{sql.WITH_ENTRIES}
SELECT 'rdz_new_hires_qtr' AS model, 'rdz' AS target_schema, 'department,job' AS cluster_columns,
       count(*) AS row_count, coalesce(sum(Q1 + Q2 + Q3 + Q4), 0)::BIGINT AS hire_total
FROM ({sql.QUARTERLY_REPORT})
UNION ALL
SELECT 'rdz_total_hires_above_mean', 'rdz', 'department',
       count(*), coalesce(sum(total_hires), 0)::BIGINT
FROM ({sql.DEPARTMENT_REPORT})"""


def hires_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hire row with its department and job names, or null where none is found."""
    data = open_dataset(spark, data_dir)
    return entries.denormalize_hires(data.hires, data.departments, data.jobs)


HIRES_WITH_NAMES_SQL = """
SELECT h.id AS employee_id, name, datetime, department_id, department, job_id, job
FROM hired_employees h
LEFT JOIN departments d ON d.id = h.department_id
LEFT JOIN jobs j ON j.id = h.job_id"""


def base_hires_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned, denormalized hires for all years, clustered by department and job."""
    return refresh.rebuild_base_hires(
        open_dataset(spark, data_dir).trial_workspace(*OBJECTS)
    )


BASE_HIRES_CLUSTERED_SQL = f"""
{sql.WITH_ENTRIES} SELECT id AS employee_id, name, hire_date, department, job FROM job_entries"""


def incremental_report_refresh(
    spark: SparkSession, data_dir: str, snapshot_date: date = date(2022, 12, 31)
) -> DataFrame:
    """Append a snapshot to the hires, refresh the stored report and return the changed groups."""
    data = open_dataset(spark, data_dir)
    snapshot = data.snapshots(HIRES).filter(col("snapshot_date") == snapshot_date)
    incoming_hires = snapshot.drop("snapshot_date")
    workspace = data.trial_workspace(*OBJECTS)
    return refresh.append_and_refresh(
        workspace, incoming_hires, f"snapshot {snapshot_date}"
    )


INCREMENTAL_REPORT_REFRESH_SQL = f"""
WITH earlier AS ({NEW_HIRES_QTR_SQL}),
hire_rows AS (
    SELECT * FROM hired_employees UNION ALL
    SELECT * EXCLUDE (snapshot_date) FROM hire_snapshots WHERE snapshot_date = DATE '2022-12-31'),
department_rows AS (SELECT * FROM departments),
job_rows AS (SELECT * FROM jobs),
{sql.ENTRIES_CTES}
SELECT n.*, n.Q1 + n.Q2 + n.Q3 + n.Q4 - coalesce(e.Q1 + e.Q2 + e.Q3 + e.Q4, 0) AS added
FROM ({sql.QUARTERLY_REPORT}) n
LEFT JOIN earlier e ON e.department = n.department AND e.job IS NOT DISTINCT FROM n.job
WHERE added > 0"""


def new_hires_qtr_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarterly report of every year as a table with one partition per year."""
    return refresh.rebuild_yearly_report(
        open_dataset(spark, data_dir).trial_workspace(*OBJECTS)
    )


NEW_HIRES_QTR_BACKFILL_SQL = f"""
{sql.WITH_ENTRIES}
SELECT year(hire_date) AS hire_year, department, job, {sql.QUARTER_COUNTS}
FROM job_entries WHERE hire_date IS NOT NULL GROUP BY ALL"""


def departments_above_true_mean(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank the departments whose hire count in ``year`` exceeds the mean across departments."""
    data = open_dataset(spark, data_dir)
    return reports.find_above_average_departments(data.hires, data.departments, year)


DEPARTMENTS_ABOVE_TRUE_MEAN_SQL = f"""
{sql.WITH_ENTRIES}
SELECT department_id AS dept_id, department, count(*) AS hires,
       avg(count(*)) OVER () AS mean_hires, rank() OVER (ORDER BY count(*) DESC) AS hires_rank
FROM department_entries WHERE year(hire_date) = 2021
GROUP BY department_id, department QUALIFY hires > mean_hires"""


def hires_subtotals(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count hires and distinct employees in ``year`` over a cube of department and job."""
    data = open_dataset(spark, data_dir)
    return reports.compute_subtotals(data.hires, data.departments, data.jobs, year)


HIRES_SUBTOTALS_SQL = f"""
{sql.WITH_ENTRIES}
SELECT ['detail', 'department', 'job', 'all'][grouping(department, job) + 1] AS total_level,
       department, job, count(*) AS hires, count(DISTINCT id) AS employees
FROM job_entries WHERE year(hire_date) = 2021
GROUP BY CUBE (department, job) HAVING count(*) > 0"""


def top_jobs_per_department(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, top: int = 3
) -> DataFrame:
    """Return each department's top jobs by hires in ``year``, with their share of its total."""
    data = open_dataset(spark, data_dir)
    return reports.rank_top_jobs(data.hires, data.departments, data.jobs, year, top)


TOP_JOBS_PER_DEPARTMENT_SQL = f"""
{sql.WITH_ENTRIES},
counts AS (
    SELECT department, job, count(*) AS hires,
           count(*) / sum(count(*)) OVER (PARTITION BY department) AS share
    FROM job_entries WHERE year(hire_date) = 2021 GROUP BY department, job)
SELECT department, job, hires,
       rank() OVER (PARTITION BY department ORDER BY hires DESC) AS job_rank, share
FROM counts WHERE job IS NOT NULL QUALIFY job_rank <= 3"""


def reconcile_reports(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare the two reports' hire counts for ``year`` by department name."""
    data = open_dataset(spark, data_dir)
    return reports.compare_report_counts(data.hires, data.departments, data.jobs, year)


RECONCILE_REPORTS_SQL = f"""
{sql.WITH_ENTRIES}
SELECT *, quarterly_count - yearly_count AS difference
FROM (SELECT department, count(*) AS quarterly_count
      FROM job_entries WHERE year(hire_date) = 2021 GROUP BY ALL)
JOIN (SELECT department, count(*) AS yearly_count
      FROM department_entries WHERE year(hire_date) = 2021 GROUP BY ALL) USING (department)"""
