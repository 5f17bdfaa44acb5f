"""Queries for CSV exports, run timestamps and the status of past runs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans import runs
from musterbook.plans.entries import REPORT_YEAR
from musterbook.plans.reports import hires_by_quarter
from musterbook.queries import sql_parts as sql
from musterbook.sources.csv_tables import read_csv
from musterbook.sources.dataset import open_dataset
from musterbook.sources.schema import HIRES, object_schema
from musterbook.workflows.exchange import (
    REPORT_EXPORT,
    export_numbered_report,
    export_rows,
)


def export_hires_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hires as CSV with a header and read the files back."""
    dataset = open_dataset(spark, data_dir)
    export_dir = export_rows(dataset.trial_workspace(), HIRES, dataset.hires)
    return read_csv(spark, export_dir, schema=object_schema(HIRES))


EXPORT_HIRES_CSV_SQL = """
SELECT * REPLACE (nullif(name, '') AS name, nullif(datetime, '') AS datetime)
FROM hired_employees"""


def sorted_report_export(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Export the quarterly report as CSV, in order and with numbered lines; return the lines."""
    dataset = open_dataset(spark, data_dir)
    report = hires_by_quarter(dataset.hires, dataset.departments, dataset.jobs, year)
    return export_numbered_report(dataset.trial_workspace(), REPORT_EXPORT, report)


SORTED_REPORT_EXPORT_SQL = f"""
{sql.WITH_ENTRIES}
SELECT row_number() OVER (ORDER BY department, job NULLS FIRST) AS line_no, *
FROM ({sql.QUARTERLY_REPORT})"""


def stamp_exec_ts(
    spark: SparkSession,
    data_dir: str,
    run_start: datetime = datetime(2023, 1, 16, 1, 1, 7, 654_000, timezone.utc),
) -> DataFrame:
    """Return the hires with the run start timestamp added to every row."""
    return runs.with_run_start(open_dataset(spark, data_dir).hires, run_start)


STAMP_EXEC_TS_SQL = (
    "SELECT *, TIMESTAMP '2023-01-16 01:01:07' AS __exec_ts__ FROM hired_employees"
)


def pending_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past run's unfinished tasks, based on its completion markers."""
    return runs.find_unfinished_tasks(open_dataset(spark, data_dir).marks)


PENDING_TASKS_SQL = """
WITH runs AS (
    SELECT run_date, make_timestamp(epoch_us(max(marked_at))) AS last_mark_at
    FROM task_marks GROUP BY ALL),
owed AS (
    SELECT *, unnest(if(task = 'transform', [NULL], ['departments', 'jobs', 'hired_employees']))
                  AS object_name
    FROM (SELECT *, unnest(['load', 'backup', 'transform']) AS task FROM runs)),
judged AS (
    SELECT *, (SELECT max(m.run_date) FROM task_marks m
               WHERE m.run_date <= o.run_date AND m.task = o.task
                 AND (o.task = 'transform' OR m.object_name = o.object_name)) AS last_done
    FROM owed o)
SELECT run_date, task, object_name, last_mark_at, last_done
FROM judged WHERE last_done IS DISTINCT FROM run_date"""
