"""Queries that run a streaming job over the available files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans.entries import REPORT_YEAR
from musterbook.queries import sql_parts as sql
from musterbook.sources.dataset import open_dataset
from musterbook.streaming.jobs import run_stream_job


def _run_stream_and_read(
    spark: SparkSession, data_dir: str, job: str, year: int = REPORT_YEAR
) -> DataFrame:
    data = open_dataset(spark, data_dir)
    return run_stream_job(data.trial_workspace(), data, job, year).read()


def stream_load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest hire records as they arrive, appending valid ones and quarantining invalid ones."""
    return _run_stream_and_read(spark, data_dir, "hire_records")


STREAM_LOAD_UPLOADS_SQL = f"WITH {sql.VALIDATED_RECORDS_CTES} SELECT * FROM good_hires"


def stream_dedupe_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the hire stream, emitting each distinct row exactly once."""
    return _run_stream_and_read(spark, data_dir, "distinct_hires")


STREAM_DEDUPE_HIRES_SQL = "SELECT DISTINCT * FROM hired_employees"


def stream_new_hires_qtr(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Keep the quarterly report current while hires stream in."""
    return _run_stream_and_read(spark, data_dir, "new_hires_qtr", year)


STREAM_NEW_HIRES_QTR_SQL = f"{sql.WITH_ENTRIES} {sql.QUARTERLY_REPORT}"


def stream_total_hires_above_mean(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Keep the department report current while hires stream in."""
    return _run_stream_and_read(spark, data_dir, "total_hires_above_mean", year)


STREAM_TOTAL_HIRES_ABOVE_MEAN_SQL = f"{sql.WITH_ENTRIES} {sql.DEPARTMENT_REPORT}"


def stream_weekly_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly hire counts per department, updating past weeks when late rows arrive."""
    return _run_stream_and_read(spark, data_dir, "weekly_hires")


STREAM_WEEKLY_HIRES_SQL = f"""
{sql.WITH_ENTRIES}
SELECT department_id, date_trunc('week', hire_date)::DATE AS week_start, count(*) AS hires
FROM department_hires GROUP BY ALL"""


def stream_latest_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest hire for each employee, handling out-of-order rows."""
    return _run_stream_and_read(spark, data_dir, "latest_hires")


STREAM_LATEST_HIRE_SQL = f"""
{sql.WITH_ENTRIES}
SELECT id, name, hire_date, department_id, job_id,
       count(DISTINCT hire_date) OVER (PARTITION BY id) AS times_hired
FROM parsed
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY hire_date DESC NULLS LAST, department_id DESC NULLS LAST,
                             job_id DESC NULLS LAST, name DESC NULLS LAST) = 1"""


def stream_hiring_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hires into waves per department and job, splitting on gaps longer than a week."""
    return _run_stream_and_read(spark, data_dir, "hiring_waves")


STREAM_HIRING_WAVES_SQL = f"""
{sql.WITH_ENTRIES},
gaps AS (
    SELECT *, epoch(hire_date) - lag(epoch(hire_date)) OVER (
        PARTITION BY department_id, job_id ORDER BY hire_date) AS gap
    FROM job_hires),
waves AS (
    SELECT *, count(*) FILTER (gap > 604800) OVER (
        PARTITION BY department_id, job_id ORDER BY hire_date) AS wave
    FROM gaps)
SELECT department_id, job_id, min(hire_date) AS wave_start, max(hire_date) AS wave_end,
       count(*) AS hires
FROM waves GROUP BY department_id, job_id, wave"""
