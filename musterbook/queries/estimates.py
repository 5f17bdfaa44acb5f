"""Approximate aggregation, sampling and imputation queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans import estimates, prediction
from musterbook.sources.dataset import open_dataset
from musterbook.sources.schema import HIRES
from musterbook.workflows import summaries


def approx_distinct_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employees per department and year, with totals, from stored sketches."""
    dataset = open_dataset(spark, data_dir)
    sketches = summaries.store_employee_sketches(
        dataset.trial_workspace(), dataset.hires
    )
    return estimates.estimate_distinct_employees(sketches)


def approx_hire_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 25th, 50th, 75th and 90th percentiles of hire time per department."""
    return estimates.estimate_hire_time_quantiles(open_dataset(spark, data_dir).hires)


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise overlap between hire snapshots from stored sketches."""
    dataset = open_dataset(spark, data_dir)
    sketches = summaries.store_snapshot_sketches(
        dataset.trial_workspace(), dataset.snapshots(HIRES)
    )
    return estimates.estimate_snapshot_overlaps(sketches)


def frequent_department_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department and job pairs that occur in at least one in 500 landing rows."""
    return estimates.find_frequent_pairs(open_dataset(spark, data_dir).hires)


FREQUENT_DEPARTMENT_JOBS_SQL = """
SELECT department_id, job_id, count(*) AS row_estimate,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM hired_employees GROUP BY department_id, job_id QUALIFY row_estimate * 500 >= total_rows"""


def audit_sample(
    spark: SparkSession, data_dir: str, seed_text: str = "audit:"
) -> DataFrame:
    """Return a deterministic 2% sample of employees, stratified by department, for manual audit."""
    return estimates.sample_by_department(
        open_dataset(spark, data_dir).hires, seed_text=seed_text
    )


AUDIT_SAMPLE_SQL = """
SELECT department_id, id,
       row_number() OVER (PARTITION BY department_id ORDER BY sha256('audit:' || id)) AS draw_no,
       count(*) OVER (PARTITION BY department_id) AS population
FROM (SELECT DISTINCT department_id, id FROM hired_employees)
QUALIFY draw_no <= (population + 49) // 50"""


def impute_department(
    spark: SparkSession, data_dir: str, test_from: date = date(2022, 1, 1)
) -> DataFrame:
    """Predict a department for hires that lack one and for the holdout set of later hires."""
    dataset = open_dataset(spark, data_dir)
    model = summaries.train_department_model(
        dataset.trial_workspace(), dataset.hires, test_from
    )
    return prediction.predict_departments(
        prediction.select_rows_to_score(dataset.hires, test_from), model
    )
