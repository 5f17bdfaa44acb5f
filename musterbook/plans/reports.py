"""Hiring reports by department and job.

Each report counts deduplicated hire entries. Entries are hash-partitioned on all their columns and
partially aggregated within each task, so a department with most of the hires does not cause skew.
Window functions only run on the aggregated counts, one row per name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, struct

from musterbook.functions.grouping import total_level
from musterbook.operators.skew import salted_join
from musterbook.plans.entries import (
    DEPARTMENT_ENTRY_COLUMNS,
    REPORT_YEAR,
    dated,
    filter_by_hire_year,
    job_entries,
    join_departments,
    with_hire_date,
    join_jobs,
    filter_by_raw_year,
)

QUARTERS = ("Q1", "Q2", "Q3", "Q4")
GROUP_KEYS = ("department", "job")


def count_by_quarter(entries: DataFrame, *leading_keys: str | Column) -> DataFrame:
    """Count entries per department and job, with one column per calendar quarter."""
    quarter = F.quarter("hire_date")
    counts = [
        count_if(quarter == number).alias(name)
        for number, name in enumerate(QUARTERS, 1)
    ]
    return entries.groupBy(*leading_keys, *GROUP_KEYS).agg(*counts)


def hires_by_quarter(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """The quarterly report: a year's hires per department name and job title."""
    return count_by_quarter(
        job_entries(filter_by_hire_year(hires, year), departments, jobs)
    )


def compute_quarterly_deltas(
    new_hires: DataFrame,
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Compute each quarter's increase from appending ``new_hires``, with the total in ``added``."""
    # Only existing rows with the same id and datetime as a new row can produce a duplicate entry.
    join_keys = ["id", "datetime"]
    new_keys = filter_by_raw_year(new_hires, year, year).select(*join_keys).distinct()
    matched = salted_join(
        filter_by_raw_year(hires, year, year), new_keys, join_keys, "left_semi"
    )
    incoming = job_entries(filter_by_hire_year(new_hires, year), departments, jobs)
    deltas = count_by_quarter(
        incoming.subtract(job_entries(dated(matched), departments, jobs))
    )
    return deltas.withColumn("added", sum(map(col, QUARTERS)))


def department_totals(
    hires: DataFrame, departments: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """The department report: those that hired in the year, and more than that over all time."""
    entries = with_hire_date(hires).select(*DEPARTMENT_ENTRY_COLUMNS).distinct()
    return build_department_report(count_by_department(entries, year), departments)


def count_by_department(entries: DataFrame, year: int) -> DataFrame:
    """Count entries per department id, overall (``total_hires``) and in a year (``year_hires``)."""
    return entries.groupBy("department_id").agg(
        count("*").alias("total_hires"),
        count_if(F.year("hire_date") == year).alias("year_hires"),
    )


def build_department_report(counts: DataFrame, departments: DataFrame) -> DataFrame:
    """Turn the counts of ``count_by_department`` into the department report.

    ``mean_hires`` is a count in spite of its established name: the year's entries of the id, over
    all the names it bears. See ``above_average_departments`` for a comparison with a real mean.
    """
    joined = join_departments(counts, departments).withColumnRenamed(
        "department_id", "dept_id"
    )
    year_total = (
        F.sum("year_hires").over(Window.partitionBy("dept_id")).alias("mean_hires")
    )
    report = joined.select("dept_id", "department", "total_hires", year_total)
    return report.filter(
        (col("mean_hires") > 0) & (col("total_hires") > col("mean_hires"))
    )


def find_above_average_departments(
    hires: DataFrame, departments: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Return departments above the mean hire count of all departments that hired in ``year``."""
    entries = (
        filter_by_hire_year(hires, year).select(*DEPARTMENT_ENTRY_COLUMNS).distinct()
    )
    counts_by_id = entries.groupBy("department_id").agg(count("*").alias("hires"))
    counts = join_departments(counts_by_id, departments)
    # Rank over the distinct counts: N entries produce at most sqrt(2N) of them.
    histogram = counts.groupBy("hires").agg(count("*").alias("tied"))
    rank_window = Window.orderBy(desc("hires"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mean = F.sum(col("hires") * col("tied")).over(full_window) / F.sum("tied").over(
        full_window
    )
    rank = F.sum("tied").over(rank_window) - col("tied") + 1
    ranked = histogram.select(
        "hires", mean.alias("mean_hires"), rank.alias("hires_rank")
    )
    return counts.join(ranked.filter(col("hires") > col("mean_hires")), "hires").select(
        col("department_id").alias("dept_id"),
        "department",
        "hires",
        "mean_hires",
        "hires_rank",
    )


def compute_subtotals(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Count hires and distinct employees in ``year`` over a cube of department and job."""
    entries = job_entries(filter_by_hire_year(hires, year), departments, jobs)
    totals = entries.cube(*GROUP_KEYS).agg(
        total_level("department", "job"),
        count("*").alias("hires"),
        count_distinct("id").alias("employees"),
    )
    return totals.select("total_level", *GROUP_KEYS, "hires", "employees")


def rank_top_jobs(
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int = REPORT_YEAR,
    top_n: int = 3,
) -> DataFrame:
    """Return each department's top non-null jobs and their share of its hires, including ties."""
    entries = job_entries(filter_by_hire_year(hires, year), departments, jobs)
    dept_window = Window.partitionBy("department")
    return (
        entries.groupBy(*GROUP_KEYS)
        .agg(count("*").alias("hires"))
        .withColumn("share", col("hires") / F.sum("hires").over(dept_window))
        .filter(col("job").isNotNull())
        .withColumn(
            "job_rank", F.rank().over(dept_window.orderBy(desc("hires"))).cast("bigint")
        )
        .filter(col("job_rank") <= top_n)
        .select(*GROUP_KEYS, "hires", "job_rank", "share")
    )


def compare_report_counts(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Reconcile the two reports' hire counts for ``year`` by department name.

    The quarterly report's deduplication key includes employee name and job title, while the
    department report's includes department id, so dirty rows are counted differently in each.
    """
    joined = join_jobs(
        join_departments(filter_by_hire_year(hires, year), departments), jobs
    )
    counts = joined.groupBy("department").agg(
        count_distinct(struct("id", "name", "hire_date", "job")).alias(
            "quarterly_count"
        ),
        count_distinct("id", "hire_date", "department_id").alias("yearly_count"),
    )
    return counts.withColumn("difference", col("quarterly_count") - col("yearly_count"))
