"""Cleaned views of the landing tables, on which all reports are built.

Landing tables contain duplicate rows, duplicate ids and ids missing from the lookup tables. Reports
count *entries*: deduplicated hire rows with parsed timestamps and names joined from the lookups.
Only row-level transformations and lookup joins are used, so streaming queries share these views.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from musterbook.functions.timestamps import parse_hire_timestamp

REPORT_YEAR = 2021

# Deduplication key for the quarterly report.
JOB_ENTRY_COLUMNS = ("id", "name", "hire_date", "department", "job")

# Deduplication key for the department report, which counts an entry once per department name.
DEPARTMENT_ENTRY_COLUMNS = ("id", "hire_date", "department_id")


def with_hire_date(hires: DataFrame) -> DataFrame:
    """Parse ``datetime`` into ``hire_date``, which is null for missing or malformed values."""
    # Exploding a one-element array stops predicate pushdown from duplicating the parse expression.
    return hires.withColumn(
        "hire_date", explode(array(parse_hire_timestamp(col("datetime"))))
    )


def dated(hires: DataFrame) -> DataFrame:
    """Add ``hire_date`` and drop the rows where it is null."""
    return with_hire_date(hires).filter(col("hire_date").isNotNull())


def filter_by_raw_year(hires: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Filter by year range on the raw ``datetime`` string, which allows Parquet filter pushdown."""
    return hires.filter(
        col("datetime").between(f"{first_year:04d}-", f"{last_year:04d}-~")
    )


def filter_by_hire_year(hires: DataFrame, year: int) -> DataFrame:
    """Return the rows with a ``hire_date`` in the given year."""
    return dated(filter_by_raw_year(hires, year, year))


def select_complete_hires(hires: DataFrame, *id_columns: str) -> DataFrame:
    """Select ``id``, ``hire_date`` and ``id_columns``, requiring the latter two to be non-null."""
    for column in id_columns:
        hires = hires.filter(col(column).isNotNull())
    return dated(hires).select("id", "hire_date", *id_columns)


def get_department_names(
    departments: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct non-null names for each ``department_id``."""
    non_null = departments.filter(col("department").isNotNull())
    return non_null.select(
        col("id").alias("department_id"), "department", *extra_keys
    ).distinct()


def join_departments(
    hires: DataFrame, departments: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join each hire to every distinct name of its department, dropping unmatched hires."""
    return hires.join(
        get_department_names(departments, extra_keys), ["department_id", *extra_keys]
    )


def join_jobs(
    hires: DataFrame, jobs: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Left join each hire to every distinct title of its job; unmatched hires get a null title."""
    titles = jobs.select(col("id").alias("job_id"), "job", *extra_keys).distinct()
    return hires.join(titles, ["job_id", *extra_keys], "left")


def build_job_entries(
    parsed: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """The quarterly report's entries for rows that have ``hire_date`` added, repeats included."""
    return join_jobs(join_departments(parsed, departments), jobs).select(
        *JOB_ENTRY_COLUMNS
    )


def job_entries(
    parsed: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """The quarterly report's entries, each once. Ids that bear the same name count as one."""
    return build_job_entries(parsed, departments, jobs).distinct()


def denormalize_hires(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Left join hires to all matching lookup rows, without filtering or deduplicating."""
    return (
        hires.join(
            departments.withColumnRenamed("id", "department_id"),
            "department_id",
            "left",
        )
        .join(jobs.withColumnRenamed("id", "job_id"), "job_id", "left")
        .withColumnRenamed("id", "employee_id")
        .select(
            "employee_id",
            "name",
            "datetime",
            "department_id",
            "department",
            "job_id",
            "job",
        )
    )
