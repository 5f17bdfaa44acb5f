"""Simple models that impute missing departments and forecast next quarter's hires."""

from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    grouping,
    lit,
    min_by,
    struct,
    when,
    year,
)

from musterbook.operators.frames import null_safe_join, materialized
from musterbook.plans.entries import select_complete_hires, dated, with_hire_date


def count_labelled_rows(hires: DataFrame, test_start: date) -> DataFrame:
    """Return ``row_count`` per job and department, split into training and ``held_out`` rows."""
    held_out = (col("hire_date").cast("date") >= test_start).alias("held_out")
    labelled = dated(hires.filter(col("department_id").isNotNull()))
    row_count = count("*").alias("row_count")
    return labelled.groupBy("job_id", "department_id", held_out).agg(row_count)


def fit_department_model(counts: DataFrame) -> DataFrame:
    """Return the most frequent department per job, plus an ``is_default`` row for unseen jobs.

    ``confidence`` is the department's share of the job's training rows, smoothed by adding one to
    the denominator so that a job seen only once or twice does not get full confidence.
    """
    training_counts = (
        counts.filter(~col("held_out"))
        .groupingSets(
            [["department_id", "job_id"], ["department_id"]], "department_id", "job_id"
        )
        .agg(
            (grouping("job_id") == 1).alias("is_default"),
            F.sum("row_count").alias("votes"),
        )
    )
    top_department = min_by("department_id", struct(-col("votes"), "department_id"))
    return training_counts.groupBy("job_id", "is_default").agg(
        top_department.alias("predicted_department_id"),
        (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
    )


def predict_departments(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_department_id`` and ``confidence`` to rows with a ``job_id`` column."""
    default = model.filter("is_default").first()
    by_job = model.filter(~col("is_default")).drop("is_default")
    scored = null_safe_join(rows, by_job, ["job_id"], "left")
    if default is None:
        return scored
    outputs = ("predicted_department_id", "confidence")
    return scored.withColumns(
        {name: coalesce(name, lit(default[name])) for name in outputs}
    )


def compute_holdout_accuracy(counts: DataFrame, model: DataFrame) -> DataFrame:
    """Return one row with the size of the holdout set and the model's accuracy on it."""
    is_correct = col("predicted_department_id") == col("department_id")
    correct_count = F.sum(when(is_correct, col("row_count")).otherwise(0))
    return predict_departments(counts.filter("held_out"), model).agg(
        coalesce(F.sum("row_count"), lit(0)).alias("test_rows"),
        (correct_count / F.sum("row_count")).alias("accuracy"),
    )


def select_rows_to_score(hires: DataFrame, test_start: date) -> DataFrame:
    """Select the unlabelled and held-out hires, without the department column."""
    should_score = col("department_id").isNull() | (
        col("hire_date").cast("date") >= test_start
    )
    return (
        with_hire_date(hires)
        .filter(should_score)
        .select("id", "datetime", "job_id")
        .distinct()
    )


def forecast_quarter(hires: DataFrame, quarter_start: date) -> DataFrame:
    """Forecast each department's hires for a quarter, alongside actual and prior-year counts.

    Seasonality varies by department, while the hiring level is set company-wide each year. The
    forecast is therefore the department's count for the same quarter last year, scaled by the
    company's year-over-year growth so far this year. Growth is the median of the monthly ratios,
    which makes it robust to a single bulk load.
    """
    if (quarter_start.month % 3, quarter_start.day) != (1, 1):
        raise ValueError(f"{quarter_start} is not the first day of a quarter")
    # Month offsets are relative to the quarter start, so only negative offsets are historical.
    year_offset = year("hire_date") - quarter_start.year
    month_offset = (
        year_offset * 12 + F.month("hire_date") - quarter_start.month
    ).alias("month")
    monthly = materialized(
        select_complete_hires(hires, "department_id")
        .distinct()
        .groupBy("department_id", month_offset)
        .count()
    )

    month = col("month")
    totals = dict(
        monthly.filter(month.between(-24, -1)).groupBy(month).sum("count").collect()
    )
    ytd_months = range(1 - quarter_start.month, 0)
    growth_ratios = [
        totals.get(n, 0) / totals[n - 12] for n in ytd_months if n - 12 in totals
    ]

    def sum_quarter_hires(start: int) -> Column:
        return F.sum(when(month.between(start, start + 2), col("count")).otherwise(0))

    forecasts = monthly.groupBy("department_id").agg(
        (sum_quarter_hires(-12) * median(growth_ratios or [1.0])).alias("forecast"),
        sum_quarter_hires(0).alias("actual"),
        sum_quarter_hires(-12).alias("last_year"),
        bool_or(month < 0).alias("has_history"),
    )
    return forecasts.filter("has_history").drop("has_history")
