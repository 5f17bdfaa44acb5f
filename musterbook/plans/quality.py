"""Data quality checks that identify issues in the landing tables and their impact on reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    quarter,
    struct,
    try_divide,
    when,
)

from musterbook.functions.grouping import has_multiple_values
from musterbook.functions.timestamps import (
    parse_hire_timestamp,
    normalize_timestamp_text,
)
from musterbook.operators.frames import union_all
from musterbook.operators.skew import filter_duplicate_key_rows
from musterbook.plans.entries import REPORT_YEAR, with_hire_date
from musterbook.sources.schema import DEPARTMENTS, HIRE_COLUMNS, JOBS

# Possible outcomes for a landing row in the quarterly report pipeline, in evaluation order.
OUTCOMES = (
    "repeat",
    "no_department",
    "unknown_department",
    "unnamed_department",
    "no_date",
    "bad_date",
    "other_year",
    "reported",
)

_LOOKUP_KEYS = ["lookup_name", "ref_id"]


def classify_hire_dates(hires: DataFrame) -> DataFrame:
    """Return each row's hire time, year, quarter and parse status (ok, missing or malformed)."""
    status = (
        when(col("datetime").isNull(), "missing")
        .when(col("hire_date").isNull(), "malformed")
        .otherwise("ok")
    )
    return with_hire_date(hires).select(
        "id",
        "datetime",
        status.alias("status"),
        "hire_date",
        F.year("hire_date").cast("bigint").alias("hire_year"),
        quarter("hire_date").cast("bigint").alias("hire_quarter"),
    )


def find_malformed_dates(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Return malformed hire dates and their row counts, for departments included in reports."""
    named_departments = departments.filter(col("department").isNotNull())
    malformed = _filter_malformed_dates(hires).join(
        named_departments.select(col("id").alias("department_id")),
        "department_id",
        "left_semi",
    )
    return malformed.groupBy("id", "datetime", "department_id").agg(
        count("*").alias("row_count")
    )


def suggest_date_repairs(hires: DataFrame) -> DataFrame:
    """Return each malformed hire date with its normalized form, or null if none can be inferred."""
    malformed = _filter_malformed_dates(hires).select("id", "datetime").distinct()
    return malformed.withColumn("repaired", normalize_timestamp_text(col("datetime")))


def with_repaired_dates(hires: DataFrame) -> DataFrame:
    """Repair dates where possible; ``written_as`` holds the original for repaired rows only."""
    text = col("datetime")
    repaired = col("_repaired")
    rows = hires.withColumn(
        "_repaired",
        when(parse_hire_timestamp(text).isNull(), normalize_timestamp_text(text)),
    )
    original_text = when(repaired.isNotNull(), text)
    updates = {"datetime": coalesce(repaired, text), "written_as": original_text}
    return rows.withColumns(updates).drop("_repaired")


def find_orphan_references(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Count the hire rows and employees for each null, unknown or unnamed department or job id."""
    lookups = _union_lookups(departments, jobs)
    name_counts = lookups.groupBy(*_LOOKUP_KEYS).agg(count("label").alias("names"))
    problem = (
        when(col("ref_id").isNull(), "null")
        .when(col("names").isNull(), "unknown")
        .when(col("names") == 0, "unnamed")
    )
    return (
        _unpivot_lookup_ids(hires)
        .join(name_counts, _LOOKUP_KEYS, "left")
        .filter(problem.isNotNull())
        .groupBy("column_name", "ref_id", problem.alias("problem"))
        .agg(
            count("*").alias("row_count"), count_distinct("id").alias("employee_count")
        )
    )


def find_ambiguous_lookup_ids(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Find lookup ids that have multiple rows or share a name, and so fan out or merge hires."""
    lookups = _union_lookups(departments, jobs)
    ids = lookups.groupBy(*_LOOKUP_KEYS).agg(
        count("*").alias("row_count"), count_distinct("label").alias("name_count")
    )
    usage = (
        _unpivot_lookup_ids(hires)
        .groupBy(*_LOOKUP_KEYS)
        .agg(count("*").alias("hire_rows"))
    )
    return (
        ids.join(_count_ids_sharing_name(lookups), _LOOKUP_KEYS, "left")
        .join(usage, _LOOKUP_KEYS, "left")
        .fillna(0, ["other_ids", "hire_rows"])
        .filter((col("row_count") > 1) | (col("other_ids") > 0))
        .withColumnRenamed("ref_id", "id")
    )


def find_unused_lookup_ids(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Find lookup ids with no hires in ``year``, and their nearest hire dates before and after."""
    hire_date = col("hire_date")
    hire_year = F.year("hire_date")
    usage = (
        _unpivot_lookup_ids(with_hire_date(hires))
        .groupBy(*_LOOKUP_KEYS)
        .agg(
            count_if(hire_year == year).alias("in_year"),
            F.max(when(hire_year < year, hire_date)).alias("last_before"),
            F.min(when(hire_year > year, hire_date)).alias("first_after"),
            count_distinct(when(hire_date.isNull(), col("id"))).alias(
                "undated_employees"
            ),
        )
    )
    ids = _union_lookups(departments, jobs).select(*_LOOKUP_KEYS).distinct()
    return (
        ids.join(usage, _LOOKUP_KEYS, "left")
        .fillna(0, ["in_year", "undated_employees"])
        .filter(col("in_year") == 0)
        .drop("in_year")
        .withColumnRenamed("ref_id", "id")
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def find_conflicting_ids(hires: DataFrame) -> DataFrame:
    """Find employee ids with multiple distinct rows, and list the columns that differ."""
    differing = [
        when(has_multiple_values(name), name) for name in HIRE_COLUMNS if name != "id"
    ]
    return (
        distinct_rows(filter_duplicate_key_rows(hires, "id"))
        .groupBy("id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            concat_ws(",", *differing).alias("differing"),
        )
        .filter(col("versions") > 1)
    )


def count_row_outcomes(
    hires: DataFrame, departments: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Count landing rows for each of the ``OUTCOMES``; the counts sum to the table's row count."""
    name_counts = departments.groupBy(col("id").alias("department_id")).agg(
        count("department").alias("names")
    )
    outcome = (
        when(col("department_id").isNull(), "no_department")
        .when(col("names").isNull(), "unknown_department")
        .when(col("names") == 0, "unnamed_department")
        .when(col("datetime").isNull(), "no_date")
        .when(col("hire_date").isNull(), "bad_date")
        .when(F.year("hire_date") != year, "other_year")
        .otherwise("reported")
    )
    rows = with_hire_date(distinct_rows(hires)).join(
        name_counts, "department_id", "left"
    )
    counts = {name: count_if(col("first_copy") == name) for name in OUTCOMES}
    counts["repeat"] = coalesce(F.sum(col("copies") - 1), lit(0))
    structs = [
        struct(lit(k).alias("outcome"), n.alias("row_count")) for k, n in counts.items()
    ]
    return (
        rows.withColumn("first_copy", outcome)
        .agg(array(*structs).alias("lines"), F.sum("copies").alias("total"))
        .select(inline("lines"), "total")
        .select("outcome", "row_count", try_divide("row_count", "total").alias("share"))
    )


def compute_column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column with exact null and distinct counts, min, max and maximum length."""
    return union_all(
        _profile_column(object_name, table, column)
        for object_name, table in tables.items()
        for column in table.columns
    )


def summarize_content(rows: DataFrame) -> DataFrame:
    """Return one row of control totals for reconciling a copy of a table with its source."""
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    row_metrics = {
        "row_count": lit(1),
        "null_cells": sum(col(name).isNull().cast("bigint") for name in rows.columns),
        "text_chars": sum(
            coalesce(length(name), lit(0)).cast("bigint") for name in string_columns
        ),
    }
    totals = [
        coalesce(F.sum(col("copies") * metric), lit(0)).alias(name)
        for name, metric in row_metrics.items()
    ]
    summary = distinct_rows(rows).agg(count("*").alias("distinct_rows"), *totals)
    return summary.select("row_count", "distinct_rows", "null_cells", "text_chars")


def _filter_malformed_dates(hires: DataFrame) -> DataFrame:
    return hires.filter(
        col("datetime").isNotNull() & parse_hire_timestamp(col("datetime")).isNull()
    )


def _union_lookups(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Union both lookup tables into ``lookup_name``, ``ref_id`` and ``label`` columns."""
    lookups = [
        departments.select(lit(DEPARTMENTS), "id", "department"),
        jobs.select(lit(JOBS), "id", "job"),
    ]
    return union_all(lookup.toDF(*_LOOKUP_KEYS, "label") for lookup in lookups)


def _unpivot_lookup_ids(hires: DataFrame) -> DataFrame:
    """Unpivot each hire into one row for its department and one for its job, in a single scan."""
    foreign_keys = [
        struct(
            lit(lookup).alias("lookup_name"),
            lit(column).alias("column_name"),
            col(column).alias("ref_id"),
        )
        for lookup, column in ((DEPARTMENTS, "department_id"), (JOBS, "job_id"))
    ]
    return hires.select("*", inline(array(*foreign_keys)))


def _count_ids_sharing_name(lookups: DataFrame) -> DataFrame:
    """For each named id, count the ``other_ids`` that share at least one name with it.

    An id with a single name can match a given id only once, so such ids are pre-aggregated into a
    count per name. Only ids with multiple names have to be joined individually and deduplicated.
    """
    name_keys = ["lookup_name", "label"]
    id_names = lookups.filter(col("label").isNotNull()).distinct()
    ids = id_names.groupBy(*_LOOKUP_KEYS).agg(
        count("*").alias("names"), F.min("label").alias("label")
    )
    single_name_counts = (
        ids.filter(col("names") == 1).groupBy(*name_keys).agg(count("*").alias("ids"))
    )
    multi_name_ids = id_names.join(
        ids.filter(col("names") > 1), _LOOKUP_KEYS, "left_semi"
    )
    candidates = single_name_counts.withColumn("only_label", col("label")).unionByName(
        multi_name_ids.withColumnRenamed("ref_id", "partner_id").withColumn(
            "ids", lit(1)
        ),
        allowMissingColumns=True,
    )
    matches = id_names.join(candidates, name_keys).drop("label").distinct()
    return matches.groupBy(*_LOOKUP_KEYS).agg((F.sum("ids") - 1).alias("other_ids"))


def _profile_column(object_name: str, table: DataFrame, column: str) -> DataFrame:
    value, frequency = col(column), col("copies")
    return distinct_rows(table.select(column)).agg(
        lit(object_name).alias("object_name"),
        lit(column).alias("column_name"),
        coalesce(F.sum(frequency), lit(0)).alias("row_count"),
        coalesce(F.sum(when(value.isNull(), frequency)), lit(0)).alias("null_count"),
        count(value).alias("distinct_count"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
        F.max(length(value.cast("string"))).cast("bigint").alias("max_length"),
    )
