"""Detect data drift between an upload and previously loaded data.

Loads validate each record independently, so they accept uploads that are well formed but wrong: a
partial export, another site's file, or a new date format. These comparisons expose such cases.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from musterbook.functions.calendar import Calendar
from musterbook.operators.frames import (
    collect_distinct_dates,
    create_literal_df,
    materialized,
)
from musterbook.plans.entries import with_hire_date


def profile_uploads(hires: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute the hire count, null rates and ``department_shift`` for each of the upload ``dates``.

    The shift is the fraction of rows that would have to change department to match the previous
    non-empty upload's distribution: 0 if identical, 1 if disjoint, and null for the first upload.
    An upload without hires has 0 good records and nulls for the other metrics.
    """
    total = F.sum("row_count")
    counts = materialized(
        with_hire_date(hires)
        .groupBy("upload_date", "department_id")
        .agg(count("*").alias("row_count"), count("hire_date").alias("dated"))
        .withColumn(
            "share", col("row_count") / total.over(Window.partitionBy("upload_date"))
        )
    )
    position = Calendar(collect_distinct_dates(counts, "upload_date")).position(
        col("upload_date")
    )
    window = Window.partitionBy("department_id").orderBy(position)
    previous_share = coalesce(
        F.sum("share").over(window.rangeBetween(-1, -1)), lit(0.0)
    )
    no_department_share = when(col("department_id").isNull(), col("share")).otherwise(
        0.0
    )
    profiles = (
        counts.withColumn("gained", greatest(col("share") - previous_share, lit(0.0)))
        .groupBy("upload_date")
        .agg(
            total.alias("good_records"),
            (1 - F.sum("dated") / total).alias("undated_share"),
            F.sum(no_department_share).alias("no_department_share"),
            when(position > 0, F.sum("gained")).alias("department_shift"),
        )
    )
    uploads = create_literal_df(
        hires.sparkSession, [(day,) for day in dates], "upload_date date"
    )
    return uploads.join(profiles, "upload_date", "left").fillna(0, "good_records")


def summarize_overwrite_impact(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row counting the ids an overwrite would add, drop, change and leave unchanged."""
    combined = existing.withColumn("is_live", lit(True)).unionByName(
        incoming.withColumn("is_live", lit(False))
    )
    in_existing = col("was")
    in_incoming = col("will_be")
    differs = col("differs")
    return (
        combined.groupBy(*existing.columns)
        .agg(bool_or("is_live").alias("was"), bool_or(~col("is_live")).alias("will_be"))
        .groupBy("id")
        .agg(
            bool_or(in_existing != in_incoming).alias("differs"),
            bool_or(in_existing).alias("was"),
            bool_or(in_incoming).alias("will_be"),
        )
        .agg(
            count_if(~in_existing).alias("ids_added"),
            count_if(~in_incoming).alias("ids_dropped"),
            count_if(in_existing & in_incoming & differs).alias("ids_changed"),
            count_if(~differs).alias("ids_unchanged"),
        )
    )
