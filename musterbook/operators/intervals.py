"""Merge overlapping or nearby time intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

from musterbook.functions.timestamps import to_epoch_seconds


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, gap_seconds: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are within ``gap_seconds``, summing other columns.

    Intervals that start in the same ``gap_seconds`` time bucket always merge, so they are aggregated
    before the shuffle. The window then sees at most one row per key and bucket, even for hot keys.
    """
    sum_columns = [
        name for name in intervals.columns if name not in (*keys, start, end)
    ]
    agg_exprs = [F.min(start).alias(start), F.max(end).alias(end)]
    agg_exprs += [F.sum(name).alias(name) for name in sum_columns]

    time_bucket = floor(to_epoch_seconds(col(start)) / gap_seconds).alias("_period")
    pre_aggregated = intervals.groupBy(*keys, time_bucket).agg(*agg_exprs)

    window = Window.partitionBy(*keys).orderBy("_period")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_interval = (
        to_epoch_seconds(col(start)) - to_epoch_seconds(prev_max_end) > gap_seconds
    )
    return (
        pre_aggregated.withColumn("_opens", is_new_interval)
        .withColumn("_run", count_if("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(*agg_exprs)
        .drop("_run")
    )
