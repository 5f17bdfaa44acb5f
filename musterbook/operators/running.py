"""Running totals and row numbers over groups too large for one task.

A window function sorts each group in a single task. To avoid that, each group is split into ordered
slices that are processed independently. A second window, over one row per slice, supplies the
values carried over from the preceding slices.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct

from musterbook.session import get_shuffle_partitions

# Window frames over all preceding rows, excluding and including the current row.
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)

_SLICES_PER_PARTITION = 8

# Together these cap the boundary sample at about 500,000 rows.
_MAX_SLICES = 2**13
_SAMPLE_PER_SLICE = 2**6


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    slice_column: str,
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    earlier_max: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates within each group of ``keys``, ordered by slice and then ``order_by``.

    ``sums`` defines cumulative sums that include the current row. ``earlier_max`` defines maxima
    over the preceding rows only, null if there is no value. Keys and slices must not be null.
    """
    earlier_max = earlier_max or {}
    slice_keys = [*keys, slice_column]
    totals = {name: F.sum(value) for name, value in sums.items()}
    maxima = {name: F.max(value) for name, value in earlier_max.items()}

    window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    windowed = df.withColumns(
        {
            name: agg.over(window.rowsBetween(*_CUMULATIVE_FRAME))
            for name, agg in totals.items()
        }
        | {
            name: agg.over(window.rowsBetween(*PRECEDING_FRAME))
            for name, agg in maxima.items()
        }
    )

    carry_window = (
        Window.partitionBy(*keys).orderBy(slice_column).rowsBetween(*PRECEDING_FRAME)
    )
    carry = struct(
        *(F.sum(name).over(carry_window).alias(name) for name in totals),
        *(F.max(name).over(carry_window).alias(name) for name in maxima),
    )
    agg_exprs = [agg.alias(name) for name, agg in (totals | maxima).items()]
    per_slice = (
        df.groupBy(*slice_keys)
        .agg(*agg_exprs)
        .select(*slice_keys, carry.alias("_carried"))
    )

    combined = {
        name: col(name) + coalesce(f"_carried.{name}", lit(0)) for name in totals
    }
    combined |= {name: greatest(name, f"_carried.{name}") for name in maxima}
    return (
        join_slices(windowed, per_slice, slice_keys)
        .withColumns(combined)
        .drop("_carried")
    )


def join_slices(
    windowed: DataFrame, per_slice: DataFrame, slice_keys: Sequence[str]
) -> DataFrame:
    """Join rows that a window has already sorted by slice to a table with one row per slice.

    A sort-merge join needs no further shuffle or sort of those rows. Without the hint, Spark may
    instead broadcast them to the per-slice table, which has only one task per group.
    """
    return windowed.join(per_slice.hint("merge"), list(slice_keys))


def with_row_number(
    df: DataFrame, slice_column: str, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add consecutive global row numbers from 1, ordered by slice and then ``order_by``."""
    return with_running_totals(df, [], slice_column, order_by, {name: lit(1)})


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of slices needed to distribute a group evenly across shuffle partitions."""
    return min(_SLICES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SLICES)


def sample_for_boundaries(df: DataFrame, slices: int) -> DataFrame:
    """Sample enough rows to estimate slice boundaries, regardless of input size.

    Boundaries only distribute the work, so results never depend on which rows are sampled.
    """
    return df.sample(min(1.0, _SAMPLE_PER_SLICE * slices / max(df.count(), 1)), seed=0)


def compute_slice_boundaries(
    sample: DataFrame, columns: Sequence[str], slices: int
) -> list[list[int]]:
    """Compute quantiles for each non-null integer column of a ``sample_for_boundaries`` result.

    A value frequent enough to fill two slices appears more than once in the boundaries.
    """
    table = sample.select(*columns).toArrow()
    step = max(1, len(table) // slices)
    return [np.sort(column.to_numpy())[step::step].tolist() for column in table.columns]


def with_slice(
    df: DataFrame, column: str, boundaries: Iterable[int], name: str
) -> DataFrame:
    """Add a slice index by bucketizing a numeric column at the given boundaries."""
    splits = sorted({-math.inf, 0.0, *map(float, boundaries), math.inf})
    bucketized = Bucketizer(splits=splits, inputCol=column, outputCol=name).transform(
        df
    )
    return bucketized.withColumn(name, coalesce(col(name).cast("int"), lit(0)))
