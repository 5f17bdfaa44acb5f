"""Expressions for use inside aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, grouping_id, lit, when


def total_level(first_subtotal: str, second_subtotal: str) -> Column:
    """Label the grouping level of a two-column cube: detail, either given subtotal, or all."""
    labels = array(*map(lit, ("detail", first_subtotal, second_subtotal, "all")))
    return labels[grouping_id().cast("int")].alias("total_level")


def has_multiple_values(column: str) -> Column:
    """Check whether the column has multiple distinct values in the group, counting null as one."""
    non_null_count = count(column)
    return (non_null_count > 0) & (
        (non_null_count < count("*")) | (F.min(column) != F.max(column))
    )


def single_value_or_null(column: str) -> Column:
    """Return the column's distinct non-null value if the group has exactly one, else null."""
    return when(F.min(column) == F.max(column), F.min(column))
