"""SCD Type 2 dimensions for department and job names, and the facts that reference them.

``kind`` is ``department`` or ``job``. Each dimension has a surrogate key ``<kind>_key``, a natural
key ``<kind>_id``, the name in ``<kind>``, and a validity period from ``valid_from`` until
``valid_to``, which is null for the current version.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, to_date, xxhash64

from musterbook.operators.skew import salted_join
from musterbook.plans.entries import with_hire_date

_FACT_COLUMNS = ("id", "hire_date", "department_id", "job_id")


def build_scd2_dimension(snapshots: DataFrame, kind: str) -> DataFrame:
    """Build a dimension from lookup snapshots, with a new version whenever an id's name changes.

    If an id has several names on one date, the smallest is used. Dates without a name are ignored.
    """
    non_null = snapshots.filter(col(kind).isNotNull())
    by_date = non_null.groupBy("id", "snapshot_date").agg(F.min(kind).alias(kind))
    window = Window.partitionBy("id").orderBy("snapshot_date")
    with_previous = by_date.withColumn("before", lag(kind).over(window))
    return with_previous.filter(~col("before").eqNullSafe(col(kind))).select(
        xxhash64("id", "snapshot_date").alias(f"{kind}_key"),
        col("id").alias(f"{kind}_id"),
        kind,
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(window).alias("valid_to"),
        col("before").isNull().alias("is_first"),
    )


def build_hire_facts(
    hires: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Deduplicate hires and add the surrogate keys valid on the hire date, null for unknown ids.

    A hire that predates an id's first version uses that version. An undated hire uses the latest.
    """
    facts = with_hire_date(hires).select(*_FACT_COLUMNS).distinct()
    hire_date = to_date("hire_date")
    valid_to = col("valid_to")
    has_started = (
        hire_date.isNull() | col("is_first") | (hire_date >= col("valid_from"))
    )
    is_effective = has_started & (valid_to.isNull() | (hire_date < valid_to))
    for kind, dimension in dimensions.items():
        surrogate_key = col(f"{kind}_key")
        joined = salted_join(facts, dimension, [f"{kind}_id"], "left")
        facts = joined.filter(surrogate_key.isNull() | is_effective).select(
            *facts.columns, surrogate_key
        )
    return facts


def denormalize_facts(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace each surrogate key with its name and its effective date, ``<kind>_since``."""
    for kind, dimension in dimensions.items():
        names = dimension.select(
            f"{kind}_key", kind, col("valid_from").alias(f"{kind}_since")
        )
        facts = salted_join(facts, names, [f"{kind}_key"], "left").drop(f"{kind}_key")
    return facts
