"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from musterbook.storage import Location


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from driver-side rows, such as job results."""
    struct = StructType.fromDDL(schema)
    if not rows:
        return create_empty_df(spark, struct)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), struct.names), struct
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nulls = [lit(None).cast(field.dataType).alias(field.name) for field in struct]
    return spark.range(0).select(*nulls).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def collect_distinct_dates(rows: DataFrame, column: str) -> list[date]:
    """Collect a column's sorted distinct dates. Cardinality is low regardless of table size."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def add_counts(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union count tables with the same schema and sum their counts by key."""
    sums = [F.sum(name).alias(name) for name in dfs[0].columns if name not in keys]
    return union_all(dfs).groupBy(*keys).agg(*sums)


def materialized(rows: DataFrame) -> DataFrame:
    """Eagerly materialize rows as Parquet in shared storage, so they survive executor loss.

    Unlike a checkpoint, files have accurate size statistics, so Spark broadcasts them if and only
    if they are small.
    """
    spark = rows.sparkSession
    temp_path = str(Location.temporary(spark))
    rows.write.mode("append").parquet(temp_path)
    return spark.read.schema(rows.schema).parquet(temp_path)
