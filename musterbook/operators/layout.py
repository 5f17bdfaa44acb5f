"""Partitioning and file layout helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from musterbook.session import get_shuffle_partitions


def cluster_by_range(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows so that each file covers a narrow range of ``columns``.

    A filter on the leading column can then skip most files using Parquet statistics. A row hash is
    appended to the range key so that a very frequent value can span several files.
    """
    if not columns:
        return rows
    partitioned = rows.repartitionByRange(*columns, xxhash64(*rows.columns))
    return partitioned.sortWithinPartitions(*columns)


def spread_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition across all shuffle partitions, for work that is expensive for its input size.

    Spark would otherwise coalesce the small partitions and run the work in only a few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *columns)
