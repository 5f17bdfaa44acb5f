"""Deterministic, size-limited stratified sampling of labelled rows for training classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    xxhash64,
)

MAX_CLASSES = 1000

# A text is oversized if it exceeds this fraction of its class's byte budget.
OVERSIZED_SHARE = 1 / 16

# Each class is prefiltered to about this multiple of the sample size before it is sorted.
_OVERSAMPLING = 2
_HASH_RANGE = 2**52


def sample_per_class(df: DataFrame, key_col: str, limit: int) -> tuple[DataFrame, dict]:
    """Return up to ``limit`` rows per non-null ``label``, and the total row count of each label.

    Rows are sampled by a hash of ``key_col``, returned as ``draw``, so each value is sampled at most
    once per label and the result does not depend on partitioning.
    """
    hashed = df.filter(col("label").isNotNull())
    hashed = hashed.withColumn("draw", pmod(xxhash64(key_col), lit(_HASH_RANGE)))
    counts = hashed.groupBy("label").agg(count("*"), approx_count_distinct("draw"))
    class_stats = counts.orderBy("label").take(MAX_CLASSES + 1)
    if len(class_stats) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} different values")
    if not class_stats:
        return hashed.limit(0), {}

    cutoffs = map_from_arrays(
        lit([label for label, _, _ in class_stats]),
        lit(
            [
                _HASH_RANGE * _OVERSAMPLING * limit / num_distinct
                for _, _, num_distinct in class_stats
            ]
        ),
    )
    candidates = hashed.filter(col("draw") < cutoffs[col("label")])
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked = candidates.dropDuplicates(["label", "draw"]).withColumn(
        "place", row_number
    )
    class_sizes = {label: size for label, size, _ in class_stats}
    return ranked.filter(col("place") <= limit).drop("place"), class_sizes


def limit_bytes_per_class(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Return the ``label`` and untruncated ``text`` of sampled rows, up to ``max_bytes`` per label.

    Oversized texts are ordered last so they do not displace smaller ones.
    """
    size = text_byte_length()
    class_window = Window.partitionBy("label").orderBy(
        size > OVERSIZED_SHARE * max_bytes, "draw", size
    )
    cumulative_bytes = F.sum(size).over(class_window)
    with_totals = sample.filter(size <= max_bytes).withColumn(
        "so_far", cumulative_bytes
    )
    return with_totals.filter(col("so_far") <= max_bytes).select("label", "text")


def text_byte_length() -> Column:
    return coalesce(octet_length("text"), lit(0))
