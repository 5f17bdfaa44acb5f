"""Joins that handle skewed keys."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from musterbook.operators.frames import materialized
from musterbook.operators.layout import spread_by
from musterbook.session import broadcast_limit, get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. Results never depend on which rows are sampled.
_SAMPLED_SHARE = 0.01

# A key with fewer occurrences than this in the sample is too small to slow a task down.
_MIN_SIGHTINGS = 100

# The same threshold in unsampled rows. Omitting smaller keys from the key counts does not reduce
# the salting of the remaining keys.
MIN_HOT_ROWS = round(_MIN_SIGHTINGS / _SAMPLED_SHARE)

_ROWS_PER_BLOCK = 64


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its estimated size, in units of half a shuffle partition.

    A hot key fills at least half a partition, so there are at most two per partition. No other
    keys are collected to the driver.
    """
    sample = rows.sample(_SAMPLED_SHARE, seed=0)
    return _collect_hot_keys(
        sample.groupBy(xxhash64(*keys).alias("key")).count(), _MIN_SIGHTINGS
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= broadcast_limit(rows.sparkSession)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    salt_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``rows`` to a table with few rows per key, salting hot keys across many partitions.

    Both sides may be of any size. If ``lookup`` is small, it is broadcast and no salting is needed.
    Otherwise ``rows`` is scanned an extra time to detect hot keys, so it should be file-backed, and
    only the ``lookup`` rows for those keys are replicated. Pass ``key_counts``, each key's ``count``
    in ``rows``, to skip that scan. The salt is derived from each row's source partition and its
    ``salt_columns``, which default to all columns.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of unmatched hot keys")
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    if key_counts is None:
        hot_keys = find_hot_key_hashes(rows, keys)
    else:
        counts = key_counts.select(xxhash64(*keys).alias("key"), "count")
        hot_keys = _collect_hot_keys(counts, MIN_HOT_ROWS)
    if not hot_keys:
        return rows.join(lookup, list(keys), how)
    num_buckets = _salt_bucket_count(xxhash64(*keys), hot_keys)
    # The partition id separates exact duplicates and, unlike a random salt, is stable on retry.
    salt = pmod(
        F.hash(spark_partition_id(), *(salt_columns or rows.columns)), num_buckets
    )
    # Make the name longer than every existing column name to avoid a collision.
    salt_name = "_salt".ljust(1 + max(map(len, rows.columns + lookup.columns)), "_")
    replicated = lookup.withColumn(
        salt_name, explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        rows.withColumn(salt_name, salt)
        .join(replicated, [*keys, salt_name], how)
        .drop(salt_name)
    )


def block_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join in which a single key may produce a very large output.

    The right rows of such a key are hashed into blocks, and the left rows are replicated to each
    block. Both sides are scanned more than once, so they should be file-backed.
    """
    sizes = right.groupBy(*keys).agg(
        ceil(F.count("*") / _ROWS_PER_BLOCK).alias("_blocks")
    )
    hot_keys = materialized(sizes.filter(col("_blocks") > 1))
    if hot_keys.isEmpty():
        return left.join(right, list(keys))

    join_keys = [*keys, "_block"]
    num_blocks = coalesce("_blocks", lit(1))

    def assign_blocks(rows: DataFrame, block: Column) -> DataFrame:
        # Repartition before replicating, so that no single task produces all copies of a key.
        with_counts = spread_by(salted_join(rows, hot_keys, keys, "left"), rows.columns)
        return spread_by(
            with_counts.withColumn("_block", block).drop("_blocks"), join_keys
        )

    replicated_left = assign_blocks(left, explode(sequence(lit(0), num_blocks - 1)))
    hashed_right = assign_blocks(right, pmod(xxhash64(*right.columns), num_blocks))
    return replicated_left.join(hashed_right, join_keys).drop("_block")


def filter_duplicate_key_rows(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows with a duplicate non-null key. Detection scans only the key column."""
    duplicate_keys = rows.groupBy(key).count().filter(col("count") > 1).select(key)
    return salted_join(rows, materialized(duplicate_keys), [key], "left_semi")


def _collect_hot_keys(counts: DataFrame, min_count: float) -> dict[int, int]:
    half_partitions = 2 * get_shuffle_partitions(counts.sparkSession)
    skew_factor = floor(
        col("count") * half_partitions / counts.select(F.sum("count")).scalar()
    )
    hot_keys = counts.filter((col("count") >= min_count) & (skew_factor > 0))
    return dict(hot_keys.select("key", skew_factor).collect())


def _salt_bucket_count(key_hash: Column, hot_keys: Mapping[int, int]) -> Column:
    """Return each key's salt bucket count, sized so a bucket is a small fraction of a partition.

    The counts are powers of two, so that a few set lookups cover any number of hot keys.
    """
    hashes_by_count = defaultdict(list)
    for hash_value, skew_factor in hot_keys.items():
        hashes_by_count[4 << skew_factor.bit_length()].append(hash_value)
    cases = [
        when(key_hash.isin(hashes), count) for count, hashes in hashes_by_count.items()
    ]
    return coalesce(*cases, lit(1))
