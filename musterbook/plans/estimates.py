"""Fixed-size sketches that approximate the hires table, and a deterministic sample of it."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from musterbook.functions.calendar import Calendar
from musterbook.functions.grouping import total_level
from musterbook.functions.timestamps import to_epoch_seconds, from_epoch_seconds
from musterbook.operators.frames import collect_distinct_dates
from musterbook.plans.entries import select_complete_hires
from musterbook.session import get_shuffle_partitions
from musterbook.sources.schema import HIRE_COLUMNS

# Sketches have 2**14 entries, giving a standard error of 0.8% for counts and 0.004 for overlaps.
_SKETCH_BITS = 14

# Each scan task builds a partial sketch of its snapshot. This is the first-stage fan-in of the
# two-stage merge.
_SKETCHES_PER_MERGE = 1_000

# The rank error of a quantile is at most the number of hires divided by this value.
_QUANTILE_ACCURACY = 1_000


def employee_sketches(hires: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of employee ids per department and hire year."""
    year = F.year("hire_date").cast("bigint").alias("hire_year")
    sketch = hll_sketch_agg("id", _SKETCH_BITS).alias("sketch")
    return (
        select_complete_hires(hires, "department_id")
        .groupBy("department_id", year)
        .agg(sketch)
    )


def estimate_distinct_employees(sketches: DataFrame) -> DataFrame:
    """Estimate distinct employees from the sketches over a cube of department and hire year."""
    totals = sketches.cube("department_id", "hire_year").agg(
        total_level("department", "year"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("employees"),
    )
    return totals.select("total_level", "department_id", "hire_year", "employees")


def snapshot_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of the distinct rows in each snapshot."""
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    row_hash = xxhash64(*HIRE_COLUMNS, *(col(name).isNull() for name in HIRE_COLUMNS))
    return (
        snapshots.withColumn("tasks", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("snapshot_date", "tasks")
        .agg(theta_sketch_agg(row_hash, _SKETCH_BITS).alias("sketch"))
        .groupBy("snapshot_date")
        .agg(theta_union_agg("sketch", _SKETCH_BITS).alias("sketch"))
    )


def estimate_snapshot_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity between the rows of each pair of snapshots."""
    calendar = Calendar(collect_distinct_dates(sketches, "snapshot_date"))
    next_position = calendar.position(col("date_a")) + 1
    last_position = len(calendar.dates) - 1
    pairs = (
        sketches.toDF("date_a", "a")
        .filter(next_position <= last_position)
        .withColumn("later", explode(sequence(next_position, lit(last_position))))
        .withColumn("date_b", calendar.date_at(col("later")))
        .join(sketches.toDF("date_b", "b"), "date_b")
    )
    intersection = theta_sketch_estimate(theta_intersection("a", "b"))
    union = theta_sketch_estimate(theta_union("a", "b", _SKETCH_BITS + 2))
    return pairs.select(
        "date_a", "date_b", least(intersection / union, lit(1.0)).alias("overlap")
    )


def estimate_hire_time_quantiles(
    hires: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate the given percentiles of hire time for each department."""
    quantiles = [percentile / 100 for percentile in percentiles]
    seconds = percentile_approx(
        to_epoch_seconds(col("hire_date")), quantiles, _QUANTILE_ACCURACY
    )
    return (
        select_complete_hires(hires, "department_id")
        .distinct()
        .groupBy("department_id")
        .agg(count("*").alias("hires"), seconds.alias("seconds"))
        .select(
            "department_id", "hires", posexplode("seconds").alias("position", "second")
        )
        .select(
            "department_id",
            lit(list(percentiles))[col("position")].cast("bigint").alias("percentile"),
            "hires",
            from_epoch_seconds(col("second")).alias("hire_date"),
        )
    )


def find_frequent_pairs(hires: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Return the department and job pairs found in at least ``1 / support_denominator`` of rows.

    The pairs have low cardinality and are partially aggregated within each task, so exact counts
    cost no more than a sketch would.
    """
    return (
        hires.groupBy("department_id", "job_id")
        .agg(count("*").alias("row_estimate"))
        .withColumn("total_rows", hires.select(count("*")).scalar())
        .filter(col("row_estimate") * support_denominator >= col("total_rows"))
    )


def sample_by_department(
    hires: DataFrame, rate_denominator: int = 50, seed_text: str = "audit:"
) -> DataFrame:
    """Sample ``1 / rate_denominator`` of the employees in each department, rounded up.

    Employees with the smallest SHA-256 hashes of the seed text and id are selected, so the sample
    is reproducible. Hashes are uniformly distributed, so their prefixes form evenly sized buckets.
    All buckets are counted, but only the few the sample needs are sorted, each independently.
    """
    prefix_length = round(
        math.log(rate_denominator * get_shuffle_partitions(hires.sparkSession), 16)
    )
    id_hash = sha2(concat(lit(seed_text), col("id").cast("string")), 256)
    bucket = struct("department_id", id_hash.substr(1, prefix_length).alias("range"))
    # Counting and sampling reuse this shuffle, so the full set of hashes is computed only once.
    employees = (
        hires.select("department_id", "id")
        .distinct()
        .select(bucket.alias("cell"), "id")
    )
    employees = employees.repartition("cell")

    dept_window = Window.partitionBy("cell.department_id")
    sample_size = ceil(col("population") / rate_denominator)
    sampled_buckets = (
        employees.groupBy("cell")
        .agg(count("id").alias("ids"))
        .withColumn("population", F.sum("ids").over(dept_window))
        .withColumn(
            "before", F.sum("ids").over(dept_window.orderBy("cell.range")) - col("ids")
        )
        .filter(col("before") < sample_size)
    )
    sample_rank = col("before") + row_number().over(
        Window.partitionBy("cell").orderBy(id_hash)
    )
    return (
        employees.join(sampled_buckets, "cell")
        .select("cell.department_id", "id", sample_rank.alias("draw_no"), "population")
        .filter(col("draw_no") <= sample_size)
    )
