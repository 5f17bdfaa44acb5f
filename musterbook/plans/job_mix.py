"""Department similarity and clustering based on job mix.

Hires are aggregated once into counts per department and job. All later steps use those counts, so
they scale with the number of departments and jobs rather than the number of hires.
"""

import json

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from musterbook.operators.frames import materialized
from musterbook.operators.running import with_row_number
from musterbook.operators.skew import salted_join
from musterbook.plans.entries import select_complete_hires
from musterbook.session import get_shuffle_partitions

_ITERATIONS_PER_FIT = 100
_PROFILES_PER_TASK = 5_000


def count_job_hires(hires: DataFrame) -> DataFrame:
    """Count ``job_hires`` per department and job across all years."""
    rows = select_complete_hires(hires, "department_id", "job_id").distinct()
    return rows.groupBy("department_id", "job_id").agg(count("*").alias("job_hires"))


def compute_department_similarities(hires: DataFrame) -> DataFrame:
    """Compute the cosine similarity of job counts for each pair of departments sharing a job.

    This is a sparse matrix product: departments are joined only on jobs that both hired for, so
    every joined row contributes a term to the result.
    """
    weight = col("job_hires").cast("double")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("department_id")))
    normalized = materialized(
        count_job_hires(hires).select("job_id", "department_id", weight / norm)
    )
    left, right = (
        normalized.toDF("job_id", f"department_{side}", side) for side in "ab"
    )
    return (
        salted_join(left, right, ["job_id"])
        .filter(col("department_a") < col("department_b"))
        .groupBy("department_a", "department_b")
        .agg(
            count("*").alias("shared_jobs"),
            least(F.sum(col("a") * col("b")), lit(1.0)).alias("similarity"),
        )
    )


def department_segments(hires: DataFrame, num_segments: int = 10) -> DataFrame:
    """Cluster departments with k-means on their shares of hires per job.

    Each segment is labelled with its smallest department id, and ``distance`` is measured to its
    centroid. If there are at most ``num_segments`` distinct job mixes, each mix is its own segment.
    """
    total = F.sum("job_hires").over(Window.partitionBy("department_id"))
    shares = count_job_hires(hires).withColumns(
        {"hires": total, "share": col("job_hires") / total}
    )
    shares = materialized(shares)
    clusters = _cluster_profiles(_build_profiles(shares), num_segments)
    cluster_window = Window.partitionBy("cluster")
    assignments = clusters.select(
        "department_id",
        F.min("department_id").over(cluster_window).alias("segment"),
        count("*").over(cluster_window).alias("members"),
    )
    return _compute_centroid_distances(shares.join(assignments, "department_id"))


def _build_profiles(shares: DataFrame) -> DataFrame:
    """Build a dense array of each department's shares, with one element per job."""
    bucket = pmod("job_id", lit(get_shuffle_partitions(shares.sparkSession))).alias(
        "slice"
    )
    jobs = shares.select("job_id", bucket).distinct()
    by_position = map_from_entries(collect_list(struct("position", "share"))).alias(
        "shares"
    )
    profile = transform(
        sequence(lit(1).cast("bigint"), lit(jobs.count())),
        lambda position: coalesce(try_element_at("shares", position), lit(0.0)),
    )
    return materialized(
        shares.join(with_row_number(jobs, "slice", ["job_id"], "position"), "job_id")
        .groupBy("department_id")
        .agg(by_position)
        .select("department_id", profile.alias("profile"))
    )


def _cluster_profiles(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Assign each department a ``cluster``, with all clusters non-empty and converged."""
    num_distinct_profiles = profiles.select("profile").distinct().count()
    if num_distinct_profiles <= num_segments:
        return profiles.withColumnRenamed("profile", "cluster")
    # Seeded initialization is reproducible only with the same partitioning and row order.
    points = (
        profiles.repartition(
            1 + num_distinct_profiles // _PROFILES_PER_TASK, "department_id"
        )
        .sortWithinPartitions("department_id")
        .withColumn("features", array_to_vector("profile"))
    )
    kmeans = KMeans(k=num_segments, seed=0, tol=0.0, maxIter=_ITERATIONS_PER_FIT)
    return refine_clusters(points, kmeans.fit(points).clusterCenters(), num_segments)


def refine_clusters(
    points: DataFrame, centroids: list[np.ndarray], wanted: int
) -> DataFrame:
    """Run k-means from the given centroids until it converges with ``wanted`` non-empty clusters.

    A missing centroid is reseeded at the profile farthest from its assigned centroid. Every update
    lowers the sum of squared distances, so the loop terminates given enough distinct profiles.
    """
    while True:
        assigned = points.withColumn("nearest", _nearest_centroid(centroids)).select(
            "*", "nearest.*"
        )
        means = (
            assigned.groupBy("cluster").agg(Summarizer.mean(col("features"))).collect()
        )
        new_centroids = [mean.toArray() for _, mean in sorted(means)]
        if len(new_centroids) < wanted:
            new_centroids.append(
                np.array(assigned.orderBy(desc("squared"), "profile").first().profile)
            )
        elif np.allclose(new_centroids, centroids, rtol=0, atol=1e-12):
            return assigned
        centroids = new_centroids


def _nearest_centroid(centroids: list[np.ndarray]) -> Column:
    """Return the ``squared`` distance and ``cluster`` index of a profile's nearest centroid."""

    def compute_squared_distance(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
        total = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(total.alias("squared"), index.alias("cluster"))

    centroid_array = from_json(
        lit(json.dumps(np.array(centroids).tolist())), "array<array<double>>"
    )
    return array_min(transform(centroid_array, compute_squared_distance))


def _compute_centroid_distances(shares: DataFrame) -> DataFrame:
    """Compute each department's Euclidean distance to its segment's centroid.

    Starts from the centroid's squared norm and adjusts it only for the jobs the department has.
    """
    share, centroid = col("share"), col("centre")
    centroids = (
        shares.groupBy("segment", "job_id")
        .agg(F.sum(share / col("members")).alias("centre"))
        .withColumn(
            "squared_length",
            F.sum(centroid * centroid).over(Window.partitionBy("segment")),
        )
    )
    squared_distance = F.max("squared_length") + F.sum(share * (share - 2 * centroid))
    return (
        shares.join(centroids, ["segment", "job_id"])
        .groupBy("department_id", "hires", "segment")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("distance"))
    )
