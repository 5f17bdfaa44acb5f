"""Edit distance similarity self-join that avoids comparing every pair of texts.

If two texts are at most k edits apart and the shorter is split into k + 1 segments, one segment
appears unchanged in the other near the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011).
An oversized bucket can therefore be split into buckets of texts that share a segment. Removing that
segment leaves two matching texts at most k edits apart, so splitting can repeat until every bucket
is small. There are no false negatives, and all candidate pairs are verified on the full texts.

A text enters a bucket on one of two sides: the index side (``cut``), which is segmented, or the
probe side, which is searched for those segments and is ``extra`` characters longer. ``rest`` is the
part of the text that has not been matched yet.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    reverse,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from musterbook.functions.text import common_prefix_length
from musterbook.operators.frames import materialized, union_all
from musterbook.operators.layout import spread_by
from musterbook.operators.skew import salted_join

# Up to this many comparisons, comparing a bucket directly is cheaper than splitting it again.
COMPARISONS_PER_BUCKET = 2_000


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or -1 if it exceeds ``max_edits``."""
    return when(left == right, 0).otherwise(levenshtein(left, right, max_edits))


def find_similar_texts(
    texts: DataFrame,
    keys: Sequence[str],
    max_edits: int,
    comparisons_per_bucket: int = COMPARISONS_PER_BUCKET,
) -> DataFrame:
    """Find pairs of distinct ``text`` values that share ``keys`` and are within ``max_edits``.

    Returns one row per pair with the keys, ``text_a``, ``text_b`` (the greater) and ``distance``.
    """
    entries = _build_initial_buckets(
        texts.select(*keys, "text").distinct(), keys, max_edits
    )
    matches = []
    while True:
        entries = materialized(entries)
        buckets = materialized(
            _compute_bucket_sizes(entries, max_edits, comparisons_per_bucket)
        )
        small = buckets.filter(~col("crowded"))
        oversized = buckets.filter("crowded")
        to_compare = salted_join(entries, small, ["bucket"], "left_semi")
        matches.append(_compare_candidates(to_compare, keys, max_edits))
        if oversized.isEmpty():
            return union_all(matches).distinct()
        to_split = materialized(
            salted_join(entries, oversized, ["bucket"], "left_semi")
        )
        entries = _split_buckets(_strip_common_affixes(to_split), max_edits)


def _remaining_length() -> Column:
    """Return the unmatched length of the index-side texts, which is constant within a bucket."""
    return length("rest") - col("extra")


def _build_initial_buckets(
    texts: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Bucket texts by key and index-side text length."""
    sides = [(True, 0), *((False, extra) for extra in range(max_edits + 1))]
    side_structs = [
        struct(lit(cut).alias("cut"), lit(n).alias("extra")) for cut, n in sides
    ]
    return (
        texts.select("*", col("text").alias("rest"), inline(array(*side_structs)))
        .filter(_remaining_length() >= 0)
        .withColumn("bucket", xxhash64(*keys, _remaining_length()))
    )


def _compute_bucket_sizes(
    entries: DataFrame, max_edits: int, max_comparisons: int
) -> DataFrame:
    """Return the buckets that can contain a pair, flagging those that need to be split.

    Texts with at most ``max_edits`` characters left are all close, so they are compared directly.
    """
    sizes = entries.groupBy("bucket").agg(
        count_if("cut").cast("double").alias("cut_texts"),
        count_if(~col("cut")).alias("searched_texts"),
        F.min(_remaining_length()).alias("length"),
    )
    index_count = col("cut_texts")
    probe_count = col("searched_texts")
    # Each index-side text also appears on the probe side, and a self-match is not a pair.
    candidate_buckets = sizes.filter((index_count > 0) & (probe_count > 1))
    needs_split = (index_count * probe_count > max_comparisons) & (
        col("length") > max_edits
    )
    return candidate_buckets.select("bucket", needs_split.alias("crowded"))


def _compare_candidates(
    entries: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    entries = spread_by(entries, ["bucket", *keys])
    index_df = entries.filter("cut").select("bucket", *keys, "text")
    probe_df = entries.filter(~col("cut")).select(
        "bucket", *keys, col("text").alias("other")
    )
    return (
        index_df.join(probe_df, ["bucket", *keys])
        .select(
            *keys,
            least("text", "other").alias("text_a"),
            greatest("text", "other").alias("text_b"),
            bounded_edit_distance(col("text"), col("other"), max_edits).alias(
                "distance"
            ),
        )
        .filter(col("distance") > 0)
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, since they cannot distinguish its texts."""
    reversed_rest = reverse("rest")
    affixes = entries.groupBy("bucket").agg(
        common_prefix_length(F.min("rest"), F.max("rest")).alias("head"),
        common_prefix_length(F.min(reversed_rest), F.max(reversed_rest)).alias("tail"),
    )
    prefix_len = least("head", _remaining_length())
    suffix_len = least("tail", _remaining_length() - prefix_len)
    middle = col("rest").substr(
        prefix_len + 1, length("rest") - prefix_len - suffix_len
    )
    trimmed = salted_join(entries, materialized(affixes), ["bucket"]).withColumn(
        "rest", middle
    )
    return trimmed.drop("head", "tail")


def _split_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Rebucket texts by segment, emitting probe-side texts once per candidate segment offset."""
    segment = col("piece")
    extra = col("extra")
    rest = col("rest")
    # At least one shared segment has no more edits than segments on each side, bounding the shift.
    num_after = max_edits - segment
    shifts = sequence(
        greatest(-segment, extra - num_after), least(segment, extra + num_after)
    )
    exploded = (
        entries.withColumn("length", _remaining_length())
        .withColumn("piece", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("shift", explode(when(col("cut"), array(lit(0))).otherwise(shifts)))
    )
    start, end = (
        floor(boundary * col("length") / (max_edits + 1)).cast("int") + col("shift")
        for boundary in (segment, segment + 1)
    )
    updates = {
        "bucket": xxhash64("bucket", segment, rest.substr(start + 1, end - start)),
        "rest": concat(F.left(rest, start), substr(rest, end + 1)),
    }
    return exploded.withColumns(updates).select(*entries.columns)
