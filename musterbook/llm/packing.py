"""Pack document pieces into fixed-length training sequences without splitting them further.

The result matches a single global best-fit-decreasing run, rather than one run per partition.
Spark builds a histogram of piece lengths, and ``best_fit`` turns it into a packing plan. Spark then
assigns row numbers within each length and joins to the plan to find each piece's placement.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from musterbook.llm.best_fit import Placement, best_fit_decreasing
from musterbook.llm.documents import stored
from musterbook.operators.frames import create_literal_df
from musterbook.operators.running import with_running_totals, get_slice_count


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece (``doc_id``, ``piece``, ``length``).

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are
    placed in a deterministic pseudo-random order, and duplicate rows are each packed. Other
    columns are preserved, and empty input returns no rows. Raises ``ValueError`` if a length is
    null or outside 1 to ``capacity``.
    """
    spark = pieces_df.sparkSession
    pieces_df = stored(pieces_df.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(pieces_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )

    plan_schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan_df = create_literal_df(
        spark, best_fit_decreasing(length_counts, capacity), plan_schema
    )
    item_idx = col("number") - 1
    placed_df = _add_row_number_by_length(pieces_df, length_counts).join(
        broadcast(plan_df), "length"
    )
    placed_df = placed_df.filter(
        (item_idx >= col("first_item")) & (item_idx < col("stop_item"))
    )
    return placed_df.withColumn("nth", item_idx - col("first_item")).select(
        "row.*",
        expr("first_bin + nth div per_bin").alias("sequence_id"),
        expr("used + nth % per_bin * length").alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id`` with ``ids``, ``length`` and ``pieces``.

    ``pieces`` records the document boundaries needed to mask cross-document attention.
    """
    placement = struct("offset", "length", "doc_id", "piece").alias("place")
    sorted_parts = sort_array(collect_list(struct(placement, "ids"))).alias("parts")
    grouped_df = packed_df.groupBy("sequence_id").agg(
        sorted_parts, F.sum("length").alias("length")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    pieces = col("parts.place").alias("pieces")
    return grouped_df.select("sequence_id", token_ids.alias("ids"), "length", pieces)


def _add_row_number_by_length(
    pieces_df: DataFrame, length_counts: dict[int, int]
) -> DataFrame:
    """Assign each ``row`` a ``number`` within its length, splitting frequent lengths to avoid skew."""
    spark = pieces_df.sparkSession
    rows_per_slice = sum(length_counts.values()) // get_slice_count(spark) + 1
    slice_counts = [
        (length, count // rows_per_slice + 1) for length, count in length_counts.items()
    ]
    slice_counts_df = create_literal_df(
        spark, slice_counts, "length bigint, ways bigint"
    )
    hashed_df = pieces_df.select(
        struct("*").alias("row"), "length", xxhash64("*").alias("draw")
    )
    # Slices are contiguous hash ranges, so row order does not depend on the slice count.
    slice_id = shiftright(shiftright("draw", 32) * col("ways"), 32)
    sliced_df = hashed_df.join(broadcast(slice_counts_df), "length").withColumn(
        "slice", slice_id
    )
    return with_running_totals(
        sliced_df, ["length"], "slice", ["draw"], {"number": lit(1)}
    )
