"""Reassemble multiline CSV records from files that are split across many tasks.

A multiline record starts on a line with an odd number of quotes and ends on the next such line.
These odd-quote lines divide a file into segments (the ``stretch`` column). A segment is a
*candidate* if its quoting allows it to be a single record::

    1,"Ana        odd: starts segment 1, which is a candidate
    Bel",x        odd: ends segment 1 and starts segment 2 ...
    2,"Bo",y           ... which is not, as this line is invalid inside a quoted field

Adjacent segments share a line and cannot both be records, so in a run of candidates every other
one is a record. This produces the same records as parsing the file sequentially.

A first scan inspects only the odd-quote lines. A block that has none and is not inside a candidate
is ``plain``: each of its lines is a record, and it never leaves the JVM. The other blocks pass
through Python once. No record crosses a non-candidate segment, so a task can locally resolve all
lines between the first and last non-candidate segments of its block. Only the few boundary lines
(flagged ``edge``), which depend on the adjacent blocks, are shuffled.

A task resolves lines batch by batch and buffers only those that may belong to an incomplete record.
An oversized buffer is flushed as boundary lines, so memory use is independent of block size.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    floor,
    inline,
    is_valid_utf8,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from musterbook.functions.csv_fields import has_valid_quoting
from musterbook.operators.frames import materialized, union_all
from musterbook.operators.running import PRECEDING_FRAME, with_running_totals
from musterbook.operators.skew import salted_join
from musterbook.session import pin_file_splits

_STRETCHES_PER_SLICE = 2**16

# Above this size, buffered lines are resolved in the shuffle instead. Results are unaffected.
_HELD_BYTES = 8 * 2**20


def join_quoted_lines(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Combine lines into newline-terminated chunks of whole records, nearly always one per chunk.

    ``lines`` must come directly from a text scan, with each line's file ``block`` start offset and
    ``block_bytes``. Returns the file keys, ``position``, ``value`` and a ``valid`` UTF-8 flag.
    Positions start at 0 and increase by at least one per line. Record boundaries depend only on
    quoting, regardless of record length.
    """
    pin_file_splits(lines.sparkSession)
    block_id = col("block_name")
    lines = lines.withColumn("block_name", xxhash64(*file_keys, "block", "block_bytes"))
    numbered = lines.withColumn("number", monotonically_increasing_id())
    blocks = materialized(_classify_blocks(numbered, file_keys))
    # Safe to collect: one row per file split, no more than Spark itself lists to plan the scan.
    block_flags = blocks.select(block_id, "plain", "continued").collect()
    quoted_ids = [row.block_name for row in block_flags if not row.plain]
    plain_ids = [row.block_name for row in block_flags if row.plain]
    error = raise_error("a file or its splits changed while it was being read")
    is_plain = block_id.isin(plain_ids) | when(
        block_id.isin(quoted_ids), False
    ).otherwise(error)
    continued = block_id.isin([row.block_name for row in block_flags if row.continued])

    dfs = (
        [_reassemble_records(lines.filter(~is_plain), file_keys, continued)]
        if quoted_ids
        else []
    )
    if plain_ids or not dfs:
        plain_df = salted_join(numbered.filter(is_plain), blocks, ["block_name"])
        position = _first_line_position() + col("number") - col("first_number")
        dfs.append(
            with_utf8_flag(
                plain_df.select(*file_keys, "value", position.alias("position"))
            )
        )
    return union_all(dfs).withColumn("value", concat("value", lit("\n")))


def with_utf8_flag(df: DataFrame) -> DataFrame:
    """Add a ``valid`` column indicating whether ``value`` is valid UTF-8."""
    return df.withColumn("valid", is_valid_utf8("value"))


def _first_line_position() -> Column:
    """Return a block's first line position: one past its first byte, or 0 at the file start."""
    return col("block") + (col("block") > 0).cast("bigint")


def _classify_blocks(numbered: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Compute ``first_number`` and the ``plain`` and ``continued`` flags for each ``block_name``.

    A block is continued if the odd-quote lines on both sides of its start could share a record.
    """
    odd_line_number = when(col("odd"), col("number"))
    flags = _quote_flags()
    blocks = numbered.withColumn("odd", _has_odd_quote_count()).groupBy(
        *file_keys, "block", "block_name"
    )
    summaries = blocks.agg(
        F.min("number").alias("first_number"),
        min_by(when(col("odd"), flags["closes"]), odd_line_number).alias("closes"),
        max_by(when(col("odd"), flags["open"]), odd_line_number).alias("open"),
    )

    def get_nearest_flag(flag: str, order: Column) -> Column:
        window = (
            Window.partitionBy(*file_keys).orderBy(order).rowsBetween(*PRECEDING_FRAME)
        )
        return coalesce(last(flag, ignorenulls=True).over(window), lit(False))

    next_closes = coalesce("closes", get_nearest_flag("closes", desc("block")))
    continued = get_nearest_flag("open", asc("block")) & next_closes
    is_plain = (col("open").isNull() & ~continued).alias("plain")
    return summaries.select(
        "block_name", "first_number", is_plain, continued.alias("continued")
    )


def _reassemble_records(
    lines: DataFrame, file_keys: Sequence[str], continued: Column
) -> DataFrame:
    location_columns = [*file_keys, "block", _first_line_position().alias("position")]
    input_df = lines.select(
        *location_columns, "value", "block_name", continued.alias("continued")
    )
    output_schema = lines.select(
        *location_columns, "value", lit(True).alias("edge")
    ).schema
    parsed = _with_quote_flags(input_df).mapInArrow(
        _make_block_reader(file_keys), output_schema
    )
    # Boundary lines and invalid chunks are rare, so filters on their flags skip most Parquet pages.
    staged = materialized(with_utf8_flag(parsed))
    resolved = staged.filter(~col("edge")).drop("block", "edge")
    boundary_lines = staged.filter("edge").drop("edge", "valid")
    if boundary_lines.dropna(subset="value").isEmpty():
        return resolved
    return resolved.unionByName(
        with_utf8_flag(_merge_record_lines(boundary_lines, file_keys))
    )


def _has_odd_quote_count() -> Column:
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    return line.isNotNull() & (quote_count % 2 == 1)


def _quote_flags() -> dict[str, Column]:
    """Flag whether a line can leave its segment ``open`` and whether it ``closes`` the prior one."""
    line = col("value")
    odd = col("odd")
    quote = lit('"')
    stays_open = has_valid_quoting(concat(when(odd, "").otherwise(quote), line, quote))
    closes = has_valid_quoting(concat(quote, regexp_replace(line, r"\r\z", "")))
    return {
        "open": line.isNotNull() & (~line.contains(quote) | stays_open),
        "closes": odd & closes,
    }


def _with_quote_flags(lines: DataFrame) -> DataFrame:
    return lines.withColumn("odd", _has_odd_quote_count()).withColumns(_quote_flags())


def _make_block_reader(file_keys: Sequence[str]) -> Callable:
    """Build the ``mapInArrow`` function that yields each block's resolved chunks and boundary lines.

    A task keeps one Arrow batch and the buffered lines in memory. The function is a closure so that
    executors do not need this package installed.
    """

    def flag_candidate_segments(
        lines: pa.Table, odd: np.ndarray, continued: bool
    ) -> np.ndarray:
        """Flag the segments that could be a record. The first qualifies only if ``continued``."""
        stays_open = np.bincount(np.cumsum(odd), ~lines["open"].to_numpy()) == 0
        stays_open[0] &= continued
        return stays_open & np.append(lines["closes"].to_numpy()[odd], True)

    def find_resolved_range(odd: np.ndarray, is_candidate: np.ndarray) -> slice:
        """Return the line range from inside the first non-candidate segment to inside the last."""
        bounds = np.r_[-1, np.flatnonzero(odd), len(odd)]
        rejected = np.flatnonzero(~is_candidate)
        return slice(bounds[rejected[0]] + 1, bounds[rejected[-1] + 1])

    def build_output(
        locations: pa.Table, values: pa.Array, is_boundary: bool
    ) -> pa.Table:
        return (
            locations.select([*file_keys, "block", "position"])
            .append_column("value", values)
            .append_column("edge", pa.repeat(is_boundary, len(locations)))
        )

    def emit_boundary_lines(lines: pa.Table) -> Iterator[pa.Table]:
        if len(lines):
            yield build_output(lines, lines["value"], is_boundary=True)

    def emit_chunks(lines: pa.Table, offsets: np.ndarray) -> Iterator[pa.Table]:
        if len(lines):
            texts = lines["value"].combine_chunks()
            grouped = pa.ListArray.from_arrays(np.append(offsets, len(lines)), texts)
            yield build_output(
                lines.take(offsets), pc.binary_join(grouped, "\n"), is_boundary=False
            )

    def build_sentinel(lines: pa.Table) -> pa.Table:
        """Build a null boundary line that marks a run of resolved lines, so no record spans it."""
        return build_output(
            lines[:1], pa.nulls(1, lines["value"].type), is_boundary=True
        )

    def read_block(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
        line_count, in_resolved_run = 0, False
        for batch in batches:
            if not line_count:
                buffer = batch[:0]
                continued = batch["continued"][0].as_py()
            positions = pc.add(
                batch["position"], np.arange(line_count, line_count + len(batch))
            )
            numbered = batch.set_column(
                len(file_keys) + 1, batch.field("position"), positions
            )
            buffer = pa.concat_tables([buffer, numbered])
            line_count = line_count + len(batch)

            odd = buffer["odd"].to_numpy()
            is_candidate = flag_candidate_segments(buffer, odd, continued)
            if not is_candidate.all():
                resolved = find_resolved_range(odd, is_candidate)
                # A line starts a chunk unless it continues or ends a candidate segment.
                is_chunk_start = ~is_candidate[np.cumsum(odd) - odd]
                yield from emit_boundary_lines(buffer[: resolved.start])
                yield from emit_chunks(
                    buffer[resolved], np.flatnonzero(is_chunk_start[resolved])
                )
                if len(buffer[resolved]) and not in_resolved_run:
                    yield build_sentinel(buffer[resolved])
                    in_resolved_run = True
                buffer, continued = buffer[resolved.stop :], False
            if buffer.nbytes > _HELD_BYTES:
                yield from emit_boundary_lines(buffer)
                buffer = buffer[:0]
                continued = True
                in_resolved_run = False
        yield from emit_boundary_lines(buffer)

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Split the batches at block boundaries."""
        for batch in filter(len, batches):
            block_ids = batch["block_name"].to_numpy()
            changes = np.flatnonzero(block_ids[1:] != block_ids[:-1])
            for start, stop in pairwise([0, *(changes + 1), len(batch)]):
                yield pa.Table.from_batches([batch[start:stop]])

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tables in groupby(
            split_by_block(batches), lambda t: t["block_name"][0].as_py()
        ):
            for output in read_block(tables):
                yield from output.to_batches()

    return read_blocks


def _merge_record_lines(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Merge any number of unordered lines into one row per record."""
    counts = {"stretch": col("odd").cast("int")}
    lines = with_running_totals(
        _with_quote_flags(lines), file_keys, "block", ["position"], counts
    )
    lines = materialized(lines)

    # A record consists of all lines in its segment plus the next segment's odd-quote line.
    record = col("record")
    odd = lit(True)
    even = lit(False)
    line_keys = stack(lit(3), record, odd, record, even, record + 1, odd).alias(
        "stretch", "odd"
    )
    record_lookup = materialized(
        _find_record_segments(lines, file_keys).select("*", line_keys)
    )
    tagged = salted_join(lines, record_lookup, [*file_keys, "stretch", "odd"], "left")
    tagged = tagged.dropna(subset="value").select(
        *file_keys, record, "position", "value"
    )

    sorted_lines = sort_array(collect_list(struct("position", "value")))["value"]
    merged = (
        tagged.filter(record.isNotNull())
        .groupBy(*file_keys, record)
        .agg(
            F.min("position").alias("position"),
            array_join(sorted_lines, "\n").alias("value"),
        )
    )
    return tagged.filter(record.isNull()).unionByName(merged).drop("record")


def _find_record_segments(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return the numbers of the segments that form a record, in the ``record`` column."""
    odd, segment = col("odd"), col("stretch")
    current = struct(segment.alias("record"), col("open").alias("fits"))
    previous = struct((segment - 1).alias("record"), col("closes").alias("fits"))
    memberships = when(odd, array(current, previous)).otherwise(array(current))

    record = col("record")
    is_candidate = col("possible")
    is_complete = bool_and("fits") & (count_if(odd) == 2)
    segments = (
        lines.select("*", inline(memberships))
        .groupBy(*file_keys, record)
        .agg(is_complete.alias("possible"))
        .withColumn("slice", floor(record / _STRETCHES_PER_SLICE))
    )
    run_start = {"before_run": when(~is_candidate, record)}
    runs = with_running_totals(segments, file_keys, "slice", ["record"], {}, run_start)
    is_odd_in_run = (record - col("before_run")) % 2 == 1
    return runs.filter(is_candidate & is_odd_in_run).select(*file_keys, record)
