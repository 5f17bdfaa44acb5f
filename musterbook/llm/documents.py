"""The input contract for document tables, and helpers for joining results back to them.

A document table has an integer ``doc_id`` and a string ``text``. Both allow nulls and duplicates:

- A document is identified by its id and text. Rows that match on both are the same document and
  get the same result.
- Documents are ordered by id, nulls last. Different texts with the same id are ordered by hash.
- A null text is treated as empty. Each text is processed in full by one task, whatever its length.
- Other columns are never read. Operators that return the documents pass them through, and result
  columns overwrite input columns of the same name.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from musterbook.llm.arrays import unnest
from musterbook.operators.frames import materialized
from musterbook.operators.skew import fits_broadcast, find_hot_key_hashes, salted_join

# Composite key that identifies a document and defines its sort order.
DOC_KEY = ("rank", "variant")

_MAX_RANK = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def key_columns(scope: str | None = None) -> list[Column]:
    """Build the ``DOC_KEY`` columns. Rows that differ in the ``scope`` column get distinct keys."""
    rank = coalesce(col("doc_id").cast("bigint"), lit(_MAX_RANK))
    variant = xxhash64("text", xxhash64(scope)) if scope else xxhash64("text")
    return [rank.alias("rank"), variant.alias("variant")]


def stored(rows: DataFrame) -> DataFrame:
    """Materialize rows to shared storage and clean up shuffle files that are no longer needed."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialized(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_unused_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once."""
    temp_col = get_unused_column_name(rows, "fields")
    with_struct = rows.withColumn(temp_col, struct_expr)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    output_col: str,
    scope: str | None = None,
    once_each: bool = False,
) -> DataFrame:
    """Left join ``findings`` on ``DOC_KEY`` as a struct column, null for unmatched documents.

    With ``once_each``, deduplicate each document's rows, keeping the one whose other columns sort
    first when serialized as JSON.
    """
    join_keys = [get_unused_column_name(docs, key) for key in DOC_KEY]
    keyed_docs = docs.withColumns(dict(zip(join_keys, key_columns(scope))))
    finding_structs = findings.select(
        *DOC_KEY, struct(*findings.drop(*DOC_KEY).columns)
    ).toDF(*join_keys, output_col)
    if not once_each:
        return _join_skewed_documents(keyed_docs, finding_structs, join_keys).drop(
            *join_keys
        )
    # Spark also applies this window limit per task, so duplicates are dropped before the shuffle.
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy(output_col))
    with_sort_key = keyed_docs.withColumn(
        output_col, expr("to_json(struct(* EXCEPT (text)))")
    )
    deduplicated = (
        with_sort_key.withColumn(output_col, row_number)
        .filter(col(output_col) == 1)
        .drop(output_col)
    )
    return deduplicated.join(finding_structs, join_keys, "left").drop(*join_keys)


def _join_skewed_documents(
    docs: DataFrame, findings: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left join on rank and variant, salting heavily duplicated documents across tasks.

    A hot document key implies a hot id, so skew detection reads no text unless an id is hot.
    """
    if fits_broadcast(findings) or find_hot_key_hashes(docs, join_keys[:1]):
        return salted_join(docs, findings, join_keys, "left", salt_columns=join_keys)
    return docs.join(findings, join_keys, "left")


def aggregate_document_flags(items: DataFrame) -> DataFrame:
    """Aggregate rows of ``DOC_KEY`` and ``item`` index into one ``flags`` bitset per document."""
    blocks = items.groupBy(*DOC_KEY, shiftright("item", 6).alias("block"))
    bitmasks = blocks.agg(bit_or(expr("shiftleft(1L, item % 64)")).alias("bits"))
    return bitmasks.groupBy(*DOC_KEY).agg(
        collect_list(struct("block", "bits")).alias("flags")
    )


def unpack_flags(flags: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Unpack a batch of ``flags`` bitsets into a boolean mask over items. Runs inside a task."""
    row_indices, blocks, bits = unnest(flags)
    set_bits = np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
    mask = np.zeros(offsets[-1], bool)
    mask[(offsets[row_indices] + 64 * blocks)[set_bits >> 6] + (set_bits & 63)] = True
    return mask
