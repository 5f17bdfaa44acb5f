"""Read and write CSV files with headers, for exchanging tables with other tools."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    desc,
    format_string,
    inline,
    lit,
    raise_error,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from musterbook.functions.csv_fields import (
    parse_field,
    has_field_count,
    is_integer,
    is_number,
    split_fields,
)
from musterbook.operators.frames import materialized, union_all
from musterbook.operators.skew import salted_join
from musterbook.session import run_concurrently
from musterbook.sources.csv_records import (
    CHUNK_BYTES,
    read_file_chunks,
    extract_first_record,
    explode_records,
)
from musterbook.storage import DATA_FILE_GLOB, Location

Inputs = str | Mapping[str, str]

# RFC 4180 quoting with no whitespace trimming, which differs from Spark's defaults.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep files small, since most tools cannot split a file that contains quoted line breaks.
_ROWS_PER_FILE = 100_000

# Maximum number of distinct column orderings across the files of one input.
_MAX_HEADERS = 1000

# Inferred column kinds, narrowest first, mapped to their Spark types.
_SPARK_TYPE_BY_KIND = {
    "empty": "string",
    "integer": "bigint",
    "number": "double",
    "text": "string",
}


class UnreadableInputError(ValueError):
    """The files of a CSV input cannot be read as one table."""


def write_csv(
    df: DataFrame, output_dir: Location, quote_empty_text: bool = False
) -> None:
    """Overwrite a directory with ``df`` as CSV files, each with a header and LF line endings.

    Null is written as an empty field, as is '' unless ``quote_empty_text`` is set. Sort order is
    preserved when the files are read in name order. A failed write leaves the old files in place.
    """
    if output_dir.exists() and output_dir.count(DATA_FILE_GLOB) != output_dir.count(
        "part-*.csv"
    ):
        raise FileExistsError(
            f"{output_dir} holds files that are not from an earlier export"
        )
    staging_dir = output_dir.new_draft()
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
    writer.csv(
        str(staging_dir), lineSep="\n", emptyValue='""' if quote_empty_text else ""
    )
    output_dir.publish(staging_dir)


def read_csv(
    spark: SparkSession,
    inputs: Inputs,
    input_key: str | None = None,
    schema: StructType | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read a single CSV input, or the named input selected by ``input_key``.

    Files may differ in line endings (LF or CRLF), byte order mark and column order. Output columns
    follow ``schema`` if given, otherwise the first file. Each ``key=value`` directory level adds a
    partition column. Without a schema every column is a string. Empty fields are null.

    Files with invalid UTF-8 or mismatched column names are rejected eagerly. A record that
    violates RFC 4180 or does not match its header fails the job that reads it.
    """
    chunks, partition_keys = _read_chunks(
        spark, _resolve_input_path(inputs, input_key), chunk_bytes
    )
    is_first = col("position") == 0
    text = col("record_text")
    is_utf8 = col("valid")
    # Extract headers and check encoding in one pass; invalid UTF-8 yields null names.
    headers = chunks.filter(is_first | ~is_utf8).select(
        "path", when(is_utf8, _parse_header_names()).alias("names")
    )
    headers = materialized(headers)
    names, *other_headers = _collect_validated_headers(headers)

    records = explode_records(chunks).filter(~is_first & (text != ""))
    positions = lit(list(range(1, len(names) + 1)))
    if other_headers:
        header_positions = transform(
            lit(names), lambda name: array_position("names", name)
        )
        positions_df = headers.select(
            "path", header_positions.cast("array<int>").alias("places")
        )
        records, positions = salted_join(records, positions_df, ["path"]), col("places")

    error_message = format_string("%s has a malformed record: %.200s", "path", text)
    fields = when(has_field_count(text, len(names)), split_fields(text))
    split_df = records.withColumn(
        "fields", fields.otherwise(raise_error(error_message))
    )
    # Unquoting references a field six times, so project each into its own column first.
    raw_fields = {
        f"field_{i}": try_element_at("fields", positions[i]) for i in range(len(names))
    }
    columns = {
        name: _parse_text_field(col(field)) for name, field in zip(names, raw_fields)
    }
    columns |= {
        name: col("folder")[name] for name in partition_keys if name not in columns
    }
    if schema:
        columns = {
            field.name: columns[field.name].cast(field.dataType) for field in schema
        }
    return split_df.withColumns(raw_fields).select(
        *(column.alias(name) for name, column in columns.items())
    )


def infer_column_kinds(df: DataFrame) -> DataFrame:
    """Profile string columns: ``position``, ``column_name``, ``kind`` and ``filled`` count.

    The kind is the narrowest of empty, integer, number and text that fits every value.
    """
    kinds = array(*map(lit, _SPARK_TYPE_BY_KIND))
    summaries = [
        struct(
            lit(position + 1).cast("bigint").alias("position"),
            lit(name).alias("column_name"),
            kinds[coalesce(F.max(_kind_index(_quoted_column(name))), lit(0))].alias(
                "kind"
            ),
            count(_quoted_column(name)).alias("filled"),
        )
        for position, name in enumerate(df.columns)
    ]
    return df.agg(array(*summaries).alias("columns")).select(inline("columns"))


def describe_inputs(spark: SparkSession, inputs: Mapping[str, str]) -> DataFrame:
    """Run ``infer_column_kinds`` on each named CSV input and tag the results with ``input_key``."""

    def describe_input(key: str) -> DataFrame:
        return infer_column_kinds(read_csv(spark, inputs, key)).select(
            lit(key).alias("input_key"), "*"
        )

    return union_all(
        run_concurrently(spark, [partial(describe_input, key) for key in inputs])
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to its inferred type. Dates remain strings."""
    types = {
        row.column_name: _SPARK_TYPE_BY_KIND[row.kind]
        for row in infer_column_kinds(df).collect()
    }
    return df.select(
        *(_quoted_column(name).cast(types[name]).alias(name) for name in df.columns)
    )


def _read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int
) -> tuple[DataFrame, list[str]]:
    """Return chunks with their ``path`` and partition values (``folder``), plus partition keys."""
    listing = spark.read.load(path, "binaryFile")
    partition_keys = listing.drop(
        "path", "modificationTime", "length", "content"
    ).columns
    file_columns = {"path": col("_metadata.file_path")}
    if partition_keys:
        file_columns["folder"] = struct(*map(_quoted_column, partition_keys))

    def scan(file_format: str, **options) -> DataFrame:
        return spark.read.load(path, file_format, **options).withColumns(file_columns)

    (max_file_bytes,) = listing.select("length").orderBy(desc("length")).first() or (0,)
    return (
        read_file_chunks(scan, list(file_columns), max_file_bytes, chunk_bytes),
        partition_keys,
    )


def _collect_validated_headers(headers: DataFrame) -> list[list[str]]:
    """Collect the distinct headers in file path order and validate that they are compatible."""
    distinct_headers = headers.groupBy("names").agg(F.min("path").alias("path"))
    rows = distinct_headers.orderBy("path").take(_MAX_HEADERS + 1)
    if not 0 < len(rows) <= _MAX_HEADERS:
        raise UnreadableInputError(
            f"an input must have 1 to {_MAX_HEADERS} different headers"
        )
    for header, path in rows:
        if header is None:
            raise UnreadableInputError(f"{path} is not valid UTF-8")
        if len(set(header)) < len(header):
            raise UnreadableInputError(f"{path} names a column twice")
        if set(header) != set(rows[0].names):
            raise UnreadableInputError(
                f"{path} has the columns {header}, not {rows[0].names}"
            )
    return [header for header, _ in rows]


def _parse_header_names() -> Column:
    """Parse a chunk's first record as a header. Unnamed columns are named by index: ``_c0``."""
    fields = split_fields(extract_first_record(col("value")))
    return transform(
        fields,
        lambda field, i: coalesce(_parse_text_field(field), format_string("_c%d", i)),
    )


def _parse_text_field(field: Column) -> Column:
    return when(field != '""', parse_field(field, StructField("text", StringType())))


def _quoted_column(name: str) -> Column:
    """Reference a column by its quoted name, since headers may contain dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def _kind_index(text: Column) -> Column:
    return (
        when(text.isNull(), 0)
        .when(is_integer(text), 1)
        .when(is_number(text), 2)
        .otherwise(3)
    )


def _resolve_input_path(inputs: Inputs, input_key: str | None) -> str:
    if not isinstance(inputs, Mapping):
        if input_key is not None:
            raise ValueError(
                f"input {input_key!r} was asked for, but the only input has no name"
            )
        return str(inputs)
    if input_key not in inputs:
        raise ValueError(
            f"name one of the inputs {', '.join(inputs)}, not {input_key!r}"
        )
    return str(inputs[input_key])
