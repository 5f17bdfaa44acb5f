"""Read headerless UTF-8 CSV files as raw records and parse them into typed rows or rejects.

Quoted fields can contain line breaks, so Spark's CSV reader assigns each multiline file to a
single task. This module reads only small files whole; large files are read in parallel.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    decode,
    encode,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    substr,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from musterbook.functions.csv_fields import (
    RECORD_PATTERN,
    parse_field,
    is_good,
    reject_reason,
    split_fields,
)
from musterbook.operators.quoted_lines import join_quoted_lines, with_utf8_flag
from musterbook.operators.running import with_running_totals
from musterbook.session import broadcast_limit

# Files up to this size are read whole, as one value. The threshold does not affect the records.
CHUNK_BYTES = 16 * 2**20

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_CSV_NAME_PATTERN = r"(?i)\.(csv|txt)\z"

# Match a correctly quoted record or fall back to one line, so bad quoting can't corrupt later ones.
_NEXT_RECORD_PATTERN = rf'(?!\z)((?>[^"\r\n]*)|{RECORD_PATTERN}|[^\n]*?)\r?(?:\n|\z)'


class UnsupportedFileError(ValueError):
    """An upload contains a file that is not plain CSV. Skipping it could cause a partial load."""


def read_records(
    spark: SparkSession,
    path: str,
    upload_date: date,
    dates: Collection[date] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read raw records from a CSV file or a directory of .csv and .txt files (LF or CRLF).

    Returns ``record_id`` (ordered by file name, then line), ``upload_date``, ``file_name`` and
    ``record_text``. An ``upload_date=...`` partition directory overrides the given date. If
    ``dates`` is set, files for other dates are pruned without being opened.
    """

    def scan(file_format: str, **options) -> DataFrame:
        df = spark.read.load(path, file_format, **options)
        if "upload_date" not in df.columns:
            df = df.withColumn("upload_date", lit(upload_date))
        if dates is not None:
            df = df.filter(col("upload_date").isin(list(dates)))
        return df.withColumn("file", xxhash64("_metadata.file_path"))

    files = scan("binaryFile").select("upload_date", "file", "path", "length")
    max_file_bytes, path_bytes = _validate_and_measure_files(files)

    file_index = _build_file_index(files)
    if path_bytes <= broadcast_limit(spark):
        file_index = broadcast(file_index)
    records = explode_records(
        read_file_chunks(scan, ["upload_date", "file"], max_file_bytes, chunk_bytes)
    )
    return records.join(file_index, "file", "left").select(
        (col("first_id") + col("position")).alias("record_id"),
        "upload_date",
        "file_name",
        "record_text",
    )


def read_file_chunks(
    scan: Callable[..., DataFrame],
    file_keys: Sequence[str],
    max_file_bytes: int,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read files as chunks of complete records (``value``), with ``position`` increasing from 0.

    ``scan(format, **options)`` reads the files with the ``file_keys`` columns that identify them.
    ``max_file_bytes`` is the size of the largest file. ``valid`` flags chunks that are valid UTF-8.
    """
    file_size = col("_metadata.file_size")
    text = col("value")
    without_bom = substr(text.cast("binary"), lit(len(_BYTE_ORDER_MARK.encode()) + 1))
    content = when(
        text.startswith(_BYTE_ORDER_MARK), without_bom.cast("string")
    ).otherwise(text)
    small_files = scan("text", wholetext=True).filter(file_size <= chunk_bytes)
    whole_files = small_files.select(
        *file_keys, lit(0).alias("position"), content.alias("value")
    )
    chunks = with_utf8_flag(whole_files)
    if max_file_bytes > chunk_bytes:
        large_files = scan("text", lineSep="\n").filter(file_size > chunk_bytes)
        block_start = col("_metadata.file_block_start").alias("block")
        block_bytes = col("_metadata.file_block_length").alias("block_bytes")
        lines = large_files.select(*file_keys, block_start, block_bytes, text)
        chunks = chunks.unionByName(join_quoted_lines(lines, file_keys))
    return chunks


def explode_records(chunks: DataFrame) -> DataFrame:
    """Explode ``read_file_chunks`` output into byte-exact ``record_text`` and its ``position``."""
    # Regex matching replaces invalid UTF-8 bytes. Latin-1 preserves them for rejection downstream.
    text = col("value")
    is_utf8 = col("valid")
    record = col("cut")
    decoded_text = when(is_utf8, text).otherwise(
        decode(text.cast("binary"), "ISO-8859-1")
    )
    original_text = when(is_utf8, record).otherwise(
        encode(record, "ISO-8859-1").cast("string")
    )
    decoded_df = chunks.withColumn("value", decoded_text)
    return decoded_df.select(
        "*", posexplode(_split_records(text)).alias("number", "cut")
    ).select(
        *chunks.drop("position", "value", "valid").columns,
        (col("position") + col("number")).alias("position"),
        original_text.alias("record_text"),
    )


def extract_first_record(chunk: Column) -> Column:
    return regexp_extract(chunk, _NEXT_RECORD_PATTERN, 1)


def good_rows(records: DataFrame, schema: StructType, *kept_columns: str) -> DataFrame:
    """Parse the valid records, returning ``kept_columns`` followed by the typed fields."""
    return typed_rows(
        records.filter(is_good(col("record_text"), schema)), schema, *kept_columns
    )


def typed_rows(records: DataFrame, schema: StructType, *kept_columns: str) -> DataFrame:
    """Parse like ``good_rows`` but without validation. Invalid records yield undefined values."""
    split_df = records.withColumn("_fields", split_fields(col("record_text")))
    columns = [
        parse_field(get("_fields", i), field).alias(field.name)
        for i, field in enumerate(schema)
    ]
    return split_df.select(*kept_columns, *columns)


def bad_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Return the invalid records, each with its reject ``reason``.

    Records are unchanged, except that invalid UTF-8 bytes are replaced with U+FFFD.
    """
    text = col("record_text")
    reason = reject_reason(text, schema).alias("reason")
    invalid_df = records.filter(~is_good(text, schema))
    sanitized_text = make_valid_utf8(text).alias("record_text")
    return invalid_df.select(
        "record_id", "upload_date", "file_name", sanitized_text, reason
    )


def _validate_and_measure_files(files: DataFrame) -> tuple[int, int]:
    """Validate file extensions and return the largest file size and total path length in bytes."""
    unsupported = when(~col("path").rlike(_CSV_NAME_PATTERN), col("path"))
    stats = files.agg(F.max("length"), F.sum(octet_length("path")), F.min(unsupported))
    max_file_bytes, path_bytes, unsupported_path = stats.fillna(0).first()
    if unsupported_path:
        raise UnsupportedFileError(
            f"{unsupported_path} is neither a .csv nor a .txt file"
        )
    return max_file_bytes, path_bytes


def _build_file_index(files: DataFrame) -> DataFrame:
    """Return each file's name and first record id, using byte size to bound its record count.

    Grouping tells the optimizer that the join key is unique, so it can eliminate the join when
    neither column is selected.
    """
    offsets = with_running_totals(
        files, [], "upload_date", ["path"], {"bytes_so_far": col("length")}
    )
    return offsets.groupBy("file").agg(
        F.min(substring_index("path", "/", -1)).alias("file_name"),
        F.min(col("bytes_so_far") - col("length") + 1).alias("first_id"),
    )


def _split_records(chunk: Column) -> Column:
    """Split a chunk into an array of records. A single line is always one record."""
    line = substring_index(chunk, "\n", 1)
    is_single_line = octet_length(line) == octet_length(chunk) - 1
    record = when(line.endswith("\r"), substring_index(chunk, "\r\n", 1)).otherwise(
        line
    )
    return when(is_single_line, array(record)).otherwise(
        regexp_extract_all(chunk, lit(_NEXT_RECORD_PATTERN), 1)
    )
