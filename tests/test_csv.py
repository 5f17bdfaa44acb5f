"""Tests for CSV reading, validation and writing. All malformed records are synthetic."""

import csv
import random
import re
from collections import Counter
from datetime import date
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from musterbook.functions.csv_fields import is_integer
from musterbook.operators import quoted_lines
from musterbook.sources.csv_records import bad_records, good_rows, read_records
from musterbook.sources.csv_tables import (
    UnreadableInputError,
    infer_column_kinds,
    read_csv,
    with_inferred_types,
    write_csv,
)
from musterbook.sources.schema import HIRES, JOBS, object_schema, parse_schema
from musterbook.sources.uploads import Inbox
from musterbook.storage import Location
from musterbook.workflows.exchange import export_numbered_report, import_rows
from tests import samples
from tests.comparing import (
    row_multiset,
    executed_plans,
    with_injected_failure,
    row_counts,
    session_settings,
)

DAY = date(2023, 1, 16)


def collect_ordered_texts(records):
    return [row.record_text for row in records.orderBy("record_id").collect()]


def parse_exported_files(folder: Path) -> list[list[list[str]]]:
    """Parse the exported files in name order with Python's CSV reader, independently of Spark."""
    files = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            files.append(list(csv.reader(file, strict=True)))
    return files


@pytest.fixture
def short_read_ahead(spark, monkeypatch):
    """Cap Arrow batches at 100 lines and fail any task that reads over 1,000 without output."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def guarded_map_in_arrow(df, func, schema):
        def guarded_func(batches):
            buffered_sizes = []

            def track_batches():
                for batch in batches:
                    buffered_sizes.append(len(batch))
                    if sum(buffered_sizes) > 1000:
                        raise MemoryError(f"a task holds {sum(buffered_sizes)} lines")
                    yield batch

            for batch in filter(len, func(track_batches())):
                buffered_sizes.clear()
                yield batch

        return map_in_arrow(df, guarded_func, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", guarded_map_in_arrow)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        yield


def test_invalid_records_get_first_matching_reject_reason(spark):
    expected_reasons = {
        '1,a"b': "bad_quoting",
        '1,"a': "bad_quoting",
        '1,"a" ': "bad_quoting",
        "x,a\r": "bad_quoting",
        "": "field_count",
        "1;a": "field_count",
        "x,a,": "field_count",
        "id,job": "bad_integer",
        " 1,a": "bad_integer",
        "1.0,a": "bad_integer",
        "١,a": "bad_integer",
        f"{2**63},a": "bad_integer",
        ",a": "missing_id",
        '"",a': "missing_id",
    }
    records = samples.records(spark, {DAY: [*expected_reasons, "1,a"]})
    rejected_df = bad_records(records, object_schema(JOBS))
    assert (
        dict(rejected_df.select("record_text", "reason").collect()) == expected_reasons
    )


def test_valid_records_preserve_text_exactly(spark):
    expected = {
        "1,,,,": (1, None, None, None, None),
        '"+02","","","",""': (2, "", "", None, None),
        '-3, a ,\\N,007,"-1"': (-3, " a ", "\\N", 7, -1),
        '4,"a,""b""\r\nc\\",NULL,,': (4, 'a,"b"\r\nc\\', "NULL", None, None),
        '5,"' + '""' * 50_000 + '",,,': (5, '"' * 50_000, None, None, None),
    }
    valid_df = good_rows(
        samples.records(spark, {DAY: list(expected)}), object_schema(HIRES)
    )
    assert row_multiset(valid_df) == Counter(expected.values())


def test_is_integer_accepts_exactly_the_int64_range(spark):
    offsets = [0, *(sign * 10**power for sign in (1, -1) for power in range(20))]
    numbers = [
        limit + offset for limit in (0, 2**63 - 1, -(2**63)) for offset in offsets
    ]
    df = spark.createDataFrame(
        [(f"{n:{fmt}}",) for n in numbers for fmt in ("d", "+030d")]
    )
    for text, is_valid in df.select("_1", is_integer(col("_1"))).collect():
        assert is_valid == (-(2**63) <= int(text) < 2**63), text


def test_schema_file_defines_types_and_required_columns(spark):
    schema = parse_schema(
        '[{"name": "n", "type": "INTEGER"}, {"name": "code", "type": "STRING", "mode": "REQUIRED"}]'
    )
    records = samples.records(spark, {DAY: [",x", '1,""', "1,"]})
    assert row_multiset(good_rows(records, schema)) == {(None, "x"): 1, (1, ""): 1}
    assert bad_records(records, schema).first().reason == "missing_code"
    with pytest.raises(ValueError, match="unsupported"):
        parse_schema('[{"name": "pay", "type": "FLOAT"}]')


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("chunk_bytes", [2**20, 10_000], ids=["whole", "split"])
def test_read_records_preserves_order(spark, tmp_path, line_end, chunk_bytes):
    rows = samples.generate_dirty_hires(random.Random(0), 300) + [
        (1, '\n"\n\n,"\n' * 400, "", 2, 3)
    ]
    large = ["", *map(samples.csv_record, rows), "", "last"]
    small = ['1,"a\nb"', "2,c"]
    (tmp_path / "a large.csv").write_bytes(line_end.join(large).encode("utf-8-sig"))
    (tmp_path / "b.csv").write_bytes(
        (line_end.join(small) + line_end).encode("utf-8-sig")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    records = read_records(session, str(tmp_path), DAY, chunk_bytes=chunk_bytes)
    assert collect_ordered_texts(records) == large + small
    assert row_multiset(records.select("file_name")) == {
        ("a large.csv",): len(large),
        ("b.csv",): 2,
    }


@pytest.mark.parametrize("chunk_bytes", [2**20, 100], ids=["whole", "split"])
def test_unmatched_quote_does_not_consume_subsequent_records(
    spark, tmp_path, chunk_bytes
):
    plain = [f"{number},fine" for number in range(50)]
    texts = [
        '1,"open',
        *plain,
        '2,"two\nlines"',
        '3,str"ay',
        '4,"three\n\nlines"',
        *plain,
    ]
    (tmp_path / "jobs.csv").write_text("\n".join(texts) + "\n")
    assert (
        collect_ordered_texts(
            read_records(spark, str(tmp_path), DAY, chunk_bytes=chunk_bytes)
        )
        == texts
    )


def test_whole_file_and_split_reads_match_on_random_text(spark, no_broadcast, tmp_path):
    rng = random.Random(0)
    for number in range(4):
        tokens = rng.choices(
            ['"', '""', ",", "\n", "\n", "\r", "a", ',"', '",'], k=4000
        )
        (tmp_path / f"{number}.csv").write_bytes("".join(tokens).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    expected = collect_ordered_texts(read_records(spark, str(tmp_path), DAY))
    assert sum("\n" in text for text in expected) > 50
    assert (
        collect_ordered_texts(
            read_records(session, str(tmp_path), DAY, chunk_bytes=2000)
        )
        == expected
    )


def test_record_can_exceed_chunk_size_and_span_multiple_splits(spark, tmp_path):
    plain = [f"{number},fine" for number in range(600)]
    texts = [
        *plain,
        '1,"' + "2,inside the quotes\n" * 600 + '"',
        *plain,
        '3,"open',
        *plain,
    ]
    (tmp_path / "jobs.csv").write_text("\n".join(texts))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        assert (
            collect_ordered_texts(
                read_records(spark, str(tmp_path), DAY, chunk_bytes=500)
            )
            == texts
        )


def test_read_fails_if_splits_change_between_scans(spark, tmp_path):
    (tmp_path / "jobs.csv").write_text("1,a\n" * 1000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        records = read_records(spark, str(tmp_path), DAY, chunk_bytes=500)
    with pytest.raises(Exception, match="splits changed"):
        records.collect()


@pytest.mark.parametrize(
    ("name", "python_passes"), [('"Ana, Bel"', 0), ('"Ana\nBel"', 1)]
)
def test_large_file_read_uses_map_in_arrow_at_most_once(
    spark, tmp_path, name, python_passes
):
    texts = [f"{number},{name}" for number in range(300)]
    for stem in "ab":
        (tmp_path / f"{stem}.csv").write_text("\n".join(texts))
    with executed_plans(spark) as plans:
        records = read_records(spark, str(tmp_path), DAY, chunk_bytes=500).collect()
    assert [row.record_text for row in sorted(records)] == texts * 2
    assert "".join(plans).count("MapInArrow") == python_passes


def test_large_files_are_streamed_in_arrow_batches(spark, tmp_path, short_read_ahead):
    names = {"often": ["Ana\n\nBel"] * 1000, "seldom": [*["Bo"] * 1500, "Ana\nBel"] * 2}
    for partition, texts in names.items():
        (folder := tmp_path / f"breaks={partition}").mkdir()
        with (folder / "names.csv").open("w", newline="") as file:
            csv.writer(file).writerows([("id", "name"), *enumerate(texts)])
    expected = [
        (str(i), text, partition)
        for partition in names
        for i, text in enumerate(names[partition])
    ]
    assert row_multiset(read_csv(spark, str(tmp_path), chunk_bytes=500)) == Counter(
        expected
    )


def test_unclosed_quote_does_not_buffer_entire_split(
    spark, tmp_path, monkeypatch, short_read_ahead
):
    monkeypatch.setattr(quoted_lines, "_HELD_BYTES", 10_000, raising=False)
    plain = [f"{number},fine" for number in range(1500)]
    texts = [
        '1,"' + "2,inside the quotes\n" * 1500 + '"',
        '3,"open',
        *plain,
        '4,"a\nb"',
        *plain,
    ]
    (tmp_path / "jobs.csv").write_text("\n".join(texts))
    assert (
        collect_ordered_texts(read_records(spark, str(tmp_path), DAY, chunk_bytes=500))
        == texts
    )


@pytest.mark.parametrize(("batch_lines", "held_bytes"), [(1, 100), (7, 2**20)])
def test_records_are_independent_of_batch_size(
    spark, tmp_path, monkeypatch, batch_lines, held_bytes
):
    monkeypatch.setattr(quoted_lines, "_HELD_BYTES", held_bytes)
    tokens = random.Random(1).choices(
        ['"', '""', ",", "\n", "\n", "\r", "a", ',"', '",'], k=8000
    )
    (tmp_path / "noise.csv").write_bytes("".join(tokens).encode())
    expected = collect_ordered_texts(read_records(spark, str(tmp_path), DAY))
    settings = {
        "spark.sql.files.maxPartitionBytes": 700,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines,
    }
    with session_settings(spark, settings):
        assert (
            collect_ordered_texts(
                read_records(spark, str(tmp_path), DAY, chunk_bytes=500)
            )
            == expected
        )


@pytest.mark.parametrize("chunk_bytes", [2**20, 10], ids=["whole", "split"])
def test_invalid_utf8_rejects_only_affected_records(spark, tmp_path, chunk_bytes):
    invalid_utf8 = '2,José\n3,"Jos\nè"\r\n'.encode("latin-1")
    (tmp_path / "jobs.csv").write_bytes(
        "1,Zoë\n".encode("utf-8-sig") + invalid_utf8 + "4,🌱".encode()
    )
    records = read_records(spark, str(tmp_path), DAY, chunk_bytes=chunk_bytes)
    schema = object_schema(JOBS)
    assert row_multiset(good_rows(records, schema)) == {(1, "Zoë"): 1, (4, "🌱"): 1}
    assert row_multiset(bad_records(records, schema).select("reason")) == {
        ("bad_encoding",): 2
    }


def test_inbox_supports_single_files_and_date_partitions(spark, tmp_path):
    (tmp_path / "jobs.csv").write_text("1,Clerk\n")
    partition_dir = tmp_path / "departments" / "upload_date=2022-05-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part.csv").write_text("2,Sales\n")
    (partition_dir.parent / "upload_date=2022-06-01").mkdir()
    inbox = Inbox(Location(spark, tmp_path), DAY)
    assert (inbox.dates("jobs"), inbox.dates("departments")) == (
        [DAY],
        [date(2022, 5, 1)],
    )
    actual = {
        name: row_multiset(inbox.records(name).select("upload_date", "record_text"))
        for name in ("jobs", "departments")
    }
    assert actual == {
        "jobs": {(DAY, "1,Clerk"): 1},
        "departments": {(date(2022, 5, 1), "2,Sales"): 1},
    }
    assert inbox.records("departments", [DAY]).isEmpty()
    with pytest.raises(FileNotFoundError, match="no upload of hired_employees"):
        inbox.records(HIRES)


def test_export_writes_standard_csv_with_header_in_every_file(spark, tmp_path):
    rows = [(number, name) for number, name in enumerate(samples.NAMES)]
    folder = tmp_path / "jobs"
    write_csv(
        samples.make_df(spark, JOBS, rows).repartition(3), Location(spark, folder)
    )
    files = parse_exported_files(folder)
    assert [file[0] for file in files] == [["id", "job"]] * 3
    written = {int(number): name for file in files for number, name in file[1:]}
    assert written == {number: name or "" for number, name in rows}


def test_special_characters_round_trip_through_export(spark, tmp_path):
    special_chars = '\0"\\,\r\n\t #a\x1a\x85\N{BYTE ORDER MARK}\N{LINE SEPARATOR}'
    rows = list(
        enumerate(
            "".join(chars)
            for n in (1, 2, 3)
            for chars in product(special_chars, repeat=n)
        )
    )
    folder = Location(spark, tmp_path / "jobs")
    write_csv(samples.make_df(spark, JOBS, rows), folder)
    assert row_multiset(
        read_csv(spark, str(folder), schema=object_schema(JOBS))
    ) == Counter(rows)


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    folder = Location(spark, tmp_path / "numbers")
    write_csv(spark.range(5), folder)
    write_csv(spark.range(7, 8), folder)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write_csv(with_injected_failure(spark.range(3)), folder)
    assert row_multiset(read_csv(spark, str(folder))) == {("7",): 1}


def test_export_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), Location(spark, tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_numbered_report_is_sorted_across_files(spark, workspace, tmp_path):
    columns = ["string(id % 7) AS department", "md5(string(id)) AS job"]
    report = spark.range(150_000).selectExpr(*columns)
    export_numbered_report(workspace, "report", report)
    files = parse_exported_files(tmp_path / "workspace" / "exports" / "report")
    rows = [row for file in files for row in file[1:]]
    assert len(files) > 1
    assert [int(row[0]) for row in rows] == list(range(1, 150_001))
    assert [row[1:] for row in rows] == sorted(row[1:] for row in rows)


def test_types_are_inferred_from_every_value(spark, tmp_path):
    lines = ["whole,real,huge,a.day,blank,none"] + ["-07,1,1,1,1,"] * 2000
    lines.append(f"+1,.5e-3,{2**63},2021-01-01, ,")
    path = tmp_path / "input.csv"
    path.write_text("\n".join(lines) + "\n")
    raw_df = read_csv(spark, str(path))
    kinds = [row.kind for row in infer_column_kinds(raw_df).collect()]
    assert kinds == ["integer", "number", "number", "text", "text", "empty"]
    assert tuple(with_inferred_types(raw_df).first()) == (-7, 1.0, 1.0, "1", "1", None)


@pytest.mark.parametrize("chunk_bytes", [2**20, 10], ids=["whole", "split"])
def test_line_endings_and_column_order_can_vary_per_file(spark, tmp_path, chunk_bytes):
    (tmp_path / "a.csv").write_bytes(b'team,seats\n"x\r\ny",1\n\nz,\n')
    (tmp_path / "b.csv").write_bytes(
        '"seats",team\r\n2,"cr\r"\r\n3,\r\n'.encode("utf-8-sig")
    )
    (tmp_path / "c.csv").write_bytes(b'team,seats\r\n"",4\r\nw,\r\n')
    raw_df = read_csv(spark, str(tmp_path), chunk_bytes=chunk_bytes)
    expected = [
        ("x\r\ny", "1"),
        ("z", None),
        ("cr\r", "2"),
        (None, "3"),
        (None, "4"),
        ("w", None),
    ]
    assert row_multiset(raw_df) == Counter(expected)
    assert infer_column_kinds(raw_df).collect() == [
        (1, "team", "text", 4),
        (2, "seats", "integer", 4),
    ]


@pytest.mark.parametrize(
    ("content", "error", "complaint"),
    [
        (b"team,chairs\nx,1\n", UnreadableInputError, "b.csv has the columns"),
        (b"team,team\nx,1\n", UnreadableInputError, "b.csv names a column twice"),
        (
            b"team,seats\nx,1\nJos\xe9,2\n",
            UnreadableInputError,
            "b.csv is not valid UTF-8",
        ),
        (b"team,seats\nx,1,2\n", Exception, "b.csv has a malformed record"),
    ],
)
def test_one_invalid_file_aborts_entire_import(
    workspace, tmp_path, content, error, complaint
):
    (folder := tmp_path / "input").mkdir()
    (folder / "a.csv").write_text("team,seats\nold,1\n")
    import_rows(workspace, "imports.teams", str(folder))
    (folder / "b.csv").write_bytes(content)
    with pytest.raises(error, match=complaint):
        import_rows(workspace, "imports.teams", str(folder))
    assert [row.team for row in workspace.table("imports.teams").read().collect()] == [
        "old"
    ]


def test_headers_and_column_orders_are_detected_in_one_scan(spark, tmp_path):
    (tmp_path / "a.csv").write_text("team,seats\nx,1\nx,1\n\n,\n")
    (tmp_path / "b.csv").write_text('seats,team\n1,x\n2,""\n')
    (tmp_path / "header.csv").write_text("seats,team\n")
    (tmp_path / "empty.csv").touch()
    with executed_plans(spark) as plans:
        rows = row_multiset(read_csv(spark, str(tmp_path)))
    assert rows == {("x", "1"): 3, (None, None): 1, (None, "2"): 1}
    assert "".join(plans).count("FileScan text") == 2


def test_each_field_is_looked_up_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text('field_1,fields\n"x,""y""",1\n,\n')
    (tmp_path / "b.csv").write_text('fields,field_1\n2,""\n2,""\n')
    with executed_plans(spark) as plans:
        rows = row_multiset(read_csv(spark, str(tmp_path)))
    assert rows == {('x,"y"', "1"): 1, (None, None): 1, (None, "2"): 2}
    assert len(re.findall(r"places#\d+\[", plans[-1])) == 2


def test_reassembled_records_of_large_file_are_fully_scanned_once(spark, tmp_path):
    names = ["Ana\nBel", *["Bo"] * 99] * 2000
    with (tmp_path / "names.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "name"), *enumerate(names)])
    with row_counts(spark, "Scan parquet", "number of output rows") as scanned_rows:
        assert read_csv(spark, str(tmp_path), chunk_bytes=500).count() == len(names)
    assert len(names) < sum(scanned_rows) < 1.5 * len(names)


@pytest.mark.parametrize(
    "damaged",
    [b"Jos\xe9", b'"Ana\nJos\xe9"', b'"' + b"Ana\n" * 300 + b'Jos\xe9"'],
    ids=["one line", "two lines", "several splits"],
)
def test_invalid_utf8_in_large_file_raises_with_file_name(spark, tmp_path, damaged):
    plain = b"x,1\n" * 200
    (tmp_path / "a.csv").write_bytes(b"team,seats\n" + plain)
    (tmp_path / "b.csv").write_bytes(
        b"team,seats\n" + plain + damaged + b",2\n" + plain
    )
    small_splits = session_settings(spark, {"spark.sql.files.maxPartitionBytes": 500})
    with small_splits, pytest.raises(
        UnreadableInputError, match="b.csv is not valid UTF-8"
    ):
        read_csv(spark, str(tmp_path), chunk_bytes=100)


def test_multiple_inputs_require_selection_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n1\n")
    inputs = {"first": str(tmp_path / "a.csv"), "second": str(tmp_path / "b.csv")}
    assert read_csv(spark, inputs, "first").columns == ["x"]
    for source, key in [(inputs, None), (inputs, "third"), (inputs["first"], "first")]:
        with pytest.raises(ValueError, match="input"):
            read_csv(spark, source, key)
