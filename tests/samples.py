"""Small sample tables for tests. All people, dates and malformed records are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from musterbook.sources.uploads import UploadLog

_ID = pa.int64()
_TEXT = pa.string()
_DAY = pa.date32()
_HIRE_COLUMNS = {
    "id": _ID,
    "name": _TEXT,
    "datetime": _TEXT,
    "department_id": _ID,
    "job_id": _ID,
}
_DEPARTMENT_COLUMNS = {"id": _ID, "department": _TEXT}
_JOB_COLUMNS = {"id": _ID, "job": _TEXT}
_RECORD_COLUMNS = {
    "record_id": _ID,
    "upload_date": _DAY,
    "file_name": _TEXT,
    "record_text": _TEXT,
}
COLUMNS_BY_TABLE = {
    "hired_employees": _HIRE_COLUMNS,
    "departments": _DEPARTMENT_COLUMNS,
    "jobs": _JOB_COLUMNS,
    "hire_uploads": _RECORD_COLUMNS,
    "department_uploads": _RECORD_COLUMNS,
    "job_uploads": _RECORD_COLUMNS,
    "hire_snapshots": _HIRE_COLUMNS | {"snapshot_date": _DAY},
    "department_snapshots": _DEPARTMENT_COLUMNS | {"snapshot_date": _DAY},
    "job_snapshots": _JOB_COLUMNS | {"snapshot_date": _DAY},
    "task_marks": {
        "run_date": _DAY,
        "task": _TEXT,
        "object_name": _TEXT,
        "marked_at": pa.timestamp("us", "UTC"),
        "note": _TEXT,
    },
}

NAMES = [
    *(
        "Ana Bel",
        "Ana Bell",
        "Anna Bell",
        "ana bel",
        " Ana Bel ",
        "Bo",
        "B",
        "Zoë",
        "Zoe",
        "🌱a",
    ),
    *(
        None,
        "",
        " ",
        "\t",
        "NULL",
        "\\N",
        "a\\",
        'say "hi"',
        '"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\r",
    ),
    *("note " * 900, "note " * 900 + "!"),
]
VALID_TIMESTAMPS = [
    *("2020-12-31T23:59:59Z", "2021-01-01T00:00:00Z", "2021-01-08T00:00:00Z"),
    *("2021-01-15T00:00:01Z", "2021-03-14T02:30:00Z", "2021-03-14T03:30:00Z"),
    *("2021-03-31T23:59:59Z", "2021-04-01T00:00:00Z", "2021-11-07T01:30:00Z"),
    *("2021-12-31T23:59:59Z", "2022-01-01T00:00:00Z", "2022-10-01T00:00:00Z"),
    *("2020-02-29T12:00:00Z", "0001-01-01T00:00:00Z", "1582-10-10T00:00:00Z"),
    "9999-12-31T23:59:59Z",
]
INVALID_TIMESTAMPS = [
    *(None, "", "pending", "02/03/2021", "2021-06-14", "2021-6-14T08:15:00Z"),
    *("2021-02-29T00:00:00Z", "2021-06-14T24:00:00Z", "2021-06-14T23:59:60Z"),
    *("0000-01-01T00:00:00Z", "2021-06-14T08:15:00Z\n", "\t2021-06-14t08:15:00z "),
    *(
        "2021-03-14 02:30:00.250",
        "2021-06-14T08:15:00-00:30",
        "2021-06-14T08:15:00+14:00",
    ),
    *(
        "2021-06-14T08:15:00+14:01",
        "0001-01-01T00:00:00+01:00",
        "9999-12-31T23:00:00-05:30",
    ),
    *("0001-01-01T05:00:00+01:00", "٢٠٢١-06-14T08:15:00Z", "2021-06-14Z"),
]
# Values for the first (ID) field of a malformed record.
INVALID_IDS = [
    *(
        "",
        '""',
        "id",
        "\N{BYTE ORDER MARK}7",
        " 7",
        "7 ",
        "7.0",
        "1e3",
        "+",
        "٧",
        "7;7",
        "7,7",
    ),
    *(
        '"7',
        '7"',
        '"7"7',
        '"7\n"',
        "7\r",
        "7\n7",
        str(2**63),
        str(-(2**63) - 1),
        "1" * 20,
    ),
]


def make_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def hires(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, "hired_employees", rows)


def records(spark: SparkSession, uploads: dict[date, list[str]]) -> DataFrame:
    """Build a DataFrame of raw upload records from record texts keyed by upload date."""
    dated_records = [(day, text) for day, upload in uploads.items() for text in upload]
    rows = [
        (record_id, day, f"{day}.csv", text)
        for record_id, (day, text) in enumerate(dated_records)
    ]
    return make_df(spark, "hire_uploads", rows)


def make_upload_log(spark: SparkSession, uploads: dict[date, list[str]]) -> UploadLog:
    """Build an UploadLog that returns the given daily records for any requested object."""
    return UploadLog(lambda _: records(spark, uploads))


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    columns = COLUMNS_BY_TABLE[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def write_dataset(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in the dataset as Parquet; omitted tables are written empty."""
    for table_name in COLUMNS_BY_TABLE:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def csv_record(row: tuple) -> str:
    """Serialize a row as a CSV record, quoting every string field."""
    fields = [
        '"' + v.replace('"', '""') + '"' if isinstance(v, str) else v for v in row
    ]
    return ",".join("" if value is None else str(value) for value in fields)


def generate_dirty_hires(rng: random.Random, count: int) -> list[tuple]:
    """Generate low-cardinality hires with many duplicate IDs, timestamps, names and full rows."""
    ids = [0] * 20 + [-1, 2**63 - 1, -(2**63), *rng.sample(range(1, 120), 90)]
    rows = [
        (
            rng.choice(ids),
            rng.choice(NAMES),
            rng.choice(VALID_TIMESTAMPS if rng.random() < 0.75 else INVALID_TIMESTAMPS),
            rng.choice([None, -1, 1, 1, 1, *range(1, 14)]),
            rng.choice([None, 0, *range(1, 8)]),
        )
        for _ in range(count)
    ]
    return rows + rng.choices(rows, k=count // 5)


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate a full dataset covering every kind of data quality issue the tables may contain."""
    rng = random.Random(seed)
    labels = [
        None,
        "",
        " ",
        "Sales",
        "sales ",
        "Zinc",
        "Éa",
        "éa",
        "🌱",
        "ｚ",
        'a,"b"\n',
        "Dock",
    ]

    def generate_lookup(max_id: int) -> list[tuple]:
        return [(rng.randint(1, max_id), rng.choice(labels)) for _ in range(2 * max_id)]

    def generate_snapshots(rows: list[tuple], days: list[date]) -> list[tuple]:
        return [(*row, day) for day in days for row in rows if rng.random() < 0.6]

    def generate_uploads(rows: list[tuple], invalid_days: set[int]) -> list[tuple]:
        dated_records = []
        for day in range(1, 5):
            valid_records = [
                csv_record(row) for row in rng.sample(rows, len(rows) // 2)
            ]
            other_fields = valid_records[0].partition(",")[2]
            valid_records += [
                f"{raw_id},{other_fields}"
                for raw_id in ('"7"', "+7", "-0", "0" * 30 + "7")
            ]
            invalid_records = (
                ["", "7", *(f"{raw_id},{other_fields}" for raw_id in INVALID_IDS)]
                if day in invalid_days
                else []
            )
            dated_records += [
                (date(2022, 1, day), text) for text in valid_records + invalid_records
            ]
        rng.shuffle(dated_records)
        return [
            (n, day, f"{day}-{n % 2}.csv", text)
            for n, (day, text) in enumerate(dated_records)
        ]

    snapshot_dates = [
        date(2021, 1, 1),
        date(2021, 9, 30),
        date(2022, 3, 31),
        date(2022, 9, 30),
    ]
    snapshot_dates.append(date(2022, 12, 31))
    employees = generate_dirty_hires(rng, 500)
    departments = generate_lookup(15)
    jobs = generate_lookup(9)
    task_marks = [
        (
            rng.choice(snapshot_dates),
            rng.choice(["load", "backup", "restore", "transform", "Load"]),
            rng.choice([None, "departments", "jobs", "Jobs", "hired_employees"]),
            datetime(2021, 11, 7, 8, tzinfo=timezone.utc)
            + timedelta(hours=2 * rng.random()),
            None,
        )
        for _ in range(50)
    ]
    return {
        "hired_employees": employees,
        "departments": departments,
        "jobs": jobs,
        "hire_uploads": generate_uploads(employees, {2, 4}),
        "department_uploads": generate_uploads(departments, {1}),
        "job_uploads": generate_uploads(jobs, {1, 2, 3, 4}),
        "hire_snapshots": generate_snapshots(
            employees[:60] + generate_dirty_hires(rng, 60), snapshot_dates
        ),
        "department_snapshots": generate_snapshots(
            departments + generate_lookup(15), snapshot_dates[1:]
        ),
        "job_snapshots": generate_snapshots(jobs, snapshot_dates[2:3])
        + [(*row, snapshot_dates[-1]) for row in jobs],
        "task_marks": task_marks,
    }
