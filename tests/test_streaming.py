"""Check that streaming results match batch results regardless of arrival order or restarts."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from musterbook.queries import streams
from musterbook.queries.loading import UPLOAD_REJECTS_SQL
from musterbook.sources.dataset import read_parquet_stream, open_dataset
from musterbook.sources.schema import HIRES, object_schema
from musterbook.sources.tables import Table
from musterbook.sources.uploads import RECORD_SCHEMA
from musterbook.streaming import ingest, reports
from tests import samples
from tests.comparing import assert_matches_sql, row_multiset

# Job name -> (function that starts the streaming query, SQL for the expected result).
JOBS = {
    "distinct rows": (
        lambda hires, data, table, aux_table: ingest.ingest_distinct(hires, table),
        streams.STREAM_DEDUPE_HIRES_SQL,
    ),
    "latest hires": (
        lambda hires, data, table, aux_table: ingest.maintain_latest_hires(
            hires, table
        ),
        streams.STREAM_LATEST_HIRE_SQL,
    ),
    "quarterly report": (
        lambda hires, data, table, aux_table: reports.maintain_quarterly_report(
            hires, data.departments, data.jobs, table
        ),
        streams.STREAM_NEW_HIRES_QTR_SQL,
    ),
    "department report": (
        lambda hires, data, table, aux_table: reports.maintain_department_report(
            hires, data.departments, table, aux_table
        ),
        streams.STREAM_TOTAL_HIRES_ABOVE_MEAN_SQL,
    ),
    "weekly hires": (
        lambda hires, data, table, aux_table: reports.maintain_weekly_hires(
            hires, table
        ),
        streams.STREAM_WEEKLY_HIRES_SQL,
    ),
    "waves": (
        lambda hires, data, table, aux_table: reports.maintain_hiring_waves(
            hires, table
        ),
        streams.STREAM_HIRING_WAVES_SQL,
    ),
}


class StreamSourceDirectory:
    """A streaming source directory that tests populate one Parquet file at a time."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.hires = read_parquet_stream(spark, str(folder), object_schema(HIRES))
        self.records = read_parquet_stream(spark, str(folder), RECORD_SCHEMA)

    def deliver(self, rows):
        table = (
            samples.make_arrow_table(HIRES, rows) if isinstance(rows, list) else rows
        )
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )


@pytest.fixture
def arrivals(spark, tmp_path):
    return StreamSourceDirectory(spark, tmp_path / "arrivals")


@pytest.fixture
def table(workspace):
    return workspace.table("live.result")


@pytest.fixture
def spare(workspace):
    return workspace.table("live.other")


def shuffle_and_split_rows(path):
    rows = pq.read_table(path)
    indices = random.Random(0).sample(range(rows.num_rows), rows.num_rows)
    return [rows.take(indices[start::3]) for start in range(3)]


def inject_commit_failure(patch, published: bool):
    """Fail a micro-batch's final write: just after its commit if `published`, else just before."""
    original_publish = Table._publish

    def publish_with_failure(self, base, schema, folders, stamps=None):
        if published or not stamps:
            original_publish(self, base, schema, folders, stamps)
        if stamps:
            raise InterruptedError("stopped by the test")

    patch.setattr(Table, "_publish", publish_with_failure)


@pytest.mark.parametrize(("start", "statement"), JOBS.values(), ids=JOBS)
def test_streaming_jobs_process_rows_exactly_once_across_restarts(
    spark, awkward_data, arrivals, table, spare, monkeypatch, start, statement
):
    def run_stream():
        start(
            arrivals.hires, open_dataset(spark, awkward_data), table, spare
        ).awaitTermination()

    first_batch, second_batch, third_batch = shuffle_and_split_rows(
        f"{awkward_data}/hired_employees.parquet"
    )
    arrivals.deliver(first_batch)
    run_stream()
    arrivals.deliver(second_batch)
    for published in (False, True):
        with monkeypatch.context() as patch:
            inject_commit_failure(patch, published)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                run_stream()
    arrivals.deliver(third_batch)
    arrivals.deliver(second_batch)
    run_stream()
    assert_matches_sql(table.read(), statement, awkward_data)


def test_records_are_ingested_exactly_once_across_restarts(
    awkward_data, arrivals, table, spare, monkeypatch
):
    def run_stream():
        schema = object_schema(HIRES)
        ingest.ingest_records(arrivals.records, schema, table, spare).awaitTermination()

    for records in shuffle_and_split_rows(f"{awkward_data}/hire_uploads.parquet"):
        arrivals.deliver(records)
        with monkeypatch.context() as patch:
            inject_commit_failure(patch, published=True)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                run_stream()
        run_stream()
    assert_matches_sql(table.read(), streams.STREAM_LOAD_UPLOADS_SQL, awkward_data)
    rejects_sql = f"SELECT * EXCLUDE (object_name) FROM ({UPLOAD_REJECTS_SQL}) WHERE object_name = "
    assert_matches_sql(spare.read(), f"{rejects_sql} 'hired_employees'", awkward_data)


def test_late_event_merges_two_hiring_waves_in_running_stream(arrivals, table):
    def make_hire(day):
        return (day, "Ana", f"2021-01-{day:02d}T00:00:00Z", 1, 1)

    query = reports.maintain_hiring_waves(
        arrivals.hires, table, every="100 milliseconds"
    )
    try:
        arrivals.deliver([make_hire(1), make_hire(15)])
        query.processAllAvailable()
        assert table.read().count() == 2
        arrivals.deliver([make_hire(8), make_hire(1)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert row_multiset(table.read()) == {
        (1, 1, datetime(2021, 1, 1), datetime(2021, 1, 15), 3): 1
    }


def test_department_report_drops_departments_that_no_longer_qualify(
    spark, arrivals, table, spare
):
    departments = samples.make_df(spark, "departments", [(1, "Old"), (1, "New")])
    report_year_start = "2021-01-01T00:00:00Z"
    row_counts = []
    for batch in (
        [(1, report_year_start), (2, None), (3, None)],
        [(4, report_year_start)],
    ):
        arrivals.deliver([(id_, "Ana", hired_at, 1, 1) for id_, hired_at in batch])
        reports.maintain_department_report(
            arrivals.hires, departments, table, spare
        ).awaitTermination()
        row_counts.append(table.read().count())
    assert row_counts == [2, 0]


def test_department_report_reflects_lookup_table_updates(spark, arrivals, table, spare):
    for id_, department_rows in enumerate([[], [(1, "Old")], [(1, "New")]]):
        departments = samples.make_df(spark, "departments", department_rows)
        arrivals.deliver(
            [
                (id_, "Ana", hired_at, 1, 1)
                for hired_at in ("2021-01-01T00:00:00Z", None)
            ]
        )
        reports.maintain_department_report(
            arrivals.hires, departments, table, spare
        ).awaitTermination()
    assert row_multiset(table.read()) == {(1, "New", 6, 3): 1}


def test_batch_with_sparse_ids_writes_only_updated_rows(spark, arrivals, table):
    folders = []
    for count, hired_at in (
        (2000, "2020-01-01T00:00:00Z"),
        (20, "2021-01-01T00:00:00Z"),
    ):
        arrivals.deliver(
            [(id_, "Ana", hired_at, 1, 1) for id_ in range(0, 10**9, 10**9 // count)]
        )
        ingest.maintain_latest_hires(arrivals.hires, table).awaitTermination()
        folders.append(set(table.folders()))
    assert folders[0] < folders[1]
    assert spark.read.parquet(*folders[1] - folders[0]).count() == 20
    latest = table.read().selectExpr("year(hire_date)", "times_hired")
    assert row_multiset(latest) == {(2020, 1): 1980, (2021, 2): 20}


def test_stream_rejects_table_written_by_another_stream(spark, arrivals, table):
    table.replace(samples.hires(spark, []), stamps={"stream": "another", "batch": 5})
    arrivals.deliver([(1, "Ana", None, 1, 1)])
    with pytest.raises(
        StreamingQueryException, match="checkpoint that no longer exists"
    ):
        ingest.ingest_distinct(arrivals.hires, table).awaitTermination()


def test_starting_stream_preserves_session_config(spark, arrivals, table):
    original_conf = spark.conf.getAll
    arrivals.deliver([(1, "Ana", None, 1, 1)])
    ingest.ingest_distinct(arrivals.hires, table).awaitTermination()
    assert spark.conf.getAll == original_conf
