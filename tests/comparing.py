"""Test helpers for comparing Spark results with DuckDB results on the same files."""

import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, rand, spark_partition_id, when

from musterbook.queries import discover_queries


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet file or directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, df.collect()))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order and float rounding."""
    with connect(data_dir) as connection:
        expected = connection.sql(statement).to_arrow_table()
    actual = df.toArrow()
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        (c.name, "ascending") for c in table.schema if not pa.types.is_floating(c.type)
    ]
    return list(
        zip(*(column.to_pylist() for column in table.sort_by(sort_keys).columns))
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def build_query_sql_cases(*modules: ModuleType) -> list:
    """Build pytest params pairing each query function with its ``<NAME>_SQL`` constant, if any."""
    return [
        pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
        for module in modules
        for name, query in discover_queries(module).items()
        if hasattr(module, f"{name.upper()}_SQL")
    ]


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance, skipping the common prefix."""
    prefix_len = len(os.path.commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def with_injected_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same columns that fails on evaluation, like an aborted job."""
    first_col = df.columns[0]
    return df.withColumn(
        first_col, when(assert_true(rand() > 2).isNull(), col(first_col))
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Override Spark session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE coalescing disabled."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with session_settings(df.sparkSession, no_coalesce_conf):
        partition_ids = (
            df.withColumn("_task", spark_partition_id()).toArrow()["_task"].to_pylist()
        )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def fetch_sql_rows(statement: str, data_dir: str | Path) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    prev_execution_id = _last_execution_id(spark)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield plans
    for execution_id in range(prev_execution_id + 1, _last_execution_id(spark) + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        plans.append("\n".join(nodes.apply(i).desc() for i in range(nodes.size())))


@contextmanager
def row_counts(spark: SparkSession, operator: str, metric: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with ``metric`` for each matching operator run."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    counts = []
    prev_execution_id = _last_execution_id(spark)
    yield counts
    for execution_id in range(prev_execution_id + 1, _last_execution_id(spark) + 1):
        nodes, metrics = status_store.planGraph(
            execution_id
        ).allNodes(), status_store.executionMetrics(execution_id)
        values = {pair._1(): pair._2() for pair in _scala_seq_to_list(metrics.toList())}
        for node in _scala_seq_to_list(nodes):
            if node.name().startswith(operator):
                ids = [
                    m.accumulatorId()
                    for m in _scala_seq_to_list(node.metrics())
                    if m.name() == metric
                ]
                counts += [int(re.sub(r"\D", "", values.get(id_, "0"))) for id_ in ids]


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def _last_execution_id(spark: SparkSession) -> int:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return -1 if executions.isEmpty() else executions.last().executionId()
