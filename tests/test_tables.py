"""Tests for versioned tables and their atomic writes."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit

from musterbook.operators.frames import materialized
from musterbook.operators.layout import cluster_by_range
from musterbook.sources.tables import MERGE_QUERY_KEY, MissingTableError
from musterbook.sources.workspace import Workspace
from musterbook.storage import Location, Scratch
from tests.comparing import row_multiset, with_injected_failure


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(workspace):
    return workspace.table("test.numbers")


def test_reading_missing_table_raises(table):
    with pytest.raises(MissingTableError):
        table.read()


def test_create_if_absent_preserves_existing_table(spark, table):
    table.create_if_absent(spark.range(0).schema)
    assert ids(table.read()) == []
    table.append(spark.range(2))
    table.create_if_absent(spark.range(0).schema)
    assert ids(table.read()) == [0, 1]


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_preserves_existing_rows(spark, table, write):
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        getattr(table, write)(with_injected_failure(spark.range(10)))
    assert ids(table.read()) == [0, 1, 2]


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, table):
    table.replace(spark.range(3))
    original_df = table.read()
    table.replace(original_df.filter("id > 0"))
    assert (ids(original_df), ids(table.read())) == ([0, 1, 2], [1, 2])


def test_append_rejects_schema_mismatch(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(3).selectExpr("string(id) AS id"))


def test_audit_columns_are_returned_but_excluded_from_table_schema(spark, table):
    written_df = table.replace(
        spark.range(1).withColumn("why", lit("new")), audit_columns=["why"]
    )
    assert row_multiset(written_df) == {(0, "new"): 1}
    assert table.read().columns == ["id"]


def test_rows_and_commit_metadata_persist_across_sessions(spark, workspace, table):
    table.append(spark.range(1), stamps={"delivery": 1})
    table.replace(spark.range(2))
    reopened = Workspace(spark.newSession(), str(workspace.root)).table(table.name)
    assert (ids(reopened.read()), reopened.version().stamps) == (
        [0, 1],
        {"delivery": 1},
    )


def test_staged_write_is_readable_before_commit(spark, table):
    table.replace(spark.range(1))
    staged = table.draft(spark.range(5, 7))
    assert (ids(staged.rows), ids(table.read())) == ([5, 6], [0])
    table.append(staged)
    assert ids(table.read()) == [0, 5, 6]


def test_copied_workspace_reads_its_own_files(spark, table, tmp_path):
    table.replace(spark.range(2))
    shutil.copytree(tmp_path / "workspace", tmp_path / "elsewhere")
    df = Workspace(spark, str(tmp_path / "elsewhere")).table(table.name).read()
    assert ids(df) == [0, 1]
    assert all("/elsewhere/" in file for file in df.inputFiles())


def test_compaction_merges_appends_and_preserves_metadata_and_partitions(spark, table):
    for batch_id in range(3):
        table.append(spark.range(batch_id, batch_id + 1), stamps={"batch": batch_id})
    table.compact()
    assert len(table.folders()) == 1
    assert (ids(table.read()), table.version().stamps) == ([0, 1, 2], {"batch": 2})
    table.replace_partitions(table.read(), col("id"))
    table.compact()
    assert ids(table.read([1])) == [1]


def test_incremental_compaction_bounds_folder_count_without_listing_versions(
    spark, table, monkeypatch
):
    table.append(spark.range(0, 1, 1, 1))
    table.version()
    monkeypatch.delattr(Location, "_matching")
    max_folders = 0
    for batch_id in range(1, 25):
        table.merge_recent_appends()
        table.append(spark.range(batch_id, batch_id + 1, 1, 1))
        max_folders = max(max_folders, len(table.folders()))
    # These appends produce three size tiers, each with up to about three uncompacted folders.
    assert max_folders <= 9 and ids(table.read()) == list(range(25))


def test_merge_query_applies_to_reads_compaction_and_catalog(spark, tmp_path):
    table = Workspace(spark, str(tmp_path), catalog=True).table("published.totals")
    metadata = {
        MERGE_QUERY_KEY: "SELECT id, sum(total) AS total FROM {rows} GROUP BY id"
    }
    for _ in range(6):
        table.merge_recent_appends()
        table.append(spark.sql("SELECT 7L AS id, 1L AS total"), stamps=metadata)
    assert (
        row_multiset(table.read())
        == row_multiset(spark.table(table.name))
        == {(7, 6): 1}
    )
    assert spark.read.parquet(*table.folders()).count() < 6


def test_concurrent_write_from_stale_version_fails(
    spark, workspace, table, monkeypatch
):
    table.replace(spark.range(1))
    stale_version = table.version()
    workspace.table(table.name).append(spark.range(1, 2))
    monkeypatch.setattr(table, "version", lambda: stale_version)
    with pytest.raises(FileExistsError):
        table.append(spark.range(5, 6))
    assert ids(workspace.table(table.name).read()) == [0, 1]


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, table):
    partition_expr = floor(col("id") / 10)
    table.replace_partitions(spark.range(0, 30, 5), partition_expr)
    original_files = table.read([0]).inputFiles()
    table.replace_partitions(spark.range(11, 12), partition_expr, only=[1, 2])
    assert ids(table.read()) == [0, 5, 11]
    assert table.read([0]).inputFiles() == original_files
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(spark.range(3), partition_expr, only=[1])


def test_folder_is_unused_after_all_its_partitions_are_replaced(spark, table):
    table.replace_partitions(spark.range(2), col("id"))
    original_folder = table.folders()[0].rpartition("/")[0]
    table.replace_partitions(spark.range(1), col("id"), only=[0])
    assert table.unused_folders() == []
    table.replace_partitions(spark.range(1, 2), col("id"), only=[1])
    assert table.unused_folders() == [original_folder]


def test_range_clustering_colocates_keys_and_splits_hot_key_across_files(spark, table):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 50, id % 100) AS key", "uuid() AS note"
    )
    files = table.replace(cluster_by_range(df, ["key"])).inputFiles()
    file_stats = [
        pq.read_metadata(file).row_group(0).column(0).statistics for file in files
    ]
    assert len(files) == 8
    assert sum(stats.min <= 7 <= stats.max for stats in file_stats) <= 2
    assert max(stats.num_values for stats in file_stats) < 600_000 / 4


def test_tables_can_be_published_to_catalog(spark, tmp_path):
    table = Workspace(spark, str(tmp_path), catalog=True).table("published.numbers")
    table.create_if_absent(spark.range(0).schema)
    assert ids(spark.table(table.name)) == []
    table.replace(spark.range(2))
    table.append(spark.range(5, 6))
    assert ids(spark.sql("SELECT id FROM published.numbers")) == [0, 1, 5]


def test_temporary_workspace_is_under_checkpoint_dir(spark):
    root = str(Workspace.temporary(spark).root)
    assert root.startswith(spark.sparkContext.getCheckpointDir())


def test_scratch_deletes_only_its_own_intermediate_results(spark):
    external_df = materialized(spark.range(1))
    with Scratch() as scratch:
        intermediate_df = materialized(external_df)
        files = intermediate_df.inputFiles()
        final_df = materialized(intermediate_df)
        scratch.keep_only_last()
    assert ids(external_df) == ids(final_df) == [0]
    assert not any(Location(spark, file).exists() for file in files)


@pytest.mark.parametrize("name", ["plain", "../up.table", "a.b/c"])
def test_table_name_validation_prevents_path_traversal(workspace, name):
    with pytest.raises(ValueError, match="schema.table"):
        workspace.table(name)
