"""Backup and restore queries for the landing tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from musterbook.queries import sql_parts as sql
from musterbook.session import run_concurrently
from musterbook.sources.dataset import open_dataset
from musterbook.sources.marks import RESTORE
from musterbook.sources.schema import HIRES, OBJECTS
from musterbook.workflows import backup, restore, retention
from musterbook.workflows.end_to_end import recover, run_restore_drill
from musterbook.workflows.transform import DEPARTMENT_REPORT


def backup_hired_employees(
    spark: SparkSession, data_dir: str, run_date: date = date(2023, 1, 16)
) -> DataFrame:
    """Back up the hires table to a dated Avro snapshot and read it back."""
    workspace = open_dataset(spark, data_dir).trial_workspace(HIRES)
    snapshot_name = backup.back_up_object(workspace, HIRES, run_date)
    return backup.read_backup(workspace, HIRES, run_date).select(
        lit(snapshot_name).alias("snapshot_name"), "*"
    )


BACKUP_HIRED_EMPLOYEES_SQL = """
SELECT 'sdz_hr_hired_employees-2023-01-16' AS snapshot_name, * FROM hired_employees"""


def backup_hr_tables(
    spark: SparkSession, data_dir: str, run_date: date = date(2023, 1, 16)
) -> DataFrame:
    """Back up all three landing tables and return summary statistics for each snapshot."""
    workspace = open_dataset(spark, data_dir).trial_workspace(*OBJECTS)
    backup.back_up_objects(workspace, run_date)
    return backup.describe_backups(workspace, run_date)


BACKUP_HR_TABLES_SQL = f"""
WITH {sql.CELLS_CTES}
SELECT object_name, 'sdz_hr_' || object_name || '-2023-01-16' AS snapshot_name,
       count(cells) AS row_count, count(DISTINCT cells) AS distinct_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
       coalesce(sum(list_sum([length(text) FOR text IN cells[2:3]])), 0)::BIGINT AS text_chars
FROM objects LEFT JOIN live USING (object_name) GROUP BY ALL"""


def restore_drill(
    spark: SparkSession, data_dir: str, run_date: date = date(2023, 1, 16)
) -> DataFrame:
    """Verify that backups are restorable: back up, restore elsewhere and compare by id."""
    workspace = open_dataset(spark, data_dir).trial_workspace(*OBJECTS)
    backup.back_up_objects(workspace, run_date)
    return run_restore_drill(workspace, run_date)


RESTORE_DRILL_SQL = f"""
WITH {sql.CELLS_CTES}
SELECT object_name, 'restored' AS status, 0::BIGINT AS ids_added, 0::BIGINT AS ids_dropped,
       0::BIGINT AS ids_changed, count(DISTINCT cells[1]) AS ids_unchanged
FROM objects LEFT JOIN live USING (object_name) GROUP BY object_name"""


def restore_hired_employees(
    spark: SparkSession, data_dir: str, snapshot_date: date = date(2022, 12, 31)
) -> DataFrame:
    """Append a snapshot to the hires table and return the updated table."""
    dataset = open_dataset(spark, data_dir)
    workspace = dataset.trial_workspace(HIRES)
    return restore.restore_object(
        workspace, dataset.archive, snapshot_date, HIRES
    ).after


RESTORE_HIRED_EMPLOYEES_SQL = """
SELECT * FROM hired_employees
UNION ALL
SELECT * EXCLUDE (snapshot_date) FROM hire_snapshots WHERE snapshot_date = DATE '2022-12-31'"""


def restore_hr_tables(
    spark: SparkSession, data_dir: str, snapshot_date: date = date(2022, 9, 30)
) -> DataFrame:
    """Append one date's snapshots to all three landing tables and return a summary per table."""
    dataset = open_dataset(spark, data_dir)
    results = restore.restore_objects(
        dataset.trial_workspace(*OBJECTS), dataset.archive, snapshot_date
    )
    return restore.describe_restores(results)


RESTORE_HR_TABLES_SQL = f"""
WITH {sql.CELLS_CTES},
merged AS (
    SELECT object_name, cells, false AS restored FROM live
    UNION ALL SELECT object_name, cells, true FROM kept WHERE snapshot_date = DATE '2022-09-30')
SELECT object_name, if(count(*) FILTER (restored) > 0, 'restored', 'missing') AS status,
       count(*) FILTER (NOT restored) AS rows_before, count(*) FILTER (restored) AS rows_restored,
       count(cells) AS rows_after, count(DISTINCT cells) AS distinct_rows_after
FROM objects LEFT JOIN merged USING (object_name) GROUP BY object_name"""


def resume_stopped_restore(
    spark: SparkSession, data_dir: str, run_date: date = date(2022, 12, 31)
) -> DataFrame:
    """Resume an interrupted restore, using its completion markers to avoid duplicate appends."""
    dataset = open_dataset(spark, data_dir)
    workspace = dataset.trial_workspace(*OBJECTS)
    workspace.marks.adopt(dataset.marks, run_date, RESTORE)
    results = restore.restore_objects(workspace, dataset.archive, run_date)
    return restore.describe_restores(results).select(
        "object_name",
        col("status").alias("action"),
        col("rows_restored").alias("rows_added"),
        "rows_after",
    )


RESUME_STOPPED_RESTORE_SQL = f"""
WITH {sql.CELLS_CTES},
state AS (
    SELECT object_name,
           EXISTS (FROM task_marks m WHERE m.object_name = o.object_name
                   AND task = 'restore' AND run_date = DATE '2022-12-31') AS done,
           (SELECT count(*) FROM live l WHERE l.object_name = o.object_name) AS held,
           (SELECT count(*) FROM kept k WHERE k.object_name = o.object_name
            AND snapshot_date = DATE '2022-12-31') AS offered
    FROM objects o)
SELECT object_name,
       CASE WHEN done THEN 'skipped' WHEN offered > 0 THEN 'restored' ELSE 'missing' END AS action,
       if(done, 0, offered) AS rows_added, held + rows_added AS rows_after
FROM state"""


def restore_replace(
    spark: SparkSession, data_dir: str, snapshot_date: date = date(2022, 3, 31)
) -> DataFrame:
    """Roll the hires table back to a snapshot and return the updated table."""
    dataset = open_dataset(spark, data_dir)
    workspace = dataset.trial_workspace(HIRES)
    return restore.restore_object(
        workspace, dataset.archive, snapshot_date, HIRES, replace=True
    ).after


RESTORE_REPLACE_SQL = """
WITH snapshot AS (
    SELECT * EXCLUDE (snapshot_date) FROM hire_snapshots WHERE snapshot_date = DATE '2022-03-31')
SELECT * FROM snapshot
UNION ALL
SELECT * FROM hired_employees WHERE NOT EXISTS (FROM snapshot)"""


def recover_and_rebuild(
    spark: SparkSession, data_dir: str, snapshot_date: date = date(2022, 3, 31)
) -> DataFrame:
    """Restore lost landing tables, rebuild both reports, and return the department report."""
    dataset = open_dataset(spark, data_dir)
    workspace = dataset.trial_workspace()
    recover(workspace, dataset.archive, snapshot_date)
    return workspace.table(DEPARTMENT_REPORT.table_name).read()


RECOVER_AND_REBUILD_SQL = f"""
WITH hire_rows AS (SELECT * FROM hire_snapshots WHERE snapshot_date = DATE '2022-03-31'),
department_rows AS (SELECT * FROM department_snapshots WHERE snapshot_date = DATE '2022-03-31'),
job_rows AS (SELECT * FROM job_snapshots WHERE snapshot_date = DATE '2022-03-31'),
{sql.ENTRIES_CTES}
{sql.DEPARTMENT_REPORT}"""


def restore_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore employees missing from the hires table and return the restored rows."""
    dataset = open_dataset(spark, data_dir)
    return restore.restore_missing_ids(
        dataset.trial_workspace(HIRES), HIRES, dataset.snapshots(HIRES)
    )


RESTORE_MISSING_ROWS_SQL = """
SELECT DISTINCT * FROM hire_snapshots ANTI JOIN hired_employees USING (id)
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY id)"""


def purge_expired_hires(
    spark: SparkSession, data_dir: str, before: date = date(2019, 1, 1)
) -> DataFrame:
    """Purge employees last hired before a cutoff from copies of the hires and all snapshots."""
    dataset = open_dataset(spark, data_dir)
    workspace = dataset.trial_workspace()
    table = workspace.landing(HIRES)

    def copy_snapshot(day: date) -> None:
        workspace.backups.write(table.name, day, dataset.archive.find(table.name, day))

    copy_tasks = [partial(copy_snapshot, day) for day in dataset.snapshot_dates(HIRES)]
    run_concurrently(spark, [partial(table.replace, dataset.hires), *copy_tasks])
    return retention.purge_expired(workspace, before).report


PURGE_EXPIRED_HIRES_SQL = f"""
WITH held AS (
    SELECT id, datetime, NULL::DATE AS snapshot_date FROM hired_employees
    UNION ALL SELECT id, datetime, snapshot_date FROM hire_snapshots),
judged AS (
    SELECT id, snapshot_date,
           coalesce(max({sql.HIRE_TIME_EXPR}) OVER (PARTITION BY id) < DATE '2019-01-01', false) AS gone
    FROM held
    UNION ALL SELECT NULL, NULL, NULL)
SELECT if(snapshot_date IS NULL, 'landing', 'snapshot') AS store, snapshot_date,
       count(*) FILTER (gone) AS rows_removed,
       count(DISTINCT id) FILTER (gone) AS employees_removed,
       count(*) FILTER (NOT gone) AS rows_kept
FROM judged GROUP BY snapshot_date"""
