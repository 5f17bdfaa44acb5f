"""Queries that validate and load the logged uploads."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators.frames import union_all
from musterbook.plans.drift import profile_uploads
from musterbook.queries import sql_parts as sql
from musterbook.session import run_concurrently
from musterbook.sources.csv_records import good_rows
from musterbook.sources.dataset import open_dataset
from musterbook.sources.schema import HIRES, OBJECTS, object_schema
from musterbook.workflows import lenient_load, load
from musterbook.workflows.end_to_end import run_pipeline
from musterbook.workflows.transform import QUARTERLY_REPORT


def uploads_to_reports(
    spark: SparkSession, data_dir: str, run_date: date = date(2023, 1, 16)
) -> DataFrame:
    """Load the uploads, build both reports and back up; return the quarterly report."""
    data = open_dataset(spark, data_dir)
    workspace = data.trial_workspace()
    run_pipeline(workspace, data.uploads, run_date)
    return workspace.table(QUARTERLY_REPORT.table_name).read()


UPLOADS_TO_REPORTS_SQL = (
    f"WITH {sql.LOADED_CTES}, {sql.ENTRIES_CTES} {sql.QUARTERLY_REPORT}"
)


def upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return all invalid records, with their source file and rejection reason."""
    data = open_dataset(spark, data_dir)
    return load.list_rejects(data.trial_workspace(), data.uploads)


UPLOAD_REJECTS_SQL = f"""
WITH {sql.VALIDATED_RECORDS_CTES}
SELECT object_name, record_id, upload_date, file_name, record_text, reason
FROM judged WHERE reason IS NOT NULL"""


def upload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids each object's latest upload would add, drop or change, without loading it."""
    data = open_dataset(spark, data_dir)
    tasks = [
        partial(load.preview_load, data.landing(name), data.uploads, name)
        for name in OBJECTS
    ]
    return union_all(run_concurrently(spark, tasks))


UPLOAD_PREVIEW_SQL = f"""
WITH {sql.VALIDATED_RECORDS_CTES}, {sql.CELLS_CTES},
latest AS (SELECT object_name, max(upload_date) AS upload_date FROM records GROUP BY ALL),
incoming AS (
    SELECT object_name, [if(list_contains(integers, i), try_cast(f[i] AS BIGINT)::TEXT, f[i])
                         FOR i IN range(1, width + 1)] AS cells
    FROM judged JOIN latest USING (object_name, upload_date) WHERE reason IS NULL),
states AS (
    SELECT * FROM (SELECT object_name, cells[1] AS id, list_sort(list(DISTINCT cells)) AS old
                   FROM live GROUP BY ALL)
    FULL JOIN (SELECT object_name, cells[1] AS id, list_sort(list(DISTINCT cells)) AS new
               FROM incoming GROUP BY ALL) USING (object_name, id))
SELECT object_name, upload_date,
       count(id) FILTER (old IS NULL) AS ids_added, count(id) FILTER (new IS NULL) AS ids_dropped,
       count(id) FILTER (old <> new) AS ids_changed, count(id) FILTER (old = new) AS ids_unchanged
FROM latest LEFT JOIN states USING (object_name) GROUP BY ALL"""


def upload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each hire upload's size, null rates and department drift to detect a wrong file."""
    uploads = open_dataset(spark, data_dir).uploads
    valid_hires = good_rows(uploads.records(HIRES), object_schema(HIRES), "upload_date")
    return profile_uploads(valid_hires, uploads.dates(HIRES))


UPLOAD_DRIFT_SQL = f"""
WITH {sql.VALIDATED_RECORDS_CTES},
dates AS (
    SELECT upload_date, lag(upload_date) OVER (ORDER BY upload_date) AS previous_date
    FROM (SELECT DISTINCT upload_date FROM good_hires)),
mix AS (
    SELECT upload_date, department_id,
           count(*) / sum(count(*)) OVER (PARTITION BY upload_date) AS share
    FROM good_hires GROUP BY upload_date, department_id),
shifts AS (
    SELECT a.upload_date, 1 - sum(least(a.share, coalesce(b.share, 0))) AS department_shift
    FROM mix a JOIN dates USING (upload_date)
    LEFT JOIN mix b
      ON b.upload_date = previous_date AND b.department_id IS NOT DISTINCT FROM a.department_id
    WHERE previous_date IS NOT NULL GROUP BY ALL)
SELECT upload_date, count(id) AS good_records,
       1 - count({sql.HIRE_TIME_EXPR}) / nullif(count(id), 0) AS undated_share,
       1 - count(department_id) / nullif(count(id), 0) AS no_department_share, department_shift
FROM (SELECT DISTINCT upload_date FROM hire_uploads)
LEFT JOIN good_hires USING (upload_date) LEFT JOIN shifts USING (upload_date) GROUP BY ALL"""


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from the latest hire upload and quarantine the invalid ones."""
    data = open_dataset(spark, data_dir)
    latest_records = data.uploads.records(HIRES, data.uploads.dates(HIRES)[-1:])
    return lenient_load.load_valid_records(
        data.trial_workspace(), HIRES, latest_records
    )


LOAD_WITH_QUARANTINE_SQL = f"""
WITH {sql.VALIDATED_RECORDS_CTES}
SELECT * EXCLUDE (upload_date) FROM good_hires
WHERE upload_date = (SELECT max(upload_date) FROM hire_uploads)"""


def upsert_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all hire uploads into the landing table by id; return each row with its action."""
    data = open_dataset(spark, data_dir)
    records = data.uploads.records(HIRES)
    return lenient_load.upsert_records(data.trial_workspace(HIRES), HIRES, records)


UPSERT_UPLOADS_SQL = f"""
WITH {sql.VALIDATED_RECORDS_CTES},
winners AS (
    SELECT * EXCLUDE (record_id, upload_date) FROM good_hires
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY upload_date DESC, record_id DESC) = 1)
SELECT *, 'kept' AS action FROM hired_employees ANTI JOIN winners USING (id)
UNION ALL
SELECT *, if(id IN (SELECT id FROM hired_employees), 'updated', 'inserted') FROM winners"""
