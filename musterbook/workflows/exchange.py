"""Import and export tables as CSV with a header row, for exchange with other tools."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from musterbook.operators.frames import materialized
from musterbook.operators.running import with_row_number
from musterbook.plans.runs import with_run_start
from musterbook.sources.csv_tables import read_csv, with_inferred_types, write_csv
from musterbook.sources.workspace import Workspace

REPORT_EXPORT = "new_hires_qtr"


def export_rows(workspace: Workspace, name: str, df: DataFrame) -> str:
    """Overwrite the named export with ``df`` and return its folder path."""
    folder = workspace.export_folder(name)
    write_csv(df, folder)
    return str(folder)


def export_numbered_report(
    workspace: Workspace, name: str, report: DataFrame
) -> DataFrame:
    """Export a report with a ``line_no`` ordered by department and job, and return the sorted rows.

    Empty strings are quoted in the output to distinguish them from nulls.
    """
    numbered_df = with_row_number(
        materialized(report), "department", ["job"], "line_no"
    )
    numbered_df = materialized(numbered_df.select("line_no", *report.columns)).orderBy(
        "line_no"
    )
    write_csv(numbered_df, workspace.export_folder(name), quote_empty_text=True)
    return numbered_df


def import_rows(
    workspace: Workspace, table_name: str, path: str, schema: StructType | None = None
) -> DataFrame:
    """Atomically overwrite a table from CSV, adding the run's start time to each row.

    Column types are inferred if no schema is given.
    """
    raw_df = read_csv(workspace.spark, path, schema=schema)
    typed_df = raw_df if schema else with_inferred_types(raw_df)
    return workspace.table(table_name).replace(with_run_start(typed_df))
