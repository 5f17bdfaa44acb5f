"""Rewrite landing tables to fix data quality issues that can be corrected safely."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from musterbook.plans.quality import distinct_rows, with_repaired_dates
from musterbook.sources.schema import HIRES
from musterbook.sources.workspace import Workspace


def deduplicate_landing_table(workspace: Workspace, object_name: str) -> DataFrame:
    """Deduplicate a landing table and return its rows with their original counts in ``copies``."""
    table = workspace.landing(object_name)
    return table.replace(distinct_rows(table.read()), audit_columns=["copies"])


def repair_dates(workspace: Workspace) -> DataFrame:
    """Normalize all unambiguous dates in the hires table to the standard format.

    Returns the changed rows. The original text is in ``written_as``, also stored in the data files.
    """
    table = workspace.landing(HIRES)
    written_df = table.replace(
        with_repaired_dates(table.read()), audit_columns=["written_as"]
    )
    return written_df.filter(col("written_as").isNotNull())
