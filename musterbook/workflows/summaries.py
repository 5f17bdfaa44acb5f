"""Store sketches and fitted models so that downstream jobs do not need to rescan the hires."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from musterbook.operators.frames import collect_distinct_dates, materialized
from musterbook.plans.estimates import employee_sketches, snapshot_sketches
from musterbook.plans.prediction import (
    fit_department_model,
    compute_holdout_accuracy,
    count_labelled_rows,
    predict_departments,
)
from musterbook.sources.workspace import Workspace

log = logging.getLogger(__name__)

EMPLOYEE_SKETCHES_TABLE = "summaries.employee_sketches"
SNAPSHOT_SKETCHES_TABLE = "summaries.snapshot_sketches"
DEPARTMENT_MODEL_TABLE = "summaries.department_model"
DEPARTMENT_ACCURACY_TABLE = "summaries.department_model_accuracy"
SUGGESTIONS_TABLE = "audit.suggested_departments"


def store_employee_sketches(workspace: Workspace, hires: DataFrame) -> DataFrame:
    """Store and return one employee sketch per department and year."""
    return workspace.table(EMPLOYEE_SKETCHES_TABLE).replace(employee_sketches(hires))


def store_snapshot_sketches(
    workspace: Workspace,
    snapshots: DataFrame,
    signatures: Mapping[date, str] | None = None,
) -> DataFrame:
    """Store sketches for snapshots that are new or whose signature changed; return all sketches."""
    table = workspace.table(SNAPSHOT_SKETCHES_TABLE)
    metadata = {
        day.isoformat(): signature for day, signature in (signatures or {}).items()
    }
    if not table.exists():
        return table.replace(snapshot_sketches(snapshots), stamps=metadata)
    date_col = col("snapshot_date")
    changed_signatures = dict(metadata.items() - table.version().stamps.items())
    unchanged_df = table.read().filter(
        ~date_col.isin(list(map(date.fromisoformat, changed_signatures)))
    )
    new_df = snapshot_sketches(
        snapshots.filter(
            ~date_col.isin(collect_distinct_dates(unchanged_df, "snapshot_date"))
        )
    )
    return table.replace(unchanged_df.unionByName(new_df), stamps=metadata)


def train_department_model(
    workspace: Workspace, hires: DataFrame, split_date: date
) -> DataFrame:
    """Fit a model on hires before ``split_date``, and store it with its holdout accuracy.

    Hires on or after ``split_date`` form the holdout set.
    """
    counts = materialized(count_labelled_rows(hires, split_date))
    model = workspace.table(DEPARTMENT_MODEL_TABLE).replace(
        fit_department_model(counts)
    )
    accuracy = workspace.table(DEPARTMENT_ACCURACY_TABLE).replace(
        compute_holdout_accuracy(counts, model)
    )
    log.info("department model on hires from %s on: %s", split_date, accuracy.first())
    return model


def suggest_missing_departments(workspace: Workspace, hires: DataFrame) -> DataFrame:
    """Store and return the saved model's prediction for each hire with a null ``department_id``."""
    model = workspace.table(DEPARTMENT_MODEL_TABLE).read()
    unlabelled_df = (
        hires.filter(col("department_id").isNull()).drop("department_id").distinct()
    )
    return workspace.table(SUGGESTIONS_TABLE).replace(
        predict_departments(unlabelled_df, model)
    )
