"""Build the reporting tables (models) from the landing tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from musterbook.operators.frames import create_empty_df, union_all
from musterbook.operators.layout import cluster_by_range
from musterbook.plans.entries import REPORT_YEAR
from musterbook.plans.quality import find_malformed_dates
from musterbook.plans.reports import (
    GROUP_KEYS,
    QUARTERS,
    department_totals,
    hires_by_quarter,
)
from musterbook.session import run_concurrently
from musterbook.sources.marks import TRANSFORM
from musterbook.sources.schema import DEPARTMENTS, HIRES, JOBS, LANDING_SCHEMA_NAME
from musterbook.sources.workspace import Workspace

log = logging.getLogger(__name__)

ALL_MODELS = "<NA>"
MALFORMED_DATES_TABLE = "audit.malformed_hire_dates"

# Metadata key recording the source state that a model's table was built from.
SOURCE_STATE_KEY = "built from"


@dataclass(frozen=True)
class Model:
    """A reporting table. ``plan`` is called with the ``sources`` in order, then the year."""

    name: str
    plan: Callable[..., DataFrame]
    sources: tuple[str, ...]
    hire_counts: tuple[str, ...]
    cluster_by: tuple[str, ...] = ()
    tags: tuple[str, ...] = ()
    schema: str | None = None

    @property
    def target_schema(self) -> str:
        """The model's configured schema, or the landing schema if it is unset or blank."""
        return (self.schema or "").strip() or LANDING_SCHEMA_NAME

    @property
    def table_name(self) -> str:
        return f"{self.target_schema}.{self.name}"


QUARTERLY_REPORT = Model(
    name="rdz_new_hires_qtr",
    plan=hires_by_quarter,
    sources=(HIRES, DEPARTMENTS, JOBS),
    hire_counts=QUARTERS,
    cluster_by=GROUP_KEYS,
    tags=("rdz",),
    schema="rdz",
)
DEPARTMENT_REPORT = Model(
    name="rdz_total_hires_above_mean",
    plan=department_totals,
    sources=(HIRES, DEPARTMENTS),
    hire_counts=("total_hires",),
    cluster_by=("department",),
    tags=("rdz",),
    schema="rdz",
)
MODELS = (QUARTERLY_REPORT, DEPARTMENT_REPORT)


class MalformedDatesError(ValueError):
    """Raised when a strict build finds hire dates that cannot be parsed."""


@dataclass(frozen=True)
class DateCheckResult:
    """The result of validating hire dates in the rows used by the reports."""

    offenders: DataFrame
    offender_count: int

    @property
    def passed(self) -> bool:
        return self.offender_count == 0

    def require_passed(self) -> None:
        if not self.passed:
            raise MalformedDatesError(
                f"hire dates are malformed; see {MALFORMED_DATES_TABLE}"
            )


def check_dates(workspace: Workspace) -> DateCheckResult:
    """Store the malformed hire dates that would reach the reports, and return the check result.

    The hires are scanned only if the hires or departments table has changed since the last check.
    """
    table = workspace.table(MALFORMED_DATES_TABLE)
    versions = _versions(workspace, [HIRES, DEPARTMENTS])
    if table.version().stamps.get(SOURCE_STATE_KEY) == versions:
        violations = table.read()
    else:
        malformed_df = find_malformed_dates(
            *(workspace.landing(name).read() for name in versions)
        )
        violations = table.replace(malformed_df, stamps={SOURCE_STATE_KEY: versions})
    result = DateCheckResult(violations, violations.count())
    if not result.passed:
        log.warning(
            "%d malformed hire dates; see %s",
            result.offender_count,
            MALFORMED_DATES_TABLE,
        )
    return result


def run_models(
    workspace: Workspace,
    run_date: date,
    tag: str = ALL_MODELS,
    *,
    full_refresh: bool = False,
    year: int = REPORT_YEAR,
    strict: bool = False,
    models: Sequence[Model] = MODELS,
) -> list[Model]:
    """Build the models matching ``tag``, mark the transform complete, and return those models."""
    selected = [model for model in models if tag == ALL_MODELS or tag in model.tags]
    if not selected:
        log.warning("no model carries the tag %r", tag)
        return selected
    build_models(
        workspace, selected, full_refresh=full_refresh, year=year, strict=strict
    )
    workspace.marks.add(run_date, TRANSFORM, None, f"tag {tag}")
    return selected


def build_models(
    workspace: Workspace,
    models: Sequence[Model],
    *,
    full_refresh: bool = True,
    year: int = REPORT_YEAR,
    strict: bool = False,
) -> None:
    """Build models concurrently. If a model fails, its table is unchanged and the error propagates.

    Nothing is built unless all sources are readable. Malformed hire dates are reported and treated
    as null; with ``strict`` they fail the build before any report changes.
    """
    for source in {source for model in models for source in model.sources}:
        workspace.landing(source).read()
    steps = [
        partial(build_model, workspace, model, year, full_refresh) for model in models
    ]
    if strict:
        check_dates(workspace).require_passed()
    else:
        steps.append(partial(check_dates, workspace))
    run_concurrently(workspace.spark, steps)


def build_model(
    workspace: Workspace, model: Model, year: int, full_refresh: bool
) -> None:
    """Fully rebuild a model's table if it is stale or ``full_refresh`` is set."""
    if full_refresh or not is_up_to_date(workspace, model, year):
        metadata = {SOURCE_STATE_KEY: get_source_state(workspace, model, year)}
        df = model.plan(
            *(workspace.landing(name).read() for name in model.sources), year
        )
        workspace.table(model.table_name).replace(
            cluster_by_range(df, model.cluster_by), stamps=metadata
        )


def is_up_to_date(workspace: Workspace, model: Model, year: int) -> bool:
    """Return whether a model's table was built for ``year`` from the current source versions."""
    stored_state = (
        workspace.table(model.table_name).version().stamps.get(SOURCE_STATE_KEY)
    )
    return stored_state == get_source_state(workspace, model, year)


def get_source_state(workspace: Workspace, model: Model, year: int) -> dict[str, int]:
    """Return the inputs that determine a model's output: the year and current source versions."""
    return {"year": year, **_versions(workspace, model.sources)}


def describe_models(workspace: Workspace, models: Sequence[Model]) -> DataFrame:
    """Return one row per model with its schema, clustering columns, row count and total hires."""
    columns = "model string, target_schema string, cluster_columns string, "
    summaries = [
        create_empty_df(
            workspace.spark, columns + "row_count bigint, hire_total bigint"
        )
    ]
    for model in models:
        hire_total = F.sum(sum(map(col, model.hire_counts)))
        summaries.append(
            workspace.table(model.table_name)
            .read()
            .agg(
                lit(model.name).alias("model"),
                lit(model.target_schema).alias("target_schema"),
                lit(",".join(model.cluster_by)).alias("cluster_columns"),
                count("*").alias("row_count"),
                coalesce(hire_total, lit(0)).alias("hire_total"),
            )
        )
    return union_all(summaries)


def _versions(workspace: Workspace, object_names: Sequence[str]) -> dict[str, int]:
    return {name: workspace.landing(name).version().number for name in object_names}
