"""Build and read the hiring star schema: a hires fact table with department and job dimensions."""

from functools import partial

from pyspark.sql import DataFrame

from musterbook.plans.dimensions import (
    build_hire_facts,
    build_scd2_dimension,
    denormalize_facts,
)
from musterbook.session import run_concurrently
from musterbook.sources.workspace import Workspace

FACT_TABLE = "rdz.fact_hires"
DIMENSION_TABLES = {"department": "rdz.dim_department", "job": "rdz.dim_job"}


def rebuild_star_schema(
    workspace: Workspace,
    hires: DataFrame,
    department_snapshots: DataFrame,
    job_snapshots: DataFrame,
) -> None:
    """Rebuild the fact and dimension tables, staging all three before committing any.

    The fact table is committed last, with the dimension versions it references in its metadata, so
    ``read_star_schema`` reads a consistent set of tables even after a failure between commits.
    """
    dim_tables = {dim: workspace.table(name) for dim, name in DIMENSION_TABLES.items()}
    steps = [
        partial(dim_tables[dim].draft, build_scd2_dimension(snapshots, dim))
        for dim, snapshots in zip(dim_tables, (department_snapshots, job_snapshots))
    ]
    dim_drafts = dict(zip(dim_tables, run_concurrently(workspace.spark, steps)))
    fact_table = workspace.table(FACT_TABLE)
    fact_draft = fact_table.draft(
        build_hire_facts(hires, {dim: dim_drafts[dim].rows for dim in dim_tables})
    )
    for dim, table in dim_tables.items():
        table.replace(dim_drafts[dim])
    fact_table.replace(
        fact_draft, stamps={dim: dim_tables[dim].version().number for dim in dim_tables}
    )


def read_star_schema(workspace: Workspace) -> DataFrame:
    """Return the stored facts joined to their point-in-time department and job names."""
    fact_table = workspace.table(FACT_TABLE)
    facts = fact_table.read()
    dim_versions = fact_table.version().stamps
    dimensions = {
        dim: workspace.table(name).read_version(dim_versions[dim])
        for dim, name in DIMENSION_TABLES.items()
    }
    return denormalize_facts(facts, dimensions)
