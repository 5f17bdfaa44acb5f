"""Build reports from externally maintained landing tables in the Spark catalog."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators.layout import cluster_by_range
from musterbook.plans.entries import REPORT_YEAR
from musterbook.session import run_concurrently
from musterbook.sources.schema import (
    LANDING_SCHEMA_NAME,
    landing_table_name,
    object_schema,
)
from musterbook.sources.tables import StagedWrite, MissingTableError, Table
from musterbook.sources.workspace import Workspace
from musterbook.workflows.transform import SOURCE_STATE_KEY, MODELS, Model


@dataclass(frozen=True)
class Sources:
    """The catalog schema of the landing tables and any table name overrides."""

    schema: str = LANDING_SCHEMA_NAME
    tables: Mapping[str, str] = field(default_factory=dict)

    def name(self, object_name: str) -> str:
        default_name = landing_table_name(object_name).partition(".")[2]
        return f"{self.schema}.{self.tables.get(object_name, default_name)}"

    def read(self, spark: SparkSession, object_name: str) -> DataFrame:
        """Read an object's required columns, refreshing the table to avoid stale file metadata."""
        name = self.name(object_name)
        required_columns = object_schema(object_name).names
        if not spark.catalog.tableExists(name):
            raise MissingTableError(f"source table {name} is not in the catalog")
        spark.catalog.refreshTable(name)
        df = spark.table(name)
        if missing := sorted(
            set(required_columns) - {column.lower() for column in df.columns}
        ):
            raise MissingTableError(
                f"source table {name} has no column {', '.join(missing)}"
            )
        return df.select(*required_columns)


def build_reports(
    workspace: Workspace,
    sources: Sources,
    target_schema: str = "rdz",
    year: int = REPORT_YEAR,
    models: Sequence[Model] = MODELS,
) -> list[str]:
    """Build the models directly from the source tables and return the models' catalog names.

    Data files are written to the workspace. The catalog is updated only after all models are
    staged, so a failed build leaves the existing reports readable.
    """
    spark = workspace.spark
    inputs = {
        name: sources.read(spark, name) for model in models for name in model.sources
    }
    tables = [
        workspace.table(f"{target_schema}.{model.name}", view=False) for model in models
    ]

    def stage_model(model: Model, table: Table) -> StagedWrite:
        df = model.plan(*map(inputs.get, model.sources), year)
        return table.draft(cluster_by_range(df, model.cluster_by))

    staged_writes = run_concurrently(
        spark, [partial(stage_model, *pair) for pair in zip(models, tables)]
    )
    for table, staged in zip(tables, staged_writes):
        table.replace(
            staged, stamps={SOURCE_STATE_KEY: {"catalog": sources.schema, "year": year}}
        )
        _register_external_table(table)
    return [table.name for table in tables]


def _register_external_table(table: Table) -> None:
    """Register a single-folder table as an external table, or atomically update its location."""
    spark, (folder,) = table.spark, table.folders()
    if spark.catalog.tableExists(table.name):
        spark.sql(f"ALTER TABLE {table.name} SET LOCATION {{folder}}", folder=folder)
        spark.catalog.refreshTable(table.name)
    else:
        schema = table.name.partition(".")[0]
        schema_location = str(table.location.parent)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {{home}}",
            home=schema_location,
        )
        spark.catalog.createTable(table.name, folder, "parquet")
