"""Entity resolution for people and departments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from musterbook.functions.text import trim_and_lower_ascii, has_content
from musterbook.operators.components import connected_components, build_shared_key_edges
from musterbook.operators.edit_distance import bounded_edit_distance, find_similar_texts
from musterbook.operators.frames import materialized
from musterbook.operators.layout import spread_by
from musterbook.operators.skew import block_join, salted_join
from musterbook.plans.entries import select_complete_hires

# Maximum rows in a block (same hire time and department) for direct pairwise comparison.
MAX_DIRECT_JOIN_ROWS = 64

# Sentinel id for people whose real id is unknown.
PLACEHOLDER_ID = 0

_BLOCKING_KEYS = ["hire_date", "department_id"]


def find_duplicate_hires(
    hires: DataFrame, max_edits: int = 2, direct_rows: int = MAX_DIRECT_JOIN_ROWS
) -> DataFrame:
    """Find all id pairs with the same hire time and department, and names within ``max_edits``.

    Rows are blocked by hire time and department. Most blocks have a single id and are dropped
    early. Small blocks are compared pairwise. Large blocks, such as those caused by a hiring fair
    or a default date, use an exact similarity join.
    """
    rows = select_complete_hires(
        hires.filter(has_content(col("name"))), "department_id", "name"
    )
    blocks = rows.groupBy(*_BLOCKING_KEYS).agg(
        (F.min("id") < F.max("id")).alias("shared"),
        (count("*") > direct_rows).alias("large"),
    )
    candidate_blocks = materialized(blocks.filter("shared").drop("shared"))
    rows = materialized(salted_join(rows, candidate_blocks, _BLOCKING_KEYS).distinct())

    matches = _match_pairwise(rows.filter(~col("large")), max_edits)
    if rows.filter("large").count():
        matches = matches.unionByName(
            _match_by_name_index(rows.filter("large"), max_edits)
        )
    return matches.groupBy("id_a", "id_b").agg(
        F.min("distance").cast("bigint").alias("distance")
    )


def _suffix_columns(rows: DataFrame, suffix: str) -> DataFrame:
    columns = [col("id").alias(f"id_{suffix}"), col("name").alias(f"text_{suffix}")]
    return rows.select(*_BLOCKING_KEYS, *columns)


def _match_pairwise(rows: DataFrame, max_edits: int) -> DataFrame:
    rows = spread_by(rows, _BLOCKING_KEYS)
    pairs = (
        _suffix_columns(rows, "a")
        .join(_suffix_columns(rows, "b"), _BLOCKING_KEYS)
        .filter(col("id_a") < col("id_b"))
    )
    distance = bounded_edit_distance(col("text_a"), col("text_b"), max_edits).alias(
        "distance"
    )
    return pairs.select("id_a", "id_b", distance).filter(col("distance") >= 0)


def _match_by_name_index(rows: DataFrame, max_edits: int) -> DataFrame:
    """Match distinct names first, so that id pairs are generated only for actual matches."""
    names = rows.select(*_BLOCKING_KEYS, col("name").alias("text"))
    fuzzy_matches = find_similar_texts(names, _BLOCKING_KEYS, max_edits)
    exact_matches = names.distinct().select(*_BLOCKING_KEYS, "text", "text", lit(0))
    name_pairs = materialized(fuzzy_matches.union(exact_matches))
    left_matches = materialized(
        salted_join(_suffix_columns(rows, "a"), name_pairs, [*_BLOCKING_KEYS, "text_a"])
    )
    pairs = block_join(
        left_matches, _suffix_columns(rows, "b"), [*_BLOCKING_KEYS, "text_b"]
    )
    # Exact name matches produce each id pair in both orders; fuzzy matches produce it only once.
    id_a, id_b = col("id_a"), col("id_b")
    deduplicated = pairs.filter(
        when(col("distance") == 0, id_a < id_b).otherwise(id_a != id_b)
    )
    ordered_ids = [least(id_a, id_b).alias("id_a"), greatest(id_a, id_b).alias("id_b")]
    return deduplicated.select(*ordered_ids, "distance")


def resolve_person_ids(hires: DataFrame) -> DataFrame:
    """Map each id to its person's smallest id, linking ids that share a name and hire time."""
    return _assign_components(hires, _build_person_edges(hires)).toDF(
        "id", "person_id", "id_count"
    )


def map_to_person_ids(rows: DataFrame, hires: DataFrame) -> DataFrame:
    """Replace ``id`` with the canonical person id in ``rows``, a subset of ``hires``.

    ``name`` is set to null because its spelling may vary. The placeholder id does not link records:
    each name and hire time under it is treated as a separate person, and is merged with any real
    id that has the same name and hire time.
    """
    surrogate_id = when(col("id") == PLACEHOLDER_ID, xxhash64("name", "datetime"))
    rows, hires = (
        df.withColumn("id", coalesce(surrogate_id, "id")) for df in (rows, hires)
    )
    components = connected_components(_build_person_edges(hires))
    person_ids = materialized(components.select(col("node").alias("id"), "component"))
    updates = {"id": coalesce("component", "id"), "name": lit(None).cast("string")}
    return (
        salted_join(rows, person_ids, ["id"], "left")
        .withColumns(updates)
        .select(*rows.columns)
    )


def _build_person_edges(hires: DataFrame) -> DataFrame:
    rows = select_complete_hires(hires.filter(has_content(col("name"))), "name")
    return build_shared_key_edges(rows, "id", ["hire_date", "name"])


def group_departments_by_name(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Map each department id to a group linked by shared names, with the group's employee count."""
    names = departments.select(
        "id", trim_and_lower_ascii(col("department")).alias("name")
    )
    edges = build_shared_key_edges(names.filter(col("name") != ""), "id", ["name"])
    groups = _assign_components(departments, edges).toDF(
        "department_id", "canonical_id", "group_size"
    )
    groups = materialized(groups)
    employee_counts = (
        hires.join(groups, "department_id")
        .groupBy("canonical_id")
        .agg(count_distinct("id").alias("group_employees"))
    )
    return groups.join(employee_counts, "canonical_id", "left").select(
        *groups.columns, coalesce("group_employees", lit(0)).alias("group_employees")
    )


def _assign_components(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct ``id`` with the smallest id and the size of its connected component."""
    components = connected_components(edges).withColumnRenamed("node", "id")
    ids = rows.select("id").distinct().join(components, "id", "left")
    return ids.select("id", coalesce("component", "id"), coalesce("size", lit(1)))
