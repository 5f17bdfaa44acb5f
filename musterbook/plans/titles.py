"""Map job title variants to a canonical title.

Titles are compared in normalized form (the ``wording`` column), ignoring case, accents and
punctuation. Each normalized title links to at most one other, using the first rule that matches:

- ``qualified``: it only appends words to another title of the same id, or a parenthetical to any
  title, as in "Dock Planner II (pilot)". Qualifiers that distinguish two active jobs, as in
  "Engineer (Civil)" and "Engineer (Software)", are preserved.
- ``misspelt``: it differs in one long word, by one or two edits, and that word is much rarer than
  the other. Short words are ignored, so "Planner I" and "Planner II" remain distinct.
- ``renamed``: it is no longer active, and its id continued under another title.

An active title never links to a retired one, and retired titles are resolved separately per id, so
a shared former title does not merge two jobs. Different levels, such as I and II, are never merged.
Two unrelated titles that only share an id are a conflict in the lookup table and are left as is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    stack,
    struct,
    transform,
    trim,
    upper,
    when,
    xxhash64,
)

from musterbook.functions.text import normalize_words, normalize_whitespace
from musterbook.operators.components import connected_components
from musterbook.operators.edit_distance import find_similar_texts
from musterbook.operators.frames import materialized, union_all

# Minimum length of the correct word for a spelling correction at edit distance one or two.
_MIN_LENGTH_ONE_EDIT = 5
_MIN_LENGTH_TWO_EDITS = 8

# The correct spelling must occur in at least this many times as many titles as the misspelling.
_RARITY_THRESHOLD = 3

# Matches job level tokens: numbers, small Roman numerals and seniority grades.
_LEVEL_PATTERN = r"(?<!\S)(?:[0-9]+|i{1,3}|iv|vi{0,3}|ix|x|junior|senior|jr|sr)(?!\S)"


def build_title_mapping(
    hires: DataFrame, jobs: DataFrame, job_snapshots: DataFrame
) -> DataFrame:
    """Build the canonical title mapping, with one row per job id and current or former title.

    ``standard_job`` is the canonical title, and ``reason`` is the rule that applied: ``standard``,
    ``respelt`` for a title with the same normalized form, or a rule from the module docstring.
    ``in_use`` flags rows still in ``jobs``, and ``hire_rows`` counts hire rows with that job id.
    """
    titles = materialized(_build_title_history(hires, jobs, job_snapshots))
    candidates = union_all(
        [
            _find_qualifier_edges(titles),
            _find_misspelling_edges(titles),
            _find_rename_edges(titles),
        ]
    )
    best_edges = materialized(
        _filter_valid_edges(candidates, titles)
        .groupBy("node")
        .agg(F.min(struct("priority", "target", "target_node", "reason")).alias("link"))
        .select("node", "link.target", "link.target_node", "link.reason")
    )
    edges = best_edges.select(col("node").alias("a"), col("target_node").alias("b"))
    clustered = (
        titles.join(best_edges, "node", "left")
        .join(connected_components(edges), "node", "left")
        .withColumn("family", coalesce("component", "node"))
    )
    reason = (
        when(col("job") == col("standard_job"), "standard")
        .when(col("wording") == col("standard_wording"), "respelt")
        .otherwise(coalesce("reason", lit("renamed")))
    )
    return clustered.join(_select_canonical_titles(clustered), "family").select(
        "job_id", "job", "standard_job", reason.alias("reason"), "in_use", "hire_rows"
    )


def apply_title_mapping(jobs: DataFrame, title_mapping: DataFrame) -> DataFrame:
    """Replace each title in the jobs lookup with its canonical title, for use in any report."""
    mapping = title_mapping.select(col("job_id").alias("id"), "job", "standard_job")
    joined = jobs.join(mapping, ["id", "job"], "left")
    return joined.select("id", col("standard_job").alias("job")).distinct()


def _build_title_history(
    hires: DataFrame, jobs: DataFrame, job_snapshots: DataFrame
) -> DataFrame:
    """Return each job id and title with its normalized form and first and last seen dates.

    The live table counts as the latest snapshot. A normalized title is ``current`` if any id still
    uses it. Current titles get a single graph ``node``; retired titles get one per id.
    """
    sentinel_date = expr("DATE '9999-12-31'")
    history = job_snapshots.unionByName(jobs.withColumn("snapshot_date", sentinel_date))
    hire_counts = hires.groupBy("job_id").agg(count("*").alias("hire_rows"))
    titles = (
        history.filter(col("job").isNotNull())
        .groupBy(col("id").alias("job_id"), "job")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
        .withColumn("in_use", col("last_seen") == sentinel_date)
        .withColumn(
            "wording", coalesce(nullif(normalize_words(col("job")), lit("")), "job")
        )
    )
    current_flags = titles.groupBy("wording").agg(bool_or("in_use").alias("current"))
    return (
        titles.join(current_flags, "wording")
        .withColumn("node", _node_id("wording", "current"))
        .join(hire_counts, "job_id", "left")
        .fillna(0, "hire_rows")
    )


def _node_id(title_col: str, is_current_col: str) -> Column:
    return xxhash64(title_col, when(~col(is_current_col), col("job_id")))


def _build_edges(pairs: DataFrame, priority: int, reason: str) -> DataFrame:
    return pairs.select(
        "node", "target", lit(priority).alias("priority"), lit(reason).alias("reason")
    )


def _filter_valid_edges(edges: DataFrame, titles: DataFrame) -> DataFrame:
    """Keep level-compatible edges that target a current title or link one id's retired titles."""
    targets = titles.selectExpr(
        "wording AS target", "current AS target_current"
    ).distinct()
    src_levels, dst_levels = (
        regexp_extract_all(name, lit(_LEVEL_PATTERN), 0)
        for name in ("wording", "target")
    )
    level_missing = (size(src_levels) == 0) | (size(dst_levels) == 0)
    return (
        edges.join(titles, "node")
        .join(targets, "target")
        .filter(col("wording") != col("target"))
        .filter(col("target_current") | ~col("current"))
        .filter(
            (src_levels == dst_levels) | ((col("reason") == "renamed") & level_missing)
        )
        .withColumn("target_node", _node_id("target", "target_current"))
        .join(titles.selectExpr("node AS target_node"), "target_node", "left_semi")
    )


def _find_qualifier_edges(titles: DataFrame) -> DataFrame:
    targets = titles.select("job_id", col("wording").alias("target"))
    words = split("wording", " ")
    prefixes = transform(words, lambda _, i: array_join(F.slice(words, 1, i + 1), " "))
    prefix_pairs = titles.withColumn("target", explode(prefixes))
    base_title = normalize_words(
        regexp_replace("job", r"(?<=\S)\s*\([^()]*\)\s*\z", "")
    )
    parenthetical_pairs = titles.withColumn("target", base_title)
    pairs = prefix_pairs.join(targets, ["job_id", "target"], "left_semi").unionByName(
        parenthetical_pairs.join(targets, "target", "left_semi")
    )
    active_variants = pairs.filter(col("in_use") & (col("wording") != col("target")))
    is_ambiguous = (F.min("wording") < F.max("wording")) & (
        F.min("job_id") < F.max("job_id")
    )
    ambiguity_flags = active_variants.groupBy("target").agg(
        is_ambiguous.alias("rivals")
    )
    unambiguous_pairs = pairs.join(
        ambiguity_flags.filter("rivals"), "target", "left_anti"
    )
    return _build_edges(unambiguous_pairs, 1, "qualified")


def _find_misspelling_edges(titles: DataFrame) -> DataFrame:
    """Build edges by correcting rare words to frequent words within a small edit distance."""
    words = split("wording", " ")
    tokens = titles.select("wording", explode(words).alias("wrong")).distinct()
    word_counts = materialized(
        tokens.filter(~col("wrong").rlike(r"\p{N}")).groupBy("wrong").count()
    )

    similar_words = find_similar_texts(
        word_counts.withColumnRenamed("wrong", "text"), [], max_edits=2
    )
    symmetric_pairs = stack(lit(2), "text_a", "text_b", "text_b", "text_a").alias(
        "wrong", "right"
    )
    is_one_edit = col("distance") == 1
    min_length = when(is_one_edit, _MIN_LENGTH_ONE_EDIT).otherwise(
        _MIN_LENGTH_TWO_EDITS
    )
    corrections = (
        similar_words.select(symmetric_pairs, "distance")
        .join(word_counts.toDF("wrong", "wrong_uses"), "wrong")
        .join(word_counts.toDF("right", "right_uses"), "right")
        .filter(length("right") >= min_length)
        .filter(col("right_uses") >= _RARITY_THRESHOLD * col("wrong_uses"))
    )
    corrected = transform(words, lambda word: coalesce(nullif(word, "wrong"), "right"))
    pairs = tokens.join(corrections, "wrong").withColumn(
        "target", array_join(corrected, " ")
    )
    return _build_edges(
        pairs.join(titles.select("wording", "node"), "wording"), 2, "misspelt"
    )


def _find_rename_edges(titles: DataFrame) -> DataFrame:
    """Link a retired title to its id's latest title, if added later or the only active one."""
    latest = F.max(struct("last_seen", "first_seen", "wording"))
    successors = (
        titles.filter(trim("wording") != "")
        .groupBy("job_id")
        .agg(
            latest["wording"].alias("target"),
            latest["first_seen"].alias("introduced"),
            (count_if("in_use") == 1).alias("sole_title"),
        )
    )
    retired = titles.join(
        titles.filter("in_use").select("wording"), "wording", "left_anti"
    )
    is_superseded = col("sole_title") | (col("introduced") > col("last_seen"))
    return _build_edges(
        retired.join(successors, "job_id").filter(is_superseded), 3, "renamed"
    )


def _select_canonical_titles(clustered: DataFrame) -> DataFrame:
    """Select one title per cluster: prefer active, non-variant, mixed case, short, most hires."""
    title = normalize_whitespace(col("job"))
    sort_key = struct(
        ~col("in_use"),
        col("target").isNotNull(),
        (title == upper(title)) | (title == lower(title)),
        length(title),
        -col("hire_rows"),
        title.alias("standard_job"),
        col("wording").alias("standard_wording"),
    )
    canonical = clustered.groupBy("family").agg(F.min(sort_key).alias("best"))
    return canonical.select("family", "best.standard_job", "best.standard_wording")
