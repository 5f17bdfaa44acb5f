"""Detect license text by diagonal voting, using only built-in Spark functions.

Each word k-gram in a document is hashed and joined to an index of template k-grams. A match at
document position ``at`` and template position ``offset`` votes for diagonal ``at - offset``, the
implied start of the template. An exact copy fills one diagonal; an edited copy spreads its votes
over neighbouring diagonals, which are merged. Each span is then verified against the actual words.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from musterbook.llm.documents import stored
from musterbook.llm.license_templates import TEMPLATES, LicenseTemplate
from musterbook.operators.skew import salted_join

# A word is a run of letters, digits and non-ASCII characters. This translation lowercases A-Z and
# replaces separators with spaces, which is much cheaper than tokenizing with a regex.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_FOLDING = (ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS))


@dataclass(frozen=True)
class VotingConfig:
    """Thresholds for matching text against a template.

    Each vote is a k-gram of ``gram_words`` words. Diagonals at most ``max_drift`` words apart are
    merged. A span is accepted if its matched words cover at least ``min_score`` of both the span
    and the template. Templates shorter than ``min_inexact_words`` words require an exact match,
    because changing one word, such as a version number, can indicate a different license.
    """

    gram_words: int = 3
    max_drift: int = 8
    min_score: float = 0.75
    min_inexact_words: int = 16


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    config: VotingConfig = VotingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and license ``matches`` for each row of ``docs``.

    Each match has the span's ``start`` and ``end`` as zero-based word offsets, the template's
    ``label`` and ``base``, and a ``score`` that is 1 for an exact copy. Matches may overlap, and
    every exact copy is listed. Matching ignores case (A-Z), whitespace and punctuation.

    Each row is scanned independently and in full, regardless of id, length or duplicates. Null and
    empty texts have no words and no matches. Other columns are ignored, and empty input returns no
    rows.
    """
    template_index = _build_template_index(
        docs.sparkSession, templates, config.gram_words
    )
    with_row_ids = docs.select(
        monotonically_increasing_id().alias("row"), "doc_id", "text"
    )
    joined = salted_join(
        _explode_ngrams(with_row_ids, config.gram_words),
        template_index,
        ["hash"],
        "left",
    )
    # Keep each text's first k-gram even if unmatched, so the same scan also provides word counts.
    is_first = coalesce("at", lit(0)) == 0
    hits = stored(joined.filter(col("template").isNotNull() | is_first).drop("hash"))

    spans = _verify_bands(
        _merge_diagonals(hits.filter(col("template").isNotNull()), config), config
    )
    match = struct("start", "end", "label", "base", "score")
    matches = spans.groupBy("row").agg(sort_array(collect_list(match)).alias("matches"))
    word_counts = hits.filter(is_first).select("row", "doc_id", "n_words").distinct()
    matches_or_empty = coalesce("matches", array()).alias("matches")
    return word_counts.join(matches, "row", "left").select(
        "doc_id", "n_words", matches_or_empty
    )


def _explode_ngrams(rows: DataFrame, width: int) -> DataFrame:
    """Explode ``text`` into one row per ``gram``, with ``hash``, position and ``n_words``."""
    text = translate(coalesce("text", lit("")), *_FOLDING)
    tokenized = rows.withColumn("words", array_remove(split(text, " "), ""))
    tokenized = tokenized.withColumn("n_words", size("words").cast("bigint"))
    ngram_count = greatest(size("words") - width + 1, lit(0))
    shifted = [
        F.slice("words", shift + 1, ngram_count).alias(f"w{shift}")
        for shift in range(width)
    ]
    ngrams = posexplode_outer(arrays_zip(*shifted)).alias("at", "gram")
    return (
        tokenized.select("*", ngrams)
        .drop("text", "words")
        .withColumn("hash", xxhash64("gram"))
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], width: int
) -> DataFrame:
    """Build the template k-gram index, materialized so Spark can decide whether to broadcast it."""
    translation_table = str.maketrans(*_FOLDING)
    template_words = [
        template.text.translate(translation_table).encode().split()
        for template in templates
    ]
    if min(map(len, template_words), default=0) < width:
        raise ValueError(f"a scan needs templates of at least {width} words each")
    entries = [
        struct(*(lit(value).alias(name) for name, value in template._asdict().items()))
        for template in templates
    ]
    templates_df = spark.range(1).select(
        posexplode(array(*entries)).alias("template", "entry")
    )
    ngrams = _explode_ngrams(templates_df.select("template", "entry.*"), width)
    return stored(
        ngrams.withColumnsRenamed(
            {"n_words": "length", "at": "offset", "gram": "wanted"}
        )
    )


def _merge_diagonals(hits: DataFrame, config: VotingConfig) -> DataFrame:
    """Group votes by diagonal and merge nearby diagonals into bands, keeping full ones separate."""
    group_keys = ["row", "template", "label", "base", "length"]
    vote = struct("at", "offset", (col("gram") == col("wanted")).alias("same"))
    diagonal = (col("at") - col("offset")).alias("diagonal")
    diagonals = hits.groupBy(*group_keys, diagonal).agg(
        collect_list(vote).alias("votes")
    )
    is_full = size("votes") == col("length") - config.gram_words + 1
    diagonals = diagonals.withColumn("full", is_full)
    diagonals = diagonals.filter(
        col("full") | (col("length") >= config.min_inexact_words)
    )

    window_spec = Window.partitionBy("row", "template", "full").orderBy("diagonal")
    exceeds_drift = (
        col("diagonal") - lag("diagonal").over(window_spec) > config.max_drift
    )
    with_band_starts = diagonals.withColumn("opens", col("full") | exceeds_drift)
    bands = with_band_starts.withColumn("band", count_if("opens").over(window_spec))
    votes = sort_array(flatten(collect_list("votes"))).alias("votes")
    merged = bands.groupBy(*group_keys, "full", "band").agg(votes)
    return merged.filter(
        size("votes") * config.gram_words >= config.min_score * col("length")
    )


def _verify_bands(bands: DataFrame, config: VotingConfig) -> DataFrame:
    """Keep bands in which enough words match the template exactly and in order."""
    width = lit(config.gram_words)

    def make_state(
        matched_words: Column, doc_end: Column, template_end: Column
    ) -> Column:
        return struct(
            matched_words.alias("words"),
            doc_end.alias("at"),
            template_end.alias("offset"),
        )

    def update_state(acc: Column, vote: Column) -> Column:
        doc_end = vote["at"] + width
        template_end = vote["offset"] + width
        new_words = least(width, doc_end - acc["at"], template_end - acc["offset"])
        return when(
            new_words > 0, make_state(acc["words"] + new_words, doc_end, template_end)
        ).otherwise(acc)

    verified_votes = F.filter("votes", lambda vote: vote["same"])
    aligned = bands.withColumns(
        {
            "start": get(verified_votes, 0)["at"].cast("bigint"),
            "reached": aggregate(
                verified_votes, make_state(lit(0), lit(0), lit(0)), update_state
            ),
        }
    ).withColumn("end", col("reached.at").cast("bigint"))
    score = col("reached.words") / greatest("length", col("end") - col("start"))
    threshold = when(
        col("length") >= config.min_inexact_words, config.min_score
    ).otherwise(1.0)
    return aligned.withColumn("score", score).filter(col("score") >= threshold)
