"""Queries that run each operator with its production settings on a directory of Parquet tables.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality) and ``benchmark.parquet`` (item_id, text). Each query returns
one row per document or piece. Large outputs are replaced by digests so runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from musterbook.llm.decontamination import find_contamination
from musterbook.llm.language_id import (
    identify_languages,
    load_vocabulary,
    train_language_model,
)
from musterbook.llm.licenses import scan_licenses
from musterbook.llm.line_dedup import deduplicate_lines
from musterbook.llm.near_duplicates import find_near_duplicates
from musterbook.llm.packing import pack_pieces
from musterbook.llm.quality_classifier import score_quality, train_quality_model
from musterbook.llm.quality_rules import evaluate_documents
from musterbook.llm.suffix_dedup import deduplicate_substrings
from musterbook.llm.tokens import tokenize_and_split, resolve_tokenizer_path

LANGUAGE_VOCABULARY = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels for evaluation."""
    docs = _read_texts(spark, folder)
    is_held_out = _assign_fold(4) == 2
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out)
    model = train_quality_model(
        docs, train_labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate lines and passages, returning each text and its removed byte spans."""
    deduplicated = deduplicate_lines(_read_texts(spark, folder))
    return deduplicated.select("doc_id", "text", *_removal_counts(), "removed")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    contamination = find_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(col("item_ids")).alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id::VARCHAR AS item_id, NULL AS doc_id, text FROM benchmark
    UNION ALL SELECT false, NULL, doc_id, text FROM documents
), split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, item_id, doc_id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + width], ' ')
            FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item
), found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc_id) WHERE NOT is_item
"""


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document names or quotes, and the positions of its base phrases."""
    scanned = scan_licenses(_read_texts(spark, folder))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["base"])
    ).select(
        "doc_id",
        "n_words",
        _array_size(col("base")).alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _join_sorted_distinct(col("base.label")).alias("base_labels"),
        _join_sorted_distinct(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report removal counts and a digest of what remains."""
    return deduplicate_substrings(_read_texts(spark, folder), min_bytes=100).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        *_removal_counts(),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each piece of each document to a training sequence and an offset within it."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_and_split(
        _read_texts(spark, folder), tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, source boilerplate lines and filter decision."""
    return evaluate_documents(read_table(spark, folder, "documents"), host="source")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of similar documents."""
    return find_near_duplicates(_read_texts(spark, folder))


def predicted_languages(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict every document's language, holding out a third of the documents for evaluation."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _assign_fold(3) == 1
    vocabulary = load_vocabulary(
        resolve_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir)
    )
    model = train_language_model(docs.filter(~is_held_out), vocabulary)
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold by hashing ``doc_id``. Null ids go to fold 0."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % num_folds


def _array_size(values: Column) -> Column:
    return size(values).cast("bigint")


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def _removal_counts() -> list[Column]:
    zero = lit(0).cast("bigint")
    removed_bytes = aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return [
        removed_bytes.alias("n_removed"),
        _array_size(col("removed")).alias("n_spans"),
    ]
