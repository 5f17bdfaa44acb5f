"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, including any extra ones. Every stage
returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from musterbook.llm import queries
from musterbook.llm.decontamination import drop_contaminated
from musterbook.llm.documents import get_unused_column_name, stored
from musterbook.llm.language_id import (
    keep_identified,
    load_vocabulary,
    train_language_model,
)
from musterbook.llm.line_dedup import deduplicate_lines
from musterbook.llm.near_duplicates import drop_near_duplicates
from musterbook.llm.packing import assemble_sequences, pack_pieces
from musterbook.llm.tokens import tokenize_and_split, resolve_tokenizer_path
from musterbook.session import build_session
from musterbook.storage import Scratch


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is confidently identified by a model trained on ``lang``.

    Texts that are null or contain no letters are dropped. Rows without a ``lang`` label are
    classified like any other, and duplicate rows are kept or dropped together. If no row is
    labeled, every text containing a letter is kept.
    """
    vocabulary = load_vocabulary(resolve_tokenizer_path(queries.LANGUAGE_VOCABULARY))
    return keep_identified(docs, train_language_model(docs, vocabulary))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each cluster (nulls last).

    Identical rows count as duplicates, as do all null and empty texts.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, recompute ``n_chars``, and drop documents left blank.

    Rows with nothing to remove, including null and empty texts, pass through unchanged. Duplicate
    rows get the same result.
    """
    spans_column = get_unused_column_name(docs, "removed")
    is_unchanged = size(spans_column) == 0
    deduped_df = deduplicate_lines(docs, spans_column=spans_column)
    deduped_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        char_count = when(is_unchanged, col("n_chars")).otherwise(length("text"))
        deduped_df = deduped_df.withColumn("n_chars", char_count)
    return deduped_df.drop(spans_column)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Items shorter than ten words must match in full. Null and empty texts are kept, and duplicate
    rows are kept or dropped together.
    """
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, training sequence and offset.

    All rows are packed, including duplicates. A null or empty text yields only the
    end-of-document token.
    """
    tokenizer_path = resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    chunks_df = tokenize_and_split(
        docs, tokenizer_path, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    )
    return pack_pieces(chunks_df, queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Once a stage's output is written, its intermediate tables and the previous output are released.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    with Scratch() as scratch:
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir))
            scratch.keep_only_last()
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Prepare documents as training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    options = parser.parse_args(argv)
    packed_df = run(build_session("corpus_pipeline"), options.tables)
    assemble_sequences(packed_df).write.parquet(options.output)


if __name__ == "__main__":
    main()
