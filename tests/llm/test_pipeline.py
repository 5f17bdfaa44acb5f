"""End-to-end tests that the corpus pipeline chains its stages and preserves clean documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from musterbook.llm import queries
from musterbook.llm.documents import stored
from musterbook.llm.tokens import ID_TYPE, resolve_tokenizer_path
from musterbook.operators.frames import create_literal_df
from tests.llm.corpus import (
    assert_columns_preserved,
    apply_random_edits,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

RNG = random.Random(0)
CLEAN_DOCS = [(doc_id, generate_text(RNG, 200)) for doc_id in range(20)]
QUESTION = generate_text(RNG, 25)
DIRTY_DOCS = [
    (20, "12345 ---"),
    (21, CLEAN_DOCS[0][1]),
    (22, apply_random_edits(RNG, CLEAN_DOCS[1][1], 2)),
    (
        23,
        f"{generate_text(RNG, 90)} {CLEAN_DOCS[2][1][200:800]} {generate_text(RNG, 90)}",
    ),
    (24, f"{generate_text(RNG, 90)} {QUESTION}"),
    (25, f"{CLEAN_DOCS[3][1]}\n{CLEAN_DOCS[4][1]}"),
]


def write_tables(spark, data_dir, rows):
    columns = {"lang": lit("north"), "source": lit(None).cast("string")}
    docs = make_docs_df(spark, rows).withColumns(
        columns | {"n_chars": length("text").cast("bigint")}
    )
    with_colliding_columns(docs).write.parquet(str(data_dir / "documents.parquet"))
    benchmark = create_literal_df(spark, [(1, QUESTION)], "item_id bigint, text string")
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, CLEAN_DOCS + DIRTY_DOCS + make_edge_case_rows()
    )
    docs = queries.read_table(spark, data_dir, "documents")
    rows, dropped_ids = docs.collect(), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in rows}
        input_dtypes = docs.dtypes
        docs = stored(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        assert_columns_preserved(rows := docs.collect())
        dropped_ids[name] = input_ids - {row.doc_id for row in rows}
    assert dropped_ids == {
        "language_id": {20, 9000, 9001, 9002, 9003},
        "near_duplicates": {21, 22},
        "substring_dedup": {25},
        "decontamination": {24},
    }
    texts = {row.doc_id: row.text for row in rows}
    assert (
        texts.items() >= set(CLEAN_DOCS) and CLEAN_DOCS[2][1][400:600] not in texts[23]
    )
    assert all(row.n_chars == len(row.text) for row in rows)

    packed = (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
        .filter("piece = 0")
        .collect()
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TRAINING_TOKENIZER))
    token_ids = {row.doc_id: np.frombuffer(row.ids, ID_TYPE).tolist() for row in packed}
    assert len(packed) == len(rows) and token_ids[23] == [
        *tokenizer.encode(texts[23]).ids,
        0,
    ]


@pytest.mark.parametrize(
    ("rows", "kept"), [(CLEAN_DOCS + DIRTY_DOCS, [*range(20), 23]), ([], [])]
)
def test_cli_writes_training_sequences(spark, tmp_path, rows, kept):
    corpus_pipeline.main(
        [write_tables(spark, tmp_path, rows), str(tmp_path / "sequences")]
    )
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert sorted(piece.doc_id for row in sequences for piece in row.pieces) == kept
