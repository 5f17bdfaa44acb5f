"""Tests that the quality classifier learns passage-level attention from document-level labels."""

import random

import numpy as np
import pytest

from musterbook.llm import attention
from musterbook.llm.quality_classifier import score_quality, train_quality_model
from musterbook.llm.sampling import sample_per_class, limit_bytes_per_class
from musterbook.operators.frames import create_literal_df
from tests.comparing import row_multiset
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_document(rng, good):
    """Generate a synthetic document, replacing one passage with spam unless ``good`` is true."""
    passages = [generate_text(rng, 64) for _ in range(rng.randint(3, 9))]
    if not good:
        passages[rng.randrange(len(passages))] = (
            generate_text(rng, 64).upper().replace(" ", "$$$ ")
        )
    return "\n".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = [
        (doc_id, generate_document(rng, doc_id % 3)) for doc_id in range(150)
    ] + make_edge_case_rows()
    labels = [(doc_id, min(doc_id % 3, 1)) for doc_id in range(150)]
    edge_case_labels = [(1, 1), (2, None), (None, 0), (777, 0), (4, 5), (9000, 0)]
    labels_df = create_literal_df(spark, labels + edge_case_labels, LABELS_SCHEMA)
    return train_quality_model(
        with_colliding_columns(make_docs_df(spark, docs)), labels_df
    )


def test_single_spam_passage_lowers_score_and_has_highest_attention(spark, model):
    rng = random.Random(1)
    texts = [generate_document(rng, i % 2) for i in range(60)]
    texts.append(f"{generate_text(rng, 64 * 40)}\n{generate_document(rng, good=False)}")
    for row in score_quality(
        make_docs_df(spark, list(enumerate(texts))), model
    ).collect():
        assert (row.score >= 0.7) == ("$$$" not in row.text)
        top_passage = max(row.passages, key=lambda passage: passage.attention)
        assert ("$$$" in row.text[top_passage.start : top_passage.end]) == (
            "$$$" in row.text
        )


def test_edge_case_scores_cover_full_text_and_depend_only_on_text(spark, model):
    rows = score_quality(
        with_colliding_columns(make_docs_df(spark, make_edge_case_rows())), model
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert_columns_preserved(rows, replaced=("score",))
    scores = {}
    for row in rows:
        assert 0 <= row.score <= 1
        assert row.score == pytest.approx(scores.setdefault(row.text or "", row.score))
        starts, ends, weights = zip(*row.passages)
        assert (*starts, len((row.text or "").encode())) == (0, *ends)
        assert sum(weights) == pytest.approx(1)
    assert score_quality(make_docs_df(spark, []), model).isEmpty()


def test_model_trained_without_labels_scores_one_half(spark):
    empty_model = train_quality_model(
        make_docs_df(spark, []), create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_quality(make_docs_df(spark, [(1, "text")]), empty_model).first().score
        == 0.5
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = attention.init_network(5, rng)
    network = network._replace(output=rng.normal(size=network.output.shape))
    instances = 5 * rng.normal(size=(9, 5))
    bounds = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])
    weights = np.array([1.0, 2.0, 0.5])

    def compute_loss():
        probability = attention.forward(network, instances, bounds).probability
        return -weights @ np.log(np.where(labels, probability, 1 - probability))

    gradients = attention.compute_gradient(network, instances, bounds, labels, weights)
    for param, gradient in zip(network, gradients):
        delta = 1e-7 * rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        param -= delta


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "int(id % 100 = 0) AS label", "md5(string(id)) AS text"
    )
    sampled_df, class_sizes = sample_per_class(df, "text", 50)
    assert class_sizes == {0: 2970, 1: 30}
    assert row_multiset(sampled_df.select("label")) == {(0,): 50, (1,): 30}
    assert row_multiset(
        sample_per_class(df.repartition(3), "text", 50)[0]
    ) == row_multiset(sampled_df)
    assert row_multiset(limit_bytes_per_class(sampled_df, 32 * 40).select("label")) == {
        (0,): 40,
        (1,): 30,
    }
