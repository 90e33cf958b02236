"""Tests for the quality and toxicity models: brute-force component checks and held-out accuracy."""

import math
import pickle
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skytally.llm.block_max import NO_NEIGHBOUR, BlockMaxIndex, SparseVectors
from skytally.llm.corpus import is_held_out, get_training_examples, read_table
from skytally.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    score_quality,
)
from skytally.llm.queries import quality_scores, toxicity_scores
from skytally.llm.ragged import RaggedArray, lengths_to_offsets
from skytally.llm.toxicity import fit_toxicity_model, score_toxicity
from skytally.llm.training import (
    PlattCalibration,
    SampleLimits,
    sample_training_examples,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    resolve_texts,
    table,
)
from tests.support import collect_dicts, collect_tuples


def make_examples_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), label=pa.int32())


def to_sparse_vectors(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        RaggedArray(terms, lengths_to_offsets((matrix > 0).sum(axis=1))),
        matrix[rows, terms],
    )


@pytest.mark.parametrize("block_size", [1, 7, 128])
def test_block_max_index_finds_exact_neighbours(block_size):
    rng = np.random.default_rng(block_size)
    vectors = rng.integers(1, 4, (400, 30)) * (rng.random((400, 30)) < 0.06) / 4
    indexed, queries = vectors[:300], vectors[300:]
    neighbours, products = BlockMaxIndex(
        to_sparse_vectors(indexed), 30, block_size
    ).nearest(to_sparse_vectors(queries), 25)
    exact_products = queries @ indexed.T
    assert np.array_equal(products, -np.sort(-exact_products)[:, :25])
    assert np.array_equal(
        products,
        np.take_along_axis(exact_products, neighbours, 1)
        * (neighbours != NO_NEIGHBOUR),
    )


def test_searching_many_similar_vectors_uses_bounded_memory():
    rng = np.random.default_rng(0)
    indexed = rng.integers(1, 4, (128, 100)) / 4
    queries = rng.integers(1, 4, (1500, 100)) / 4
    index = BlockMaxIndex(to_sparse_vectors(indexed), 100)
    sparse_queries = to_sparse_vectors(queries)
    tracemalloc.start()
    try:
        _, products = index.nearest(sparse_queries, 10)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 100e6
    assert np.array_equal(products, -np.sort(-queries @ indexed.T)[:, :10])


def test_dual_coordinate_descent_finds_maximum_margin():
    points = [(np.array([0]), np.array([x], np.float32)) for x in (1, 0, 3, 5)]
    labels = np.array([-1, -1, 1, 1])
    weights, bias = dual_coordinate_descent(
        lambda index: points[index], labels, 100.0, 1e-4
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-2)


def test_calibration_recovers_a_logistic_curve():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(size=50_000)
    fitted = PlattCalibration.fit(
        raw_scores, rng.random(len(raw_scores)) < PlattCalibration(2, -1)(raw_scores)
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((2, -1), abs=0.05)


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = [(doc_id, f"text {min(doc_id, 29):05d}", 1) for doc_id in range(500)]
    labelled = make_examples_df(
        spark, [*rows, (600, "no label", None), (601, "x" * 500, 0)]
    )
    assert sample_training_examples(labelled, SampleLimits()).count() == 31
    assert sample_training_examples(labelled, SampleLimits(max_examples=7)).count() == 7
    assert sample_training_examples(labelled, SampleLimits(max_bytes=125)).count() == 12


def test_held_out_labels_are_excluded_from_training(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    assert not labels.where(is_held_out()).isEmpty()
    assert get_training_examples(docs, labels, "toxic").where(is_held_out()).isEmpty()


def test_conflicting_labels_resolve_to_maximum(spark):
    labels = table(
        spark, [(1, 0), (1, 1), (1, None)], doc_id=pa.int64(), toxic=pa.int32()
    )
    assert collect_tuples(
        get_training_examples(make_documents_df(spark, [(1, "a")]), labels, "toxic")
    ) == [(1, "a", 1)]


@pytest.mark.parametrize(
    "query, label", [(quality_scores, "quality"), (toxicity_scores, "toxic")]
)
def test_held_out_recall_exceeds_threshold_for_both_classes(
    spark, sample_dir, query, label
):
    # The smaller sample has only six held-out toxic documents, too few to measure recall.
    corpus_dir = Path(sample_dir).with_name("sf0.1")
    scored = query(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    recall_expr = F.avg((F.col("predicted") == F.col(label)).cast("int"))
    recalls = dict(
        collect_tuples(scored.where("held_out").groupBy(label).agg(recall_expr))
    )
    assert min(recalls[0], recalls[1]) > 0.8


def test_quality_model_stays_compact_on_driver(spark):
    # The negative class is synthetic, deliberately corrupted text.
    rows = [
        (n, random_text(n), 1) if n % 3 else (n, random_text(n).replace(" ", "$$ "), 0)
        for n in range(60)
    ]
    labelled = make_examples_df(spark, rows)
    docs = make_documents_df(spark, [row[:2] for row in rows])
    tracemalloc.start()
    try:
        model = fit_quality_model(labelled)
        scores = dict(collect_tuples(score_quality(docs, model)))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 10_000_000 and len(pickle.dumps(model)) < 1_000_000
    local_scores = model(pa.array([text for _, text, _ in rows]))
    assert [scores[n] for n in range(60)] == pytest.approx(local_scores)


def test_quality_scoring_handles_edge_case_rows(spark):
    # The negative class is synthetic, deliberately corrupted text.
    rows = [
        (n, random_text(n), 1) if n % 3 else (n, random_text(n).replace(" ", "$$ "), 0)
        for n in range(60)
    ]
    rows += [(70, None, 0), (None, "x", 1), (71, "y", None)]
    model = fit_quality_model(make_examples_df(spark, rows))
    unseen_rows = [
        (1, random_text("new")),
        (2, random_text("new")),
        (3, random_text("new").replace(" ", "$$ ")),
        *EDGE_CASE_ROWS,
    ]
    scores = dict(
        collect_tuples(score_quality(make_documents_df(spark, unseen_rows), model))
    )
    assert scores.keys() == resolve_texts(unseen_rows).keys()
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[1] == scores[2] > 0.8 > 0.2 > scores[3]
    assert scores[-1] == scores[-2] and scores[-7] > 0.5
    assert score_quality(make_documents_df(spark, []), model).isEmpty()


def test_toxicity_evidence_reports_exact_cosine_similarity(spark):
    # "zork" and "grue" are made-up insults.
    insults = ["", "", "", "Zork!", "grue", "zork zork, grue"]
    rows = [
        (n, f"{random_text(n, 20)} {insults[n % 6]}", int(n % 6 > 2))
        for n in range(120)
    ]
    unseen_rows = [
        (1, f"{random_text('long', 30_000)} “GRUE” zork grue"),
        (2, "zork"),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(spark, unseen_rows)
    labelled = make_examples_df(spark, [*rows, (200, None, 0), (201, "y", None)])
    model = fit_toxicity_model(labelled, docs, max_terms=2)
    assert model.vocabulary.to_pylist() == ["grue", "zork"]
    scored = {row["doc_id"]: row for row in collect_dicts(score_toxicity(docs, model))}
    assert {doc_id for doc_id, row in scored.items() if row["score"] >= 0.5} == {1, 2}
    assert (
        scored.keys() == resolve_texts(unseen_rows).keys()
        and scored[-1]["evidence"] == []
    )

    def compute_tfidf(zork, grue):
        idf = [math.log((len(scored) + 1) / (doc_freq + 1)) + 1 for doc_freq in (2, 1)]
        weights = (1 + np.log([zork, grue])) * idf
        return weights / np.linalg.norm(weights)

    query = compute_tfidf(zork=1, grue=2)
    cosines = {3: query[0], 4: query[1], 5: query @ compute_tfidf(zork=2, grue=1)}
    nearest = scored[1]["evidence"][0]
    assert (nearest["doc_id"] % 6, nearest["label"]) == (
        max(cosines, key=cosines.get),
        1,
    )
    assert nearest["cosine"] == pytest.approx(max(cosines.values()))
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("count, expected", [(0, 0.5), (18, 0.95)])
def test_models_handle_empty_or_single_class_training_data(spark, count, expected):
    labelled = make_examples_df(
        spark, [(doc_id, random_text(doc_id), 1) for doc_id in range(count)]
    )
    docs = make_documents_df(spark, [(1, random_text("new")), (2, None)])
    quality = score_quality(docs, fit_quality_model(labelled))
    toxicity = score_toxicity(docs, fit_toxicity_model(labelled, docs))
    for scores in (quality, toxicity):
        assert dict(collect_tuples(scores, "doc_id", "score")) == pytest.approx(
            {1: expected, 2: expected}, abs=0.01
        )
