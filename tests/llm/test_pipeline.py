"""The corpus pipeline, run on a synthetic corpus with injected data quality issues."""

import pyarrow as pa
import pytest

import corpus_pipeline
from skytally.llm.corpus import read_table
from skytally.llm.jaccard_join import SimilarityConfig
from skytally.sources.scratch import materialize
from tests.llm.test_dedup import brute_force_groups
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    make_revision_chains,
    table,
)
from tests.support import collect_tuples

CLEAN_DOCS = [(i, random_text(i, 120)) for i in range(60)]
# Deliberately corrupted text.
LOW_QUALITY_DOCS = [(i, random_text(i).replace(" ", " | ")) for i in range(100, 130)]
INJECTED_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, CLEAN_DOCS[1][1] + " and more"),
    (202, f"{random_text(202, 100)} {random_text('item', 20)}"),
    (203, f"{random_text(203, 900)} {random_text('item', 20)}"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in CLEAN_DOCS[10:] + LOW_QUALITY_DOCS[5:]
    ]
    tables = {
        "documents": make_documents_df(
            spark, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *INJECTED_DOCS, *EDGE_CASE_ROWS]
        ),
        "labels": table(
            spark, [*labels, (3, None)], doc_id=pa.int64(), quality=pa.int32()
        ),
        "benchmark": table(
            spark, [(1, random_text("item", 20))], item_id=pa.int64(), text=pa.string()
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_pipeline_drops_bad_documents_and_packs_the_rest(spark, corpus_dir):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_tuples(
            corpus_pipeline.run(spark, corpus_dir), "doc_id"
        )
    }
    assert {doc_id for doc_id in packed_ids if 0 <= doc_id < 1_000} == {
        *range(1, 60),
        200,
        203,
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filter_stage_leaves_retained_edge_case_rows_unchanged(
    spark, corpus_dir, name, stage
):
    docs_df = read_table(spark, corpus_dir, "documents").where(
        "doc_id IS NULL OR doc_id < 0"
    )
    filtered_df = stage(spark, docs_df, corpus_dir)
    rows = collect_tuples(filtered_df)
    assert filtered_df.columns == docs_df.columns
    assert set(rows) <= set(collect_tuples(docs_df))
    ids = sorted(row[0] for row in rows)
    dropped_by_stage = {
        "exact_dedup": {-2},
        "near_dedup": {-4},
        "decontamination": set(),
    }
    if name in dropped_by_stage:
        assert ids == sorted(set(range(-9, 0)) - dropped_by_stage[name])
    assert -7 in ids and len(ids) == len(set(ids))


def test_near_dedup_keeps_one_document_per_connected_component(spark, corpus_dir):
    rows = make_revision_chains()
    canonical_ids = {
        canonical_id
        for _, _, canonical_id in brute_force_groups(rows, SimilarityConfig(5, 0.8))
    }
    deduplicated = corpus_pipeline.drop_near_copies(
        spark, make_documents_df(spark, rows), corpus_dir
    )
    deduplicated = sorted(collect_tuples(deduplicated, "doc_id", "text"))
    assert len(deduplicated) == len(canonical_ids)
    assert deduplicated == [row for row in rows if row[0] in canonical_ids]


def test_all_stages_handle_empty_input(spark, corpus_dir):
    docs_df = read_table(spark, corpus_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stage(spark, materialize(docs_df), corpus_dir)
    assert docs_df.isEmpty()
