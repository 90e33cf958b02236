"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

The corpus directory contains the `documents`, `labels` and `benchmark` tables. Each stage reads the
previous stage's output and writes its own to the shared directory, so losing an executor never
recomputes an earlier stage.

Filter stages return the retained rows unchanged, with all their columns. Every stage treats null
text as empty, drops rows with a null `doc_id`, deduplicates on `doc_id` by keeping the row with the
maximum text, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.corpus import (
    get_training_examples,
    deduplicate_by_id,
    read_table,
    exclude_documents,
)
from skytally.llm.decontamination import find_contamination
from skytally.llm.exact_dedup import find_exact_duplicates
from skytally.llm.jaccard_join import SimilarityConfig, cluster_similar_documents
from skytally.llm.quality import fit_quality_model, score_quality
from skytally.llm.queries import QUALITY_THRESHOLD, pack_and_list_pieces
from skytally.session import build_session
from skytally.sources.scratch import scratch_folder, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled corpus and drop documents below the threshold."""
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scores = score_quality(
        docs, fit_quality_model(get_training_examples(corpus, labels, "quality"))
    )
    return _drop_rejected(docs, scores.where(F.col("score") < QUALITY_THRESHOLD))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return _drop_rejected(docs, find_exact_duplicates(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    clusters = cluster_similar_documents(
        docs, SimilarityConfig(shingle_words=5, threshold=0.8)
    )
    return _drop_rejected(
        docs, clusters.where(F.col("doc_id") != F.col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _drop_rejected(docs, contamination.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its ids."""
    return pack_and_list_pieces(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet((staging_dir / name).path)
        docs = spark.read.parquet((staging_dir / name).path)
    return docs


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return exclude_documents(deduplicate_by_id(docs), rejected)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus_dir).write.parquet(
        arguments.output_dir
    )
