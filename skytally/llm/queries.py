"""Queries that run each operator on a corpus with production settings and return audit tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.corpus import is_held_out, get_training_examples, read_table
from skytally.llm.decontamination import find_contamination
from skytally.llm.exact_dedup import find_exact_duplicates
from skytally.llm.jaccard_join import SimilarityConfig, cluster_similar_documents
from skytally.llm.line_dedup import drop_boilerplate, extract_visible_text
from skytally.llm.packing import list_pieces, pack_documents
from skytally.llm.quality import fit_quality_model, score_quality
from skytally.llm.token_store import read_documents, write_token_store
from skytally.llm.tokenizing import resolve_tokenizer_path
from skytally.llm.toxicity import fit_toxicity_model, score_toxicity
from skytally.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from skytally.sources.scratch import scratch_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule in `URL_RULES` that matches its URL."""
    rules = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, r)) for r in URL_RULES)))
    )
    return apply_url_rules(
        read_table(spark, source_dir, "pages"), rules.toDF("host", "path", "verdict")
    )


def pages_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's visible text and drop lines found on over 10% of its host's pages."""
    pages = read_table(spark, source_dir, "pages")
    return drop_boilerplate(
        pages.withColumn("text", extract_visible_text(F.col("html")))
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a quality model on the training split and score every document."""
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(get_training_examples(docs, labels, "quality"))
    return _select_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document by its nearest neighbors in the training split, returned as evidence."""
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(get_training_examples(docs, labels, "toxic"), docs)
    return _select_predictions(
        score_toxicity(docs, model), TOXICITY_THRESHOLD, "evidence"
    )


def exact_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is retained."""
    return find_exact_duplicates(read_table(spark, source_dir, "documents"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicates using a Jaccard similarity threshold of 0.85 on 4-word shingles."""
    config = SimilarityConfig(shingle_words=4, threshold=0.85)
    return cluster_similar_documents(read_table(spark, source_dir, "documents"), config)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item ids."""
    tables = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_store_digests(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store, then read back each document's offset, token count and checksum."""
    store_dir = store_dir or scratch_folder(spark).path
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_store(
        read_table(spark, source_dir, "documents"), store_dir, tokenizer_path, end_id=0
    )
    stored_docs = read_documents(spark, store_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and list the pieces of each."""
    return pack_and_list_pieces(
        read_table(spark, source_dir, "documents"), tokenizer_dir
    ).drop("ids")


def pack_and_list_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per packed piece, with the token ids from its sequence and their checksum."""
    sequences = pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    return list_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _select_predictions(
    scores: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
