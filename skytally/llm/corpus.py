"""Corpus table access, and the null and duplicate handling shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.joins import broadcast_if_few
from skytally.sources.scratch import materialize


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(f"{str(source_dir).rstrip('/')}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep one row per id, preserving all columns.

    Among duplicates, the row with the maximum text is kept. The duplicate check reads only the id
    column, so full rows are not shuffled when the ids are already unique.
    """
    df = df.where(F.col(id_col).isNotNull())
    if df.groupBy(id_col).agg(F.count("*").alias("_rows")).where("_rows > 1").isEmpty():
        return df
    max_text_row = F.max_by(F.struct("*"), F.coalesce(text_col, F.lit("")))
    return df.groupBy(id_col).agg(max_text_row.alias("_winner")).select("_winner.*")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, treating null text as empty, and apply `deduplicate_by_id`.

    Other columns are dropped to avoid name collisions with an operator's own columns.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    )


def filter_documents(docs: DataFrame, include_df: DataFrame) -> DataFrame:
    """Keep rows whose `doc_id` is in `include_df`.

    Small id sets are broadcast to avoid shuffling the text.
    """
    return docs.join(_materialize_ids(include_df), "doc_id", "left_semi")


def exclude_documents(docs: DataFrame, exclude_df: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` is in `exclude_df`, preserving column order."""
    ids = _materialize_ids(exclude_df)
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the deterministic 20% holdout set used for evaluation."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def get_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for labelled documents outside the holdout set.

    If a document has multiple labels, the maximum is used.
    """
    training_labels = labels.where(~is_held_out() & F.col(label_col).isNotNull())
    doc_labels = training_labels.groupBy("doc_id").agg(F.max(label_col).alias("label"))
    return docs.select("doc_id", "text").join(broadcast_if_few(doc_labels), "doc_id")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _materialize_ids(df: DataFrame) -> DataFrame:
    return broadcast_if_few(materialize(df.select("doc_id")))
