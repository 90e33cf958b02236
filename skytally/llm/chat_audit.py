"""Counts and digests parsed from formatted conversations, for reconciliation with the source.

SHA-256 is order-dependent and Spark's `sha2` hashes a single value, so a conversation's parts are
concatenated into one row. Conversations too large for one row fall back to incremental hashing,
which streams their parts and keeps only a few in memory at a time.
"""

import hashlib
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skytally.llm.chat import extract_loss_texts, parse_turns
from skytally.llm.workers import BatchStream, map_partitions
from skytally.operators.joins import broadcast_if_few

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_TEXT_COLUMNS = ("turns", "loss")


def conversation_digests(parts: DataFrame, max_parts_in_row: int = 64) -> DataFrame:
    """Compute per-conversation counts and digests from the output of `format_conversations`.

    Returns `n_turns`, `turns_sha256` (over each role and text, newline-terminated), `loss_chars`,
    `loss_sha256` (over the text covered by the loss mask) and `formatted_chars`.

    `max_parts_in_row` affects only the query plan, never the result. Parts with a null `conv_id`
    form one conversation. Empty input returns an empty result.
    """
    parsed_df = _parse_parts(parts)
    overflow_parts = parts.where(F.col("part") >= max_parts_in_row)
    if overflow_parts.isEmpty():
        return _digest_by_aggregation(parsed_df)

    long_ids = broadcast_if_few(
        overflow_parts.select(F.col("conv_id").alias("long_id")).distinct()
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    digests_df = _digest_by_aggregation(
        parsed_df.join(long_ids, join_condition, "anti")
    )
    sorted_df = (
        parsed_df.join(long_ids, join_condition, "semi")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    digest_fn = partial(_digest_by_streaming, to_arrow_schema(digests_df.schema))
    return digests_df.unionByName(
        map_partitions(sorted_df, digest_fn, digests_df.schema.toDDL())
    )


def _parse_parts(parts: DataFrame) -> DataFrame:
    """Derive `_TEXT_COLUMNS` and `_COUNT_COLUMNS` from only the formatted text and loss mask."""
    turns = parse_turns(F.col("formatted"))
    lines = F.transform(
        turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    loss_text = F.array_join(
        extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
    )
    return parts.withColumns({"lines": lines, "loss": loss_text}).select(
        "conv_id",
        "part",
        F.array_join("lines", "").alias("turns"),
        "loss",
        F.size("lines").alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
    )


def _digest_by_aggregation(parsed_df: DataFrame) -> DataFrame:
    def hash_column(column: str) -> Column:
        sorted_parts = F.sort_array(F.collect_list(F.struct("part", column)))
        return F.sha2(F.array_join(sorted_parts[column], ""), 256).alias(
            f"{column}_sha256"
        )

    n_turns, loss_chars, formatted_chars = (
        F.sum(name).alias(name) for name in _COUNT_COLUMNS
    )
    return parsed_df.groupBy("conv_id").agg(
        n_turns, hash_column("turns"), loss_chars, hash_column("loss"), formatted_chars
    )


def _digest_by_streaming(schema: pa.Schema, batches: BatchStream) -> BatchStream:
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
            name: hashlib.sha256() for name in _TEXT_COLUMNS
        }
        for part in conv_parts:
            for name in counts:
                counts[name] += part[name]
            for name, digest in digests.items():
                digest.update(part[name].encode())
        hex_digests = {
            f"{name}_sha256": digest.hexdigest() for name, digest in digests.items()
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **hex_digests}], schema
        )
