"""Store a corpus as a single stream of token ids in patched frame-of-reference blocks.

    <path>/segments   one row per batch of consecutive documents: their ids and lengths, the
                      encoded blocks (see `patched_blocks`) and the block offset index
    <path>/shards     the global start offset of each task's segments

Segments are stored in uncompressed Parquet, so Spark's output committer makes writes resilient to
executor loss and the store works on any file system that Spark supports.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.errors import InvalidArgumentError
from skytally.llm import patched_blocks
from skytally.llm.corpus import select_document_texts
from skytally.llm.patched_blocks import BLOCK_VALUES
from skytally.llm.ragged import RaggedArray, lengths_to_offsets
from skytally.llm.shards import compute_shard_offsets
from skytally.llm.tokenizing import get_cached_encoder, broadcast_tokenizer
from skytally.llm.workers import BatchStream, map_partitions, split_text_batches

_SEGMENT_SCHEMA = (
    "start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "block_starts binary, blocks binary"
)
_INDEX_TYPE = np.dtype("<u4")
# Segments are large, so Parquet must check the row group size after every row.
_PARQUET_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 0.9,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids in ascending `doc_id` order.

    Each block uses the bit width that fits `percentile` of its values. `path` must not exist yet.
    A null or empty text is stored as just `end_id`, and empty input produces an empty store. See
    `select_document_texts` for how invalid ids and extra columns are handled.
    """
    if not 0 < percentile <= 1:
        raise InvalidArgumentError("percentile must be above 0 and at most 1")
    spark = docs.sparkSession
    tokenizer_json = broadcast_tokenizer(spark, tokenizer_path)

    def encode_partition(batches: BatchStream) -> BatchStream:
        start = 0
        for batch in split_text_batches(batches):
            ids = get_cached_encoder(tokenizer_json.value).encode(batch["text"], end_id)
            blocks, block_starts = patched_blocks.encode(ids.values, percentile)
            segment = {
                "start": start,
                "n_tokens": len(ids.values),
                "doc_ids": batch["doc_id"].to_numpy(),
                "doc_lengths": ids.lengths,
                "block_starts": block_starts.astype(_INDEX_TYPE).tobytes(),
                "blocks": blocks.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([segment])
            start += len(ids.values)

    sorted_docs = (
        select_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    segments = map_partitions(sorted_docs, encode_partition, _SEGMENT_SCHEMA)
    segments = segments.withColumn("shard", F.spark_partition_id())
    segments.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
        f"{path}/segments", compression="none"
    )
    sizes = spark.read.parquet(f"{path}/segments").select(
        "shard", F.col("n_tokens").alias("size")
    )
    compute_shard_offsets(sizes).write.parquet(f"{path}/shards")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, global `start`, `n_tokens` and `ids` (little-endian uint32)."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(_read_segments(spark, path), _decode_documents, schema)


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token ids at global offsets [start, stop) as rows of `start` and `ids`.

    Only the blocks that overlap the range are decoded.
    """
    segment_end = F.col("start") + F.col("n_tokens")
    overlaps = F.greatest("start", F.lit(start)) < F.least(segment_end, F.lit(stop))
    decode = partial(_decode_span, start=start, stop=stop)
    return map_partitions(
        _read_segments(spark, path).where(overlaps), decode, "start long, ids binary"
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments, converting `start` from a shard-relative offset to a global one."""
    shards = F.broadcast(spark.read.parquet(f"{path}/shards"))
    segments = spark.read.parquet(f"{path}/segments").join(shards, "shard")
    return segments.withColumn("start", F.col("shard_start") + F.col("start"))


def _decode_segment(segment: dict, start: int, stop: int) -> np.ndarray:
    """Decode the token ids at segment-relative offsets [start, stop)."""
    block_offsets = np.frombuffer(segment["block_starts"], _INDEX_TYPE)
    selected_offsets = block_offsets[
        start // BLOCK_VALUES : (stop - 1) // BLOCK_VALUES + 2
    ]
    ids = patched_blocks.decode(
        np.frombuffer(segment["blocks"], np.uint8), selected_offsets
    )
    return ids[start % BLOCK_VALUES :][: stop - start]


def _decode_documents(batches: BatchStream) -> BatchStream:
    for batch in batches:
        for segment in batch.to_pylist():
            offsets = lengths_to_offsets(segment["doc_lengths"])
            ids = RaggedArray(_decode_segment(segment, 0, segment["n_tokens"]), offsets)
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"],
                    "start": segment["start"] + offsets[:-1],
                    "n_tokens": segment["doc_lengths"],
                    "ids": ids.to_binary().cast(pa.binary()),
                }
            )


def _decode_span(batches: BatchStream, start: int, stop: int) -> BatchStream:
    for batch in batches:
        for segment in batch.to_pylist():
            local_start = max(start - segment["start"], 0)
            ids = _decode_segment(
                segment, local_start, min(stop - segment["start"], segment["n_tokens"])
            )
            yield pa.record_batch(
                {"start": [segment["start"] + local_start], "ids": [ids.tobytes()]}
            )
