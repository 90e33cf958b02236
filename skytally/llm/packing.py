"""Online, bounded-space best-fit packing of tokenized documents into training sequences.

Each task keeps a fixed number of windows (bins) open. A document goes into the best-fitting window;
if none has space, the fullest is emitted and a new one is opened (Csirik and Johnson, 2001).
Windows still open at the end are merged, first within each task and then across tasks.
Texts and token ids are not shuffled, except for one underfilled window per task.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.errors import InvalidArgumentError
from skytally.llm.corpus import select_document_texts
from skytally.llm.shards import compute_shard_offsets
from skytally.llm.tokenizing import ID_TYPE, get_cached_encoder, broadcast_tokenizer
from skytally.llm.workers import BatchStream, map_partitions, split_text_batches
from skytally.sources.scratch import materialize

# Number of tasks whose underfilled windows are merged in one group.
_MERGED_SHARDS = 1024

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "number": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. A window is emitted with at most `max_padding` of its `capacity` unused."""

    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 16
    pad_id: int = 0

    def __post_init__(self) -> None:
        if self.open_windows < 1 or not 0 <= self.max_padding < self.capacity:
            raise InvalidArgumentError(
                "packing needs a window, and less padding than capacity"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each document, append `end_id` and pack the token ids into sequences.

    Returns `sequence_id` (consecutive from 0), `n_tokens`, `ids` and `pieces`. `ids` are
    little-endian uint32, padded to capacity unless the token count is a power of two. Each piece
    has `doc_id`, its `start` in the document, `length`, `doc_tokens` and its `offset` in the
    sequence. Every token belongs to exactly one piece.

    A document is split only if it is longer than a sequence, or to fill a window that would
    otherwise exceed `max_padding`. Null or empty text yields only `end_id`. Ties between equally
    full windows go to the one that reached that level first. Empty input returns no sequences.
    See `select_document_texts` for the handling of invalid document ids and extra columns.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: BatchStream) -> BatchStream:
        packer = Packer(config)
        for batch in split_text_batches(batches):
            encoded = get_cached_encoder(tokenizer_broadcast.value).encode(
                batch["text"], end_id
            )
            for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), encoded.lists()):
                # Copy, because a view held by an open window would keep the whole batch in memory.
                packer.place(Piece(doc_id, 0, len(token_ids), token_ids.copy()))
            yield packer.take_emitted()
        packer.merge_open_windows()
        yield packer.take_emitted()

    def merge_windows(key: tuple[pa.Scalar, ...], windows: pa.Table) -> pa.Table:
        packer = Packer(
            config, map(_unpack_pieces, windows.sort_by("shard").to_pylist())
        )
        packer.merge_open_windows()
        merged = pa.table(packer.take_emitted())
        return merged.append_column("shard", pa.repeat(key[0], len(merged)))

    schema = from_arrow_schema(_SEQUENCE_SCHEMA).toDDL()
    packed = map_partitions(select_document_texts(docs), pack_partition, schema)
    packed = materialize(
        packed.withColumn("shard", F.spark_partition_id().cast("long"))
    )
    is_underfilled = F.col("n_tokens") < config.capacity - config.max_padding
    merge_shard = (-1 - F.floor(F.col("shard") / _MERGED_SHARDS)).alias("merging_shard")
    merge_groups = packed.where(is_underfilled).groupBy(merge_shard)
    merged = materialize(
        merge_groups.applyInArrow(merge_windows, f"{schema}, shard long")
    )

    sequences = packed.where(~is_underfilled).unionByName(merged)
    shard_offsets = compute_shard_offsets(
        sequences.select("shard", F.lit(1).alias("size"))
    )
    return sequences.join(F.broadcast(shard_offsets), "shard").select(
        (F.col("shard_start") + F.col("number")).alias("sequence_id"),
        "n_tokens",
        "ids",
        "pieces",
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_documents` output into one row per piece, with its `sequence_id` and `ids`."""
    id_bytes = ID_TYPE.itemsize
    token_ids = F.substring(
        "ids", F.col("offset") * id_bytes + 1, F.col("length") * id_bytes
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", token_ids
    )


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass
class _PackingWindow:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def fill(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        head, remainder = piece.cut(self.room)
        self.pieces.append(head)
        self.room -= len(head.ids)
        return remainder


_FREE_SPACE_KEY = attrgetter("room")


class Packer:
    """A per-task packer that tracks open windows, fullest first, and buffers emitted ones."""

    def __init__(
        self, config: PackingConfig, open_windows: Iterable[list[Piece]] = ()
    ) -> None:
        self._packing = config
        windows = (
            _PackingWindow(
                config.capacity - sum(len(piece.ids) for piece in pieces), pieces
            )
            for pieces in open_windows
        )
        self._open = sorted(windows, key=_FREE_SPACE_KEY)
        self._emitted: list[_PackingWindow] = []
        self._taken = 0

    def place(self, piece: Piece) -> None:
        """Add a piece to the best-fitting window, emitting windows as needed."""
        while size := len(piece.ids):
            best_fit_index = bisect.bisect_left(self._open, size, key=_FREE_SPACE_KEY)
            if best_fit_index < len(self._open):
                window = self._open.pop(best_fit_index)
            elif (
                size >= self._packing.capacity
                or len(self._open) < self._packing.open_windows
            ):
                window = _PackingWindow(self._packing.capacity)
            else:
                window = self._open.pop(0)
                if window.room <= self._packing.max_padding:
                    self._emitted.append(window)
                    continue
            piece = window.fill(piece)
            if window.room:
                bisect.insort(self._open, window, key=_FREE_SPACE_KEY)
            else:
                self._emitted.append(window)

    def merge_open_windows(self) -> None:
        """Merge the emptiest windows into the fullest and emit all; the last may be underfilled."""
        while self._open:
            fullest = self._open.pop(0)
            while self._open and fullest.room > self._packing.max_padding:
                emptiest = self._open[-1]
                piece = emptiest.pieces.pop()
                emptiest.room += len(piece.ids)
                remainder = fullest.fill(piece)
                if len(remainder.ids):
                    emptiest.fill(remainder)
                elif not emptiest.pieces:
                    self._open.pop()
            self._emitted.append(fullest)

    def take_emitted(self) -> pa.RecordBatch:
        """Drain the emitted windows as sequences, continuing the numbering from earlier calls."""
        rows = [
            self._sequence(*numbered)
            for numbered in enumerate(self._emitted, self._taken)
        ]
        self._taken += len(rows)
        self._emitted.clear()
        return pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    def _sequence(self, number: int, window: _PackingWindow) -> dict:
        n_tokens = self._packing.capacity - window.room
        pad_length = 0 if n_tokens.bit_count() == 1 else window.room
        padding = np.full(pad_length, self._packing.pad_id, ID_TYPE)
        ids = np.concatenate([*(piece.ids for piece in window.pieces), padding])
        pieces = list(_iter_piece_metadata(window.pieces))
        return {
            "number": number,
            "n_tokens": n_tokens,
            "ids": ids.tobytes(),
            "pieces": pieces,
        }


def _iter_piece_metadata(pieces: list[Piece]) -> Iterator[tuple[int, ...]]:
    offset = 0
    for piece in pieces:
        yield piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset
        offset += len(piece.ids)


def _unpack_pieces(sequence: dict) -> list[Piece]:
    ids = np.frombuffer(sequence["ids"], ID_TYPE)
    return [
        Piece(
            row["doc_id"],
            row["start"],
            row["doc_tokens"],
            ids[row["offset"] :][: row["length"]],
        )
        for row in sequence["pieces"]
    ]
