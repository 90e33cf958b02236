"""Tokenization, the block codec, the token store and sequence packing."""

import itertools
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from skytally.llm import patched_blocks
from skytally.llm.corpus import read_table
from skytally.llm.packing import Packer, PackingConfig, Piece, pack_documents
from skytally.llm.queries import packed_pieces, token_store_digests
from skytally.llm.token_store import read_documents, read_span, write_token_store
from skytally.llm.tokenizing import ID_TYPE, Encoder, resolve_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_token_ids,
    random_text,
    resolve_texts,
)
from tests.support import collect_dicts, collect_tuples

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'s|<a1éß×Σİ😀́\xa0 　\x85\x1c",
    "'ll",
    "<|endoftext|>",
]


def as_bytes(ids):
    return np.array(ids, ID_TYPE).tobytes()


@pytest.mark.parametrize(
    "name, prefix_space", [(BYTES, False), (WORDS, False), (BYTES, True)]
)
def test_piecewise_encoding_matches_tokenizers_library(name, prefix_space, monkeypatch):
    monkeypatch.setattr("skytally.llm.tokenizing.MAX_REMEMBERED_PIECES", 50)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    if prefix_space:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str())

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        encoded = encoder.encode(pa.array(texts, pa.string()), end_id=7)
        assert [ids.tolist() for ids in encoded.lists()] == expected

    assert_encodings_match()


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 99),
    st.integers(1, 700),
    st.integers(0, 32),
    st.sampled_from([0.01, 0.9, 1]),
)
def test_block_codec_round_trip(seed, count, typical_bit_width, percentile):
    rng = np.random.default_rng(seed)
    bit_widths = np.where(
        rng.random(count) < 0.05, rng.integers(0, 33, count), typical_bit_width
    )
    values = rng.integers(0, 2**bit_widths)
    encoded, offsets = patched_blocks.encode(values, percentile)
    assert patched_blocks.decode(encoded, offsets)[:count].tolist() == values.tolist()
    assert patched_blocks.decode(encoded, offsets[-2:])[(count - 1) % 128] == values[-1]


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = 40_000 + np.arange(128) % 8
    values[5] = 41_000
    encoded, _ = patched_blocks.encode(values)
    header_bytes = 7
    bit_plane_bytes = 3 * 16
    exception_bytes = 2
    assert len(encoded) == header_bytes + bit_plane_bytes + exception_bytes


def test_token_store_round_trips_documents_and_spans(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((i, random_text(i)) for i in range(20, 0, -1))]
    write_token_store(
        make_documents_df(spark, rows),
        tmp_path,
        resolve_tokenizer_path(BYTES),
        end_id=0,
    )
    texts = resolve_texts(rows)
    ids = reference_token_ids(BYTES, texts.values(), 0)
    offsets = itertools.accumulate(map(len, ids), initial=0)
    expected = list(zip(texts, offsets, map(len, ids), map(as_bytes, ids)))
    assert sorted(collect_tuples(read_documents(spark, tmp_path))) == expected

    stream = list(itertools.chain(*ids))
    for start, stop in [
        (3, 4),
        (127, 300),
        (len(stream) - 4_000, len(stream) + 9),
        (5, 5),
    ]:
        chunks = sorted(collect_tuples(read_span(spark, tmp_path, start, stop)))
        assert b"".join(chunk for _, chunk in chunks) == as_bytes(stream[start:stop])


def test_token_offsets_are_contiguous_across_shards(spark, sample_dir, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = resolve_texts(
        collect_tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    ids = reference_token_ids(BYTES, texts.values(), 0)
    offsets = itertools.accumulate(map(len, ids), initial=0)
    expected = list(
        zip(
            texts,
            offsets,
            map(len, ids),
            (zlib.crc32(as_bytes(token_ids)) for token_ids in ids),
        )
    )
    assert sorted(collect_tuples(token_store_digests(spark, sample_dir))) == expected


def test_empty_input_produces_empty_store_and_no_sequences(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, []), tmp_path, resolve_tokenizer_path(BYTES), end_id=0
    )
    assert read_documents(spark, tmp_path).isEmpty()
    assert pack_documents(
        make_documents_df(spark, []), resolve_tokenizer_path(WORDS), end_id=1
    ).isEmpty()


def test_packer_uses_best_fit_and_emits_fullest_sequence():
    packer = Packer(PackingConfig(capacity=10, open_windows=2, max_padding=2, pad_id=9))

    def place_and_collect(*sizes):
        for size in sizes:
            packer.place(Piece(size, 0, size, np.zeros(size, ID_TYPE)))
        sequences = packer.take_emitted().to_pylist()
        return [
            (collect_tuples(row["pieces"], "length"), len(row["ids"]) // 4)
            for row in sequences
        ]

    assert place_and_collect(5, 7, 2) == []
    assert place_and_collect(8) == [([(7,), (2,)], 10)]
    assert place_and_collect(6) == [([(8,)], 8)], "a power of two is not padded"
    assert place_and_collect(7) == [
        ([(6,), (4,)], 10)
    ], "a gap above max_padding is filled by a cut"


def test_packed_sequences_contain_every_token_once(spark):
    rows = [*EDGE_CASE_ROWS, *((i, random_text(i, i % 23)) for i in range(150))]
    config = PackingConfig(capacity=50, open_windows=4, max_padding=2)
    sequences = collect_dicts(
        pack_documents(
            make_documents_df(spark, rows), resolve_tokenizer_path(WORDS), 1, config
        )
    )
    assert sorted(row["sequence_id"] for row in sequences) == list(
        range(len(sequences))
    )
    assert sum(row["n_tokens"] < 48 for row in sequences) <= 1

    pieces_by_doc = defaultdict(list)
    for row in sequences:
        offsets = list(
            itertools.accumulate((p["length"] for p in row["pieces"]), initial=0)
        )
        assert offsets == [
            *(piece["offset"] for piece in row["pieces"]),
            row["n_tokens"],
        ]
        for piece, start, stop in zip(row["pieces"], offsets, offsets[1:]):
            pieces_by_doc[piece["doc_id"]].append(
                (piece["start"], row["ids"][4 * start : 4 * stop])
            )
    texts = resolve_texts(rows)
    reassembled = {
        doc_id: b"".join(ids for _, ids in sorted(pieces))
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reassembled == dict(
        zip(texts, map(as_bytes, reference_token_ids(WORDS, texts.values(), 1)))
    )


def test_packed_pieces_cover_corpus_with_little_padding(spark, sample_dir):
    texts = resolve_texts(
        collect_tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    ids = dict(zip(texts, reference_token_ids(WORDS, texts.values(), 1)))
    pieces = sorted(collect_tuples(packed_pieces(spark, sample_dir)))
    tokens_covered = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, _, offset in pieces:
        assert (start, doc_tokens) == (tokens_covered[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(as_bytes(ids[doc_id][start : start + length]))
        assert offset + length <= 2048
        tokens_covered[doc_id] += length
    assert tokens_covered == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert sum(tokens_covered.values()) > 0.99 * 2048 * len(
        {piece[5] for piece in pieces}
    )
