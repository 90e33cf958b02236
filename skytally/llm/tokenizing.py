"""Tokenize full texts using a `tokenizers` file, encoding each distinct word only once.

Tokenizers that pre-tokenize text into words never merge across a word boundary. Each batch is
therefore split into pieces at those boundaries, the library encodes only the uncached pieces, and
the token ids are reassembled. This matches the library's output and is several times faster.
"""

import os
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skytally.errors import InvalidArgumentError
from skytally.llm.piece_cache import PieceCache
from skytally.llm.ragged import RaggedArray, lengths_to_offsets
from skytally.llm.workers import get_or_build_cached
from skytally.sources.files import Location

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_PIECES = 800_000

# The library's per-text overhead equals that of a word or two, so plain words are concatenated.
_WORDS_PER_TEXT, _SEPARATOR = 64, " 0"
# Encoding objects use many times the memory of their token ids, so keep batches small.
_TEXTS_PER_CALL = 64

_OTHER, _LETTER, _PUNCTUATION, _SPACE = range(4)

# Piecewise encoding is enabled only if it matches whole-text encoding on this probe.
_PROBE_TEXT = "It's 1234.5%, (isn't) it?\nYes.\n\nÉté  déjà,  vu!\tA-b_c d\r\n e\n中文 x.y \nend. "


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InvalidArgumentError("name the tokenizer folder or set TOKENIZER_DIR")
    return f"{tokenizer_dir}/{filename}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer JSON (a few megabytes) so executors need no access to the file."""
    is_remote = "://" in path
    tokenizer_json = (
        Location(spark, path).read_text()
        if is_remote
        else Path(path).read_text("utf-8")
    )
    return spark.sparkContext.broadcast(tokenizer_json)


class Encoder:
    """Encodes batches of texts, caching a bounded number of pieces across batches."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = PieceCache(MAX_REMEMBERED_PIECES)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._kinds = _build_byte_class_table(never_cut="".join(added_tokens))
        probes = [_PROBE_TEXT, *(f"a{token} b  {token}\nc" for token in added_tokens)]
        piecewise_ids = self._encode_in_pieces(pa.array(probes))
        expected_ids = self._encode_whole(probes)
        self._may_cut = np.array_equal(piecewise_ids.values, expected_ids.values)

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return each text's token ids followed by `end_id`, adding no other special tokens."""
        if self._may_cut:
            ids = self._encode_in_pieces(texts)
        else:
            ids = self._encode_whole(texts.to_pylist())
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )

    def _encode_whole(self, texts: list[str]) -> RaggedArray:
        ids, offsets = array("I"), array("q", [0])
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return RaggedArray(np.asarray(ids, ID_TYPE), np.asarray(offsets, np.int64))

    def _encode_in_pieces(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.from_bytes(texts)
        boundaries = _word_boundaries(text_bytes, self._kinds)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(text_bytes.values)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        dict_encoded = pieces.dictionary_encode()
        piece_ids, list_indices = self._recall(dict_encoded.dictionary)
        id_bytes = RaggedArray.from_bytes(
            piece_ids.to_binary().take(list_indices[dict_encoded.indices.to_numpy()])
        )
        offsets = (
            id_bytes.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
            // ID_TYPE.itemsize
        )
        return RaggedArray(id_bytes.values.view(ID_TYPE), offsets)

    def _recall(self, pieces: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return token id lists and each piece's index into them, encoding and caching misses."""
        cached_ids, miss_indices = self._cache.get(pieces)
        is_word = np.asarray(
            pc.match_substring_regex(pieces.take(miss_indices), "^ [A-Za-zÀ-ÿ]+$")
        )
        miss_indices = np.concatenate([miss_indices[is_word], miss_indices[~is_word]])
        texts = pieces.take(miss_indices).to_numpy(zero_copy_only=False).tolist()
        n_words = is_word.sum()
        new_ids = self._encode_words(texts[:n_words]).followed_by(
            self._encode_whole(texts[n_words:])
        )
        self._cache.put(pieces.take(miss_indices), new_ids)
        list_indices = np.arange(len(pieces))
        list_indices[miss_indices] = len(pieces) + np.arange(len(miss_indices))
        return cached_ids.followed_by(new_ids), list_indices

    def _encode_words(self, words: list[str]) -> RaggedArray:
        """Encode space-prefixed words like `_encode_whole`, batching them with a digit separator."""
        groups = (
            words[i : i + _WORDS_PER_TEXT]
            for i in range(0, len(words), _WORDS_PER_TEXT)
        )
        ids = self._encode_whole(
            [_SEPARATOR.join([*group, ""]) for group in groups]
        ).values
        separator_ids = self._encode_whole([_SEPARATOR]).values
        is_separator = np.isin(ids, separator_ids)
        if len(separator_ids) != 1 or is_separator.sum() != len(words):
            return self._encode_whole(words)
        return RaggedArray(ids, np.append(0, np.flatnonzero(is_separator) + 1)).where(
            ~is_separator
        )


def get_cached_encoder(tokenizer_json: str) -> Encoder:
    """Return this worker's cached encoder, which is reused across tasks."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return get_or_build_cached(tokenizer_json, Encoder)


def _build_byte_class_table(never_cut: str) -> bytes:
    """Build a translation table that maps each UTF-8 byte to its character class."""
    table = bytearray([_OTHER]) * 256
    characters_by_class = {
        _LETTER: string.ascii_letters,
        _PUNCTUATION: set(string.punctuation) - {"'", *never_cut},
        _SPACE: string.whitespace,
    }
    for byte_class, characters in characters_by_class.items():
        for character in characters:
            table[ord(character)] = byte_class
    return bytes(table)


def _word_boundaries(texts: RaggedArray, byte_class_table: bytes) -> np.ndarray:
    """Return the byte offsets of word boundaries, skipping any that are ambiguous."""
    data = texts.values
    byte_classes = np.frombuffer(data.tobytes().translate(byte_class_table), np.uint8)
    is_letter = byte_classes == _LETTER
    is_space = byte_classes == _SPACE
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    is_accented = (data[:-1] == 0xC3) & (data[1:] & 0xDF != 0x97)
    is_letter[1:] |= is_accented
    is_letter[:-1] |= is_accented
    # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    is_non_space = data > 0x20
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & is_space[1:] | is_letter[:-1] & (
        byte_classes[1:] == _PUNCTUATION
    )
    is_boundary[2:-1] |= is_non_space[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
