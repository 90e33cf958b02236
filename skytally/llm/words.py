"""Tokenization and word n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skytally.llm.ragged import RaggedArray


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Tokenize on ASCII whitespace and return the batch vocabulary and each text's word IDs."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    word_ids = RaggedArray(encoded.indices.to_numpy(), tokens.offsets.to_numpy())
    return encoded.dictionary, word_ids.where(
        word_ids.values != encoded.dictionary.index("").as_py()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def murmur_fmix64(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 33)
    values *= 0xFF51AFD7ED558CCD
    values ^= values >> 33
    values *= 0xC4CEB9FE1A85EC53
    values ^= values >> 33
    return values


def ngram_hashes(words: RaggedArray, ngram_size: int) -> RaggedArray:
    """Hash the n-gram starting at each word, truncating n-grams at the end of each text."""
    hashes, shifted = words.values, words.values
    last_word_indices = words.offsets[1:][words.lengths > 0] - 1
    for _ in range(ngram_size - 1):
        shifted = np.roll(shifted, -1)
        shifted[last_word_indices] = 0
        hashes = murmur_fmix64(hashes) + shifted
    return RaggedArray(murmur_fmix64(hashes), words.offsets)
