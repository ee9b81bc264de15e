"""Word shingle sets, represented as sorted 64-bit hashes."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ordermill.llm.arrays import lengths_to_offsets, count_per_row, split_words

# Fibonacci hashing constant: the odd integer nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles as a flat array with per-text bounds.

    ASCII letters are lowercased first. A text with fewer than ``width`` words produces a single shingle of
    all its words, and a text without words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    n_words = np.bincount(words.owners, minlength=len(texts))

    # Pad short texts to one full shingle, using 0 as a placeholder hash.
    pad_counts = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    padded_word_hashes = np.insert(
        word_hashes[words.ids],
        np.repeat(lengths_to_offsets(n_words)[1:], pad_counts),
        0,
    )
    doc_indices = np.repeat(np.arange(len(texts)), n_words + pad_counts)
    hashes = np.zeros(max(len(padded_word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ padded_word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    hashes = hashes[doc_indices[: len(hashes)] == doc_indices[width - 1 :]].view(
        np.int64
    )

    bounds = lengths_to_offsets(np.maximum(n_words + pad_counts - width + 1, 0))
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_duplicate = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
    is_duplicate[bounds] = False
    return hashes[~is_duplicate[: len(hashes)]], bounds - lengths_to_offsets(
        count_per_row(is_duplicate, bounds)
    )


def compute_set_digests(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a 128-bit BLAKE2b digest of each shingle set."""
    digests = [
        hashlib.blake2b(hashes[start:end], digest_size=16).digest()
        for start, end in pairwise(bounds.tolist())
    ]
    return pa.array(digests, pa.binary())
