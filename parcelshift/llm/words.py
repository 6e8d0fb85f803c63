"""Word tokenization, shingling and MinHash for batches of texts, using flat NumPy arrays."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from parcelshift.llm.batches import slice_by_size, sizes_to_offsets, concat_ranges

# 2**64 divided by the golden ratio, the standard odd multiplier for bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHED_VALUES = 1 << 16
_PUNCTUATION = string.punctuation + "¡«»¿–—‘’“”„…"


class RaggedArray(NamedTuple):
    """Variable-length rows of numbers, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``data``, which must have the same layout as ``values``."""
        non_empty = self.sizes > 0
        non_empty_sums = np.add.reduceat(data, self.offsets[:-1][non_empty])
        sums = np.zeros(len(non_empty), non_empty_sums.dtype)
        sums[non_empty] = non_empty_sums
        return sums

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], sizes_to_offsets(self.sums(mask)))

    def distinct(self) -> RaggedArray:
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        for start, stop in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            values[start:stop].sort()
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[self.offsets] = True
        return RaggedArray(values, self.offsets).where(is_first_occurrence[:-1])


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split on ASCII whitespace and return each text's words as vocabulary indices, along with the vocabulary."""
    return dictionary_encode_words(pc.ascii_split_whitespace(texts))


def dictionary_encode_words(word_lists: pa.Array) -> tuple[RaggedArray, pa.Array]:
    encoded = pc.dictionary_encode(word_lists.flatten())
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    return _drop_empty_words(
        RaggedArray(encoded.indices.to_numpy(), offsets), encoded.dictionary
    )


def split_normalized_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split like ``split_words``, then lowercase and remove leading, trailing and standalone punctuation."""
    words, vocabulary = split_words(texts)
    normalized = pc.dictionary_encode(
        pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
    )
    return _drop_empty_words(
        RaggedArray(normalized.indices.to_numpy()[words.values], words.offsets),
        normalized.dictionary,
    )


def _drop_empty_words(
    words: RaggedArray, vocabulary: pa.Array
) -> tuple[RaggedArray, pa.Array]:
    return words.where(words.values != pc.index(vocabulary, "").as_py()), vocabulary


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_hash(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Mix ``value`` into the running 64-bit hashes in ``state`` and return the result."""
    state = state ^ value
    state *= _HASH_MULTIPLIER
    state ^= state >> np.uint64(32)
    return state


def hash_shingles(words: RaggedArray, vocabulary: pa.Array, width: int) -> RaggedArray:
    """Return a 64-bit hash for each shingle of ``width`` consecutive words, in order.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    sizes = words.sizes
    padded_sizes = np.where(sizes > 0, np.maximum(sizes, width), 0)
    padded = np.insert(
        hash_strings(vocabulary)[words.values],
        np.repeat(words.offsets[1:], padded_sizes - sizes),
        0,
    )
    n_windows = max(len(padded) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        hashes = mix_hash(hashes, padded[shift : shift + n_windows])
    counts = np.maximum(padded_sizes - width + 1, 0)
    return RaggedArray(
        hashes[concat_ranges(sizes_to_offsets(padded_sizes)[:-1], counts)],
        sizes_to_offsets(counts),
    )


def compute_min_hashes(sets: RaggedArray, n_permutations: int) -> np.ndarray:
    """Compute MinHash signatures of non-empty sets using fixed 32-bit permutations, indexed ``[permutation, set]``."""
    seeds = np.arange(1, n_permutations + 1, dtype=np.uint64)
    multipliers = mix_hash(mix_hash(seeds, _HASH_MULTIPLIER), seeds).astype(
        np.uint32
    ) | np.uint32(1)
    signatures = np.empty((n_permutations, len(sets.offsets) - 1), np.uint32)
    for block in slice_by_size(sets.sizes, _CACHED_VALUES):
        starts = sets.offsets[block] - sets.offsets[block.start]
        values = sets.values[
            sets.offsets[block.start] : sets.offsets[block.stop]
        ].astype(np.uint32)
        for row, multiplier in enumerate(multipliers):
            signatures[row, block] = np.minimum.reduceat(values * multiplier, starts)
    return signatures
