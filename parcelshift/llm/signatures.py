"""b-bit MinHash signatures, multi-index bucketing, and exact verification of candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, posexplode

from parcelshift.llm.batches import list_array, map_text_blocks, struct_array
from parcelshift.llm.words import (
    RaggedArray,
    compute_min_hashes,
    hash_shingles,
    split_words,
)

# Each chunk packs eight MinHash values, truncated to b = 8 bits each, into one long.
SYMBOLS_PER_CHUNK = 8
_NEGLIGIBLE_PROBABILITY = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.

    Texts are split into words on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``width``
    words has one shingle. A text with no words has no shingles and never matches.

    Two signatures are a candidate pair if at least one of their ``chunks`` differs in at most ``chunk_errors``
    symbols. By the pigeonhole principle this covers all pairs within ``guaranteed_distance``, and it also covers most
    that are somewhat further apart. Candidates within ``max_distance`` are verified on their full shingle sets.
    """

    threshold: float = 0.8
    width: int = 5
    chunks: int = 16
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and min(self.width, self.chunks) >= 1
            and 0 <= self.chunk_errors < 8
        ):
            raise ValueError(f"settings out of range: {self}")

    @property
    def guaranteed_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @cached_property
    def max_distance(self) -> int:
        """The signature Hamming distance that a pair exactly at the threshold exceeds with negligible probability."""
        size = self.chunks * SYMBOLS_PER_CHUNK
        p_match = self.threshold
        binomial_pmf = (
            math.comb(size, n) * p_match**n * (1 - p_match) ** (size - n)
            for n in range(size + 1)
        )
        min_matches = sum(
            tail < _NEGLIGIBLE_PROBABILITY for tail in accumulate(binomial_pmf)
        )
        return max(size - min_matches, self.guaranteed_distance)

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        return hash_shingles(*split_words(pc.ascii_lower(texts)), self.width).distinct()

    def sketch(self, text: Column | str) -> Column:
        """Compute ``n_shingles``, a 128-bit shingle set hash (``content``) and a ``signature`` of one long per chunk."""
        result_type = (
            "struct<n_shingles: bigint, content: binary, signature: array<bigint>>"
        )
        return map_text_blocks(text, lambda: self._sketch_block, result_type)

    def buckets(self, signatures: DataFrame) -> DataFrame:
        """Assign each ``node`` one ``bucket`` per chunk and per combination of symbols allowed to differ."""
        masks = [
            int.from_bytes(
                [
                    0xFF * (position not in ignored)
                    for position in range(SYMBOLS_PER_CHUNK)
                ],
                signed=True,
            )
            for ignored in combinations(range(SYMBOLS_PER_CHUNK), self.chunk_errors)
        ]
        return (
            signatures.select("node", posexplode("signature").alias("chunk", "symbols"))
            .withColumn(
                "mask", explode(array(*(lit(mask).cast("long") for mask in masks)))
            )
            .selectExpr("node", "xxhash64(chunk, mask, symbols & mask) AS bucket")
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return edges, at most one per document, that merge the tile's components containing similar documents.

        The tile has ``component``, ``signature`` and ``text`` columns. Candidate pairs are verified on their full
        shingle sets unless they are already connected.
        """
        shingles = self.shingle_sets(tile["text"].combine_chunks())
        vocabulary, shingle_ids = np.unique(shingles.values, return_inverse=True)
        shingles, sizes, in_current_doc = (
            RaggedArray(shingle_ids, shingles.offsets),
            shingles.sizes,
            np.zeros(len(vocabulary), bool),
        )
        symbols = (
            tile["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .view(np.uint8)
            .reshape(len(tile), -1)
        )
        threshold = Fraction(str(self.threshold))
        old_labels = tile["component"].to_numpy()
        labels = old_labels.copy()
        for row in range(len(tile) - 1):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
            errors_by_chunk = np.bitwise_count(
                (symbols[candidates] != symbols[row]).view(np.uint64)
            )
            shares_bucket = (errors_by_chunk <= self.chunk_errors).any(axis=1)
            candidates = candidates[
                shares_bucket & (errors_by_chunk.sum(axis=1) <= self.max_distance)
            ]
            if len(candidates) == 0:
                continue
            in_current_doc[shingles.row(row)] = True
            candidate_shingles = shingles.take(candidates)
            n_shared = candidate_shingles.sums(
                in_current_doc[candidate_shingles.values]
            )
            in_current_doc[shingles.row(row)] = False
            is_similar = (
                n_shared * threshold.denominator
                >= (sizes[row] + sizes[candidates] - n_shared) * threshold.numerator
            )
            labels_to_merge = np.append(labels[candidates[is_similar]], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return pa.table(
            {
                "node": old_labels[old_labels != labels],
                "component": labels[old_labels != labels],
            }
        )

    def _sketch_block(self, texts: pa.Array) -> pa.Array:
        shingles = self.shingle_sets(texts)
        symbols = np.zeros((len(texts), self.chunks * SYMBOLS_PER_CHUNK), np.uint8)
        nonempty_sets = RaggedArray(shingles.values, np.unique(shingles.offsets))
        symbols[shingles.sizes > 0] = compute_min_hashes(
            nonempty_sets, symbols.shape[1]
        ).T.astype(np.uint8)
        return struct_array(
            n_shingles=shingles.sizes,
            content=pa.array(
                [
                    xxhash.xxh3_128_digest(shingles.row(row))
                    for row in range(len(texts))
                ],
                pa.binary(),
            ),
            signature=list_array(
                symbols.view(np.int64).ravel(), np.arange(len(texts) + 1) * self.chunks
            ),
        )
