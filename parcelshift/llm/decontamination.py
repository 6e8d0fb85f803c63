"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that contains it. Following
Zhu et al. 2016, "LSH Ensemble", items are therefore partitioned by set size. For each partition, documents are split
into windows sized to its upper bound. The containment threshold then implies a minimum Jaccard similarity, which
determines how many permutations the partition needs. Candidate pairs are verified against their full shingle sets.

Item passages form an additional partition. A passage must be fully contained, so each is indexed by one shingle and
probed with single-shingle windows, which gives no false negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from parcelshift.llm.batches import (
    list_array,
    sizes_to_offsets,
    map_text_blocks,
    concat_ranges,
    struct_array,
)
from parcelshift.llm.corpus import join_decisions, digest, null_to_empty, unpack_row
from parcelshift.llm.words import (
    RaggedArray,
    compute_min_hashes,
    split_normalized_words,
    hash_shingles,
)
from parcelshift.sources.scratch import materialize

_MIN_WINDOW_SIZE = 16
_FILTER_SLOTS = 1 << 22
# Per-item overhead for the MinHash signature, added to the text size when sizing blocks.
_BYTES_PER_ITEM = 512


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for the contamination search.

    A document matches an item if it contains at least a ``containment`` fraction of the item's distinct ``width``-word
    shingles. Words are lowercased and stripped of surrounding punctuation. An item with fewer than ``width`` words only
    matches documents consisting of exactly those words; null items and items without words never match.
    ``miss_rate`` bounds the false negative probability for a pair at the threshold. A benchmark larger than
    ``block_bytes`` is indexed and searched in blocks of about that size, with one document scan per block.

    If ``passage_words`` is set, a document also matches an item if it contains every shingle of one of its passages:
    any ``passage_words`` consecutive words, or any consecutive whole lines totalling at least ``width`` words. This
    detects partial items in texts that had lines removed, but also flags texts that contain a passage by chance.
    """

    width: int = 5
    containment: float = 0.8
    miss_rate: float = 1e-9
    block_bytes: int = 16 << 20
    passage_words: int | None = None

    def __post_init__(self) -> None:
        if not (
            self.width >= 1 and 0 < self.containment <= 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"settings out of range: {self}")
        if self.passage_words is not None and self.passage_words < self.width:
            raise ValueError(f"a passage cannot be shorter than a shingle: {self}")

    def permutations(self, min_item_size: int, window: int) -> int:
        """Return the number of permutations needed to meet ``miss_rate``.

        A shared shingle causes a collision when it has the minimum hash in the union of its item and window,
        regardless of which windows contain the other shared shingles.
        """
        collision_probability = (
            self.containment * min_item_size / (window + min_item_size)
        )
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_probability))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``matches``, an ascending array of the ``item_id`` and exact ``containment`` of each matching item.

    Replaces any existing ``matches`` column. The array is empty for clean, null or empty texts and for an empty
    benchmark. Texts are searched in full, duplicate documents are preserved, and benchmark rows are deduplicated.
    Documents are not shuffled if the benchmark fits in one block.
    """
    items = _distinct_items(benchmark, item_id_column, item_text_column)
    return unpack_row(
        _with_matches(docs, items, text_column, search),
        {"matches": sort_array("matches")},
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no matches, unchanged."""
    items = _distinct_items(benchmark, item_id_column, item_text_column)
    return (
        _with_matches(docs, items, text_column, search)
        .filter("size(matches) = 0")
        .select("row.*")
    )


def _distinct_items(
    benchmark: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return benchmark.select(
        col(id_column).alias("item_id"), null_to_empty(text_column).alias("text")
    ).distinct()


def _with_matches(
    docs: DataFrame, items: DataFrame, text_column: str, search: ContaminationConfig
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its ``matches``."""
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / search.block_bytes)
    if n_blocks == 1:
        return docs.select(
            struct("*").alias("row"),
            _build_matches_column(items, text_column, search).alias("matches"),
        )

    key = digest(null_to_empty(text_column))
    results = []
    for block_id in range(n_blocks):
        block = items.filter(pmod(xxhash64("item_id", "text"), n_blocks) == block_id)
        matched = docs.select(
            key.alias("key"),
            _build_matches_column(block, text_column, search).alias("matches"),
        )
        results.append(
            materialize(matched.filter("size(matches) > 0").dropDuplicates(["key"]))
        )
    by_text = (
        reduce(DataFrame.union, results)
        .groupBy("key")
        .agg(flatten(collect_list("matches")).alias("matches"))
    )
    return join_decisions(docs, key, by_text).withColumn(
        "matches", coalesce("matches", array())
    )


def _build_matches_column(
    items: DataFrame, text_column: str, search: ContaminationConfig
) -> Column:
    """Broadcast an index of one block of items and return a column of the matches in ``text_column``.

    The block's size is bounded, so it is safe to collect to the driver.
    """
    index = items.sparkSession.sparkContext.broadcast(
        _build_index(items.toArrow(), search)
    )
    result_type = f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, containment: double>>"
    return map_text_blocks(
        text_column,
        lambda: partial(_search_block, search=search, **index.value),
        result_type,
    )


def _build_index(items: pa.Table, search: ContaminationConfig) -> dict:
    """Build the items' shingle sets and one sorted MinHash lookup table per size partition."""
    texts = items["text"].combine_chunks()
    shingle_sets = hash_shingles(
        *split_normalized_words(texts), search.width
    ).distinct()
    sizes = shingle_sets.sizes
    windows = 1 << np.ceil(np.log2(np.maximum(sizes, _MIN_WINDOW_SIZE))).astype(
        np.int64
    )
    in_use = np.zeros(_FILTER_SLOTS, bool)
    partitions = []
    for window in np.unique(windows[sizes > 0]).tolist():
        members = np.flatnonzero((windows == window) & (sizes > 0))
        permutations = search.permutations(sizes[members].min(), window)
        min_hashes = compute_min_hashes(shingle_sets.take(members), permutations)
        in_use[min_hashes % _FILTER_SLOTS] = True
        keys = _bucket(np.arange(permutations)[:, None], min_hashes).ravel()
        order = np.argsort(keys)
        partitions.append(
            (
                window,
                permutations,
                keys[order],
                members[order % len(members)].astype(np.int32),
            )
        )
    return {
        "item_ids": items["item_id"].combine_chunks(),
        "item_sets": tuple(shingle_sets),
        "in_use": in_use,
        "partitions": partitions,
        "passage_index": (
            _index_passages(texts, search) if search.passage_words else None
        ),
    }


def _index_passages(texts: pa.Array, search: ContaminationConfig) -> dict:
    """Build the passage index: the shingle hash at each word offset, and passages sorted by first-shingle key."""
    line_lists = pc.split_pattern(texts, "\n")
    lines, vocabulary = split_normalized_words(line_lists.flatten())
    item_bounds = lines.offsets[
        sizes_to_offsets(pc.list_value_length(line_lists).to_numpy())
    ]
    passages = _extract_passages(item_bounds, np.unique(lines.offsets), search)
    values = hash_shingles(
        RaggedArray(lines.values, item_bounds[[0, -1]]), vocabulary, search.width
    ).values
    hashes = compute_min_hashes(
        RaggedArray(values[passages[:, 0]], np.arange(len(passages) + 1)), 1
    )[0]
    in_use = np.zeros(_FILTER_SLOTS, bool)
    in_use[hashes % _FILTER_SLOTS] = True
    order = np.argsort(hashes)
    return {
        "values": values,
        "in_use": in_use,
        "keys": hashes[order].astype(np.int64),
        "passages": passages[order],
    }


def _extract_passages(
    item_bounds: np.ndarray, line_bounds: np.ndarray, search: ContaminationConfig
) -> np.ndarray:
    """Return one (word offset, shingle count, item index) row per passage.

    A run of lines that contains another passage is redundant and can be omitted.
    """
    sliding_starts = concat_ranges(
        item_bounds[:-1], np.maximum(np.diff(item_bounds) - search.passage_words + 1, 0)
    )
    line_starts = line_bounds[line_bounds + search.width <= line_bounds[-1]]
    line_stops = line_bounds[np.searchsorted(line_bounds, line_starts + search.width)]
    is_short = line_stops - line_starts < search.passage_words
    starts = np.concatenate((sliding_starts, line_starts[is_short]), dtype=np.int32)
    stops = np.concatenate(
        (sliding_starts + search.passage_words, line_stops[is_short]), dtype=np.int32
    )
    items = np.searchsorted(item_bounds[1:], starts, "right").astype(np.int32)
    return np.column_stack((starts, stops - starts - search.width + 1, items))[
        stops <= item_bounds[items + 1]
    ]


def _search_block(
    texts: pa.Array,
    search: ContaminationConfig,
    item_ids: pa.Array,
    item_sets: tuple,
    in_use: np.ndarray,
    partitions: list[tuple],
    passage_index: dict | None,
) -> pa.Array:
    documents = hash_shingles(*split_normalized_words(texts), search.width)
    shingle_sets = RaggedArray(*item_sets)
    hits = [
        _find_candidate_buckets(documents, in_use, *partition[:3])
        for partition in partitions
    ]
    quoted_items = RaggedArray(
        np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    )
    if passage_index:
        quoted_items = _find_quoted_items(documents, **passage_index)
    threshold = Fraction(str(search.containment))
    counts = np.zeros(len(texts), np.int64)
    items = [np.empty(0, np.int32)]
    scores = [np.empty(0)]
    for doc_idx in np.flatnonzero(
        sum(buckets.sizes for buckets in hits) + quoted_items.sizes
    ):
        collisions = [
            _get_bucket_items(buckets.row(doc_idx), *partition[2:])
            for buckets, partition in zip(hits, partitions)
        ]
        candidates = np.unique(np.concatenate([*collisions, quoted_items.row(doc_idx)]))
        candidate_sets = shingle_sets.take(candidates)
        overlap = candidate_sets.sums(
            _is_in_sorted(candidate_sets.values, np.sort(documents.row(doc_idx)))
        )
        is_match = (
            overlap * threshold.denominator
            >= candidate_sets.sizes * threshold.numerator
        )
        is_match[np.searchsorted(candidates, quoted_items.row(doc_idx))] = True
        counts[doc_idx] = is_match.sum()
        items.append(candidates[is_match])
        scores.append(overlap[is_match] / candidate_sets.sizes[is_match])
    matches = struct_array(
        item_id=item_ids.take(np.concatenate(items)), containment=np.concatenate(scores)
    )
    return list_array(matches, sizes_to_offsets(counts))


def _find_quoted_items(
    documents: RaggedArray,
    values: np.ndarray,
    in_use: np.ndarray,
    keys: np.ndarray,
    passages: np.ndarray,
) -> RaggedArray:
    """Return, for each document, the items that have a passage whose shingles all occur in that document."""
    hits = _find_candidate_buckets(
        documents, in_use, window=1, permutations=1, keys=keys
    )
    counts = np.zeros_like(hits.sizes)
    quoted_items = [np.empty(0, np.int32)]
    for doc_idx in np.flatnonzero(hits.sizes):
        starts, sizes, items = _get_bucket_items(hits.row(doc_idx), keys, passages).T
        passage_shingles = RaggedArray(
            values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )
        overlap = passage_shingles.sums(
            _is_in_sorted(passage_shingles.values, np.sort(documents.row(doc_idx)))
        )
        quoted_items.append(np.unique(items[overlap == sizes]))
        counts[doc_idx] = len(quoted_items[-1])
    return RaggedArray(np.concatenate(quoted_items), sizes_to_offsets(counts))


def _find_candidate_buckets(
    documents: RaggedArray,
    in_use: np.ndarray,
    window: int,
    permutations: int,
    keys: np.ndarray,
) -> RaggedArray:
    """Return, for each document, the buckets in one size partition that any of its windows hashes to."""
    n_windows = -(-documents.sizes // window)
    starts = np.repeat(documents.offsets[:-1], n_windows) + window * concat_ranges(
        np.zeros_like(n_windows), n_windows
    )
    min_hashes = compute_min_hashes(
        RaggedArray(documents.values, np.append(starts, len(documents.values))),
        permutations,
    )
    permutation, window_idx = np.nonzero(in_use[min_hashes & _FILTER_SLOTS - 1])
    order = np.argsort(window_idx)
    buckets = _bucket(permutation, min_hashes[permutation, window_idx])[order]
    return RaggedArray(
        buckets, np.searchsorted(window_idx[order], sizes_to_offsets(n_windows))
    ).where(_is_in_sorted(buckets, keys))


def _get_bucket_items(
    buckets: np.ndarray, keys: np.ndarray, items: np.ndarray
) -> np.ndarray:
    starts, stops = (
        np.searchsorted(keys, np.unique(buckets), side) for side in ("left", "right")
    )
    return items[concat_ranges(starts, stops - starts)]


def _bucket(permutation: np.ndarray, min_hashes: np.ndarray) -> np.ndarray:
    return permutation << 32 | min_hashes


def _is_in_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
