"""Exact substring deduplication using suffix arrays that are built column by column.

Column-wise construction takes one pass per byte of the longest string, so it suits many short strings rather than a
few long ones. Documents are therefore split into short overlapping fragments, such that identical windows fall in
fragments with the same anchor. Fragments are partitioned by anchor, and each task indexes its partition in collections
of bounded size. No duplicates are missed: a window whose anchor occurs only once cannot be repeated, and every other
window is co-located with all of its copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    encode,
    expr,
    inline,
    length,
    lit,
    struct,
)

from parcelshift.functions.columns import alias_columns
from parcelshift.llm.batches import sizes_to_offsets, map_text_blocks, concat_ranges
from parcelshift.llm.collection_bwt import CollectionIndex, build_indexes
from parcelshift.llm.corpus import (
    join_decisions,
    document_key,
    null_to_empty,
    unpack_row,
)
from parcelshift.llm.fragments import fragments
from parcelshift.llm.words import RaggedArray
from parcelshift.operators.joins import lookup_join
from parcelshift.sources.scratch import Save, materialize, scratch_folder, workspace

_SPAN = pa.struct({"start": pa.int32(), "stop": pa.int32()})
_REMOVAL_RESULT = pa.struct({"rest": pa.binary(), "spans": pa.list_(_SPAN)})
_REMOVAL_RESULT_DDL = (
    "struct<rest: binary, spans: array<struct<start: int, stop: int>>>"
)
# Collections share their pass files until they hold this many fragments, since shared storage is slow to create files.
_FRAGMENTS_PER_FILE = 1 << 14


def dedup_substrings(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 200,
    collection_size: int = 200,
    max_anchor_fragments: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    Each text is encoded in full as UTF-8, with null treated as empty. Matches may overlap or lie in the same document,
    but never cross document boundaries. They are detected on the original input and every occurrence is removed,
    including the first, so duplicate rows match each other. IDs only distribute the work and may be null or duplicated.

    Every row is returned with ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open byte ranges) and
    ``kept``, which replace columns of the same names. ``kept`` is binary, since a span can split a character.

    A task indexes about ``collection_size`` fragments at a time. If an anchor has more than ``max_anchor_fragments``
    distinct fragments, they are split again using longer anchors. Neither setting affects the result.
    """
    if window < 1:
        raise ValueError("the window must have at least one byte")
    key = document_key(id_column, text_column)
    data = encode(null_to_empty(text_column), "UTF-8")
    strings = docs.select(
        key.alias("key"), data.alias("data"), lit(1).cast("long").alias("copies")
    )
    with workspace(docs.sparkSession) as save, scratch_folder(
        docs.sparkSession
    ) as folder:
        finder = _DuplicateSpanFinder(
            window, collection_size, max_anchor_fragments, folder.uri(), save
        )
        spans = finder.repeated_spans(strings, anchor_bytes=max(window // 4, 1))
        spans = materialize(
            spans.groupBy("key").agg(
                collect_set(struct("start", "stop")).alias("spans")
            )
        )

    data = encode(null_to_empty(col("row")[text_column]), "UTF-8")
    deduped = join_decisions(docs, key, spans).withColumn(
        "cut",
        map_text_blocks(
            data, lambda: _remove_spans_from_block, _REMOVAL_RESULT_DDL, "spans"
        ),
    )
    remaining = coalesce("cut.rest", data)
    output_columns = {
        "n_bytes": length(data).cast("long"),
        "n_removed": (length(data) - length(remaining)).cast("long"),
        "removed_spans": col("cut.spans"),
        "kept": remaining,
    }
    return unpack_row(deduped, output_columns)


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    window: int
    collection_size: int
    max_anchor_fragments: int
    folder: str
    save: Save

    def repeated_spans(self, strings: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return the byte ranges (``start``, ``stop``) covered by duplicate windows, per ``key``. Ranges may overlap.

        ``strings`` has ``key``, ``data`` and the number of ``copies`` that the row represents. Identical fragments are
        counted before their bytes are shuffled, and are added to a collection once, along with their count.
        """
        fragmented = strings.select(
            "key",
            "copies",
            fragments("data", self.window, anchor_bytes).alias("fragments"),
        )
        occurrences = self.save(fragmented.select("key", "copies", inline("fragments")))
        repeated_anchors = (
            occurrences.groupBy("anchor")
            .agg(expr("sum(copies * n_anchors) AS n"))
            .filter("n > 1")
        )
        occurrences = self.save(
            lookup_join(
                occurrences,
                repeated_anchors.select("anchor").hint("shuffle_hash"),
                ["anchor"],
                "left_semi",
            )
        )

        distinct_fragments = occurrences.groupBy("anchor", "content").agg(
            *alias_columns(copies="sum(copies)", place="min(struct(key, start, size))")
        )
        sources = distinct_fragments.select("anchor", "content", "copies", "place.*")
        fragment_data = self.save(
            strings.select("key", "data")
            .dropDuplicates(["key"])
            .join(sources.hint("shuffle_hash"), "key")
            .selectExpr(
                "anchor",
                "content",
                "copies",
                "substring(data, start + 1, size) AS data",
            )
        )
        fragment_spans = self.save(
            self._spans_in_fragments(fragment_data, anchor_bytes)
        )
        return lookup_join(
            occurrences, fragment_spans, ["anchor", "content"], "inner"
        ).selectExpr("key", "start + first AS start", "start + last AS stop")

    def _spans_in_fragments(
        self, fragment_data: DataFrame, anchor_bytes: int
    ) -> DataFrame:
        """Index the distinct fragments, first re-splitting those with a skewed anchor, such as a common phrase."""
        skewed = (
            fragment_data.groupBy("anchor")
            .count()
            .filter(col("count") > self.max_anchor_fragments)
        )
        if (
            anchor_bytes == self.window
            or (skewed := self.save(skewed.select("anchor"))).isEmpty()
        ):
            return self._index(fragment_data)
        to_split = fragment_data.join(skewed, "anchor", "left_semi")
        to_split = self.save(
            to_split.selectExpr("struct(anchor, content) AS key", "data", "copies")
        )
        spans = self.repeated_spans(
            to_split, self.window - (self.window - anchor_bytes) // 3
        )
        return self._index(fragment_data.join(skewed, "anchor", "left_anti")).union(
            spans.select("key.*", "start", "stop")
        )

    def _index(self, fragment_data: DataFrame) -> DataFrame:
        # Fix the partition count, because AQE would coalesce this stage based on its small input and leave cores idle.
        n_partitions = int(
            fragment_data.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        index_partition = partial(
            _index_collections,
            window=self.window,
            size=self.collection_size,
            folder=self.folder,
        )
        by_anchor = fragment_data.repartition(
            n_partitions, "anchor"
        ).sortWithinPartitions("anchor")
        return by_anchor.mapInArrow(
            index_partition, "anchor long, content long, first int, last int"
        )


def _index_collections(
    batches: Iterator[pa.RecordBatch], window: int, size: int, folder: str
) -> Iterator[pa.RecordBatch]:
    """Index fragments sorted by anchor and yield their duplicate spans, keeping each anchor in one collection."""
    columns = ("anchor", "content", "copies", "data")
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in columns))
    )
    by_anchor = (list(group) for _, group in groupby(rows, key=itemgetter(0)))
    collection_rows = (
        list(chain.from_iterable(groups)) for groups in _batch_groups(by_anchor, size)
    )
    for file_batch in _batch_groups(collection_rows, _FRAGMENTS_PER_FILE):
        collections = [_FragmentCollection(members, window) for members in file_batch]
        strings = [collection.strings() for collection in collections]
        indexes = build_indexes(strings, window // _symbol_bytes(window), folder)
        for collection, index in zip(collections, indexes, strict=True):
            yield collection.repeats(index)


def _batch_groups(groups: Iterable[list], size: int) -> Iterator[list[list]]:
    """Yield batches of consecutive groups with at least ``size`` items in total. The last batch may be smaller."""
    batch, n_items = [], 0
    for group in groups:
        batch.append(group)
        n_items += len(group)
        if n_items >= size:
            yield batch
            batch, n_items = [], 0
    if batch:
        yield batch


def _symbol_bytes(window: int) -> int:
    """Return the largest symbol width up to 8 bytes that divides the window, since each symbol costs one BWT pass."""
    return max(width for width in range(1, 9) if window % width == 0)


class _FragmentCollection:
    """Fragments that are indexed together, each added once per phase (the byte offset of its first symbol).

    Every window is then a prefix of some suffix, and identical windows are adjacent in the suffix array.
    """

    def __init__(self, members: list[tuple], window: int) -> None:
        *numeric_columns, self._pieces = zip(*members)
        self._anchors, self._contents, self._copies = map(np.array, numeric_columns)
        self._window = window
        self._width = _symbol_bytes(window)
        sizes = np.array([len(fragment) for fragment in self._pieces])
        n_phases = np.minimum(self._width, sizes - window + 1)
        self._bounds = sizes_to_offsets(sizes)
        self._firsts = concat_ranges(self._bounds[:-1], n_phases)
        self._owners = np.repeat(np.arange(len(sizes)), n_phases)
        self._lengths = (self._bounds[self._owners + 1] - self._firsts) // self._width

    def strings(self) -> RaggedArray:
        """Return one string per fragment and phase, with symbols encoded as consecutive IDs starting at 0."""
        buffer = b"".join(self._pieces) + bytes(7)
        symbol_at = np.ndarray(
            self._bounds[-1], "<u8", buffer, strides=(1,)
        ) & np.uint64(256**self._width - 1)
        alphabet, symbols = np.unique(symbol_at[self._places()], return_inverse=True)
        return RaggedArray(
            symbols.astype(np.min_scalar_type(len(alphabet))),
            sizes_to_offsets(self._lengths),
        )

    def repeats(self, index: CollectionIndex) -> pa.RecordBatch:
        """Return the spans of each fragment covered by windows whose LCP interval has more than one occurrence."""
        window, offsets = self._window, self._bounds
        positions = self._places()[index.suffixes]
        fragment_ids = np.repeat(self._owners, self._lengths)[index.suffixes]
        intervals = np.cumsum(index.lcp < window // self._width)
        n_copies = np.bincount(intervals, self._copies[fragment_ids])[intervals]

        # Pad each fragment with one unused position so that a run of windows cannot extend into the next fragment.
        starts = offsets + np.arange(len(offsets))
        is_duplicate = np.zeros(starts[-1], bool)
        is_duplicate[positions + fragment_ids] = (
            positions + window <= offsets[fragment_ids + 1]
        ) & (n_copies > 1)
        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False))
        fragment_ids = np.searchsorted(starts, edges[::2], "right") - 1
        return pa.record_batch(
            {
                "anchor": self._anchors[fragment_ids],
                "content": self._contents[fragment_ids],
                "first": (edges[::2] - starts[fragment_ids]).astype(np.int32),
                "last": (edges[1::2] - starts[fragment_ids] + window - 1).astype(
                    np.int32
                ),
            }
        )

    def _places(self) -> np.ndarray:
        """Return the starting byte offset of each symbol in the strings."""
        symbol_indices = concat_ranges(np.zeros_like(self._lengths), self._lengths)
        return np.repeat(self._firsts, self._lengths) + self._width * symbol_indices


def _remove_spans_from_block(strings: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each string's spans and remove them. ``rest`` is null if nothing was removed."""
    results = []
    for string, string_spans in zip(strings, spans):
        if not string_spans.is_valid:
            results.append((None, []))
            continue
        starts, stops = (
            np.sort(field.to_numpy()) for field in string_spans.values.flatten()
        )
        has_gap = starts[1:] > stops[:-1]
        starts, stops = (
            starts[np.append(True, has_gap)].tolist(),
            stops[np.append(has_gap, True)].tolist(),
        )
        data = string.as_py()
        remaining = b"".join(
            data[start:stop] for start, stop in zip([0, *stops], [*starts, len(data)])
        )
        results.append((remaining, list(zip(starts, stops))))
    return pa.array(results, _REMOVAL_RESULT)
