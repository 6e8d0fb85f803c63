"""Column-wise construction of the Burrows-Wheeler transform (BWT), LCP array and suffix array of a string collection.

Follows Cox, Garofalo, Rosone and Sciortino 2016, "Lightweight LCP construction for very large collections of strings".
Pass ``j`` inserts one more symbol of every string, merging its suffix of length ``j`` into the shorter suffixes. The
new positions and longest common prefix (LCP) values are derived from the partial BWT, so suffixes are never compared.
Each pass streams the BWT and LCP arrays of many collections from one sequential file to the next.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple
from uuid import uuid4

import numpy as np

from parcelshift.llm.files import resolve_filesystem
from parcelshift.llm.words import RaggedArray

_READ_AHEAD_BYTES = 1 << 20


class CollectionIndex(NamedTuple):
    """Index arrays with one entry per non-empty suffix, in sorted order.

    ``suffixes`` is the suffix's offset in the concatenated strings, and ``lcp`` its common prefix length with the
    previous suffix. ``bwt`` is the preceding symbol, or a sentinel greater than all symbols for a whole string.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    suffixes: np.ndarray


def build_indexes(
    collections: Sequence[RaggedArray], max_lcp: int, folder: str
) -> Iterator[CollectionIndex]:
    """Build an index for each collection of small-integer strings, capping LCP values at ``max_lcp``.

    The collections are processed in lockstep and share the files in ``folder``, so the file count depends only on the
    longest string, and only one collection's BWT is in memory at a time.
    """
    builders = [_Builder(strings, max_lcp) for strings in collections]
    pass_file = _PassFile(folder, (builder.start() for builder in builders))
    for _ in range(
        max((strings.sizes.max(initial=0) for strings in collections), default=0)
    ):
        previous_pass = zip(builders, pass_file.read(), strict=True)
        pass_file = _PassFile(
            folder, (builder.insert_column(*part) for builder, part in previous_pass)
        )
    for builder, part in zip(builders, pass_file.read(), strict=True):
        yield builder.finish(*part)


class _Builder:
    """Per-collection state between passes: each string's cursor and the row of its longest inserted suffix."""

    def __init__(self, strings: RaggedArray, max_lcp: int) -> None:
        self._max_lcp = max_lcp
        self._stops = strings.offsets[1:]
        self._mark = int(strings.values.max(initial=0)) + 1
        symbols = strings.values.astype(np.min_scalar_type(self._mark))
        self._symbol_before = np.insert(symbols, strings.offsets[:-1], self._mark)
        self._rows = np.arange(len(self._stops))
        self._cursors = self._stops + self._rows

    def start(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial BWT and LCP arrays, which cover only the empty suffixes."""
        return self._symbol_before[self._cursors], np.zeros(
            len(self._stops), np.min_scalar_type(self._max_lcp + 1)
        )

    def insert_column(
        self, bwt: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        unfinished = self._symbol_before[self._cursors] != self._mark
        if not unfinished.any():
            return bwt, lcp
        order, positions, prev_lcp, next_lcp = _extend_suffixes(
            bwt, lcp, self._rows[unfinished], self._max_lcp
        )
        self._cursors, self._rows = self._cursors[unfinished][
            order
        ] - 1, positions + len(self._stops)
        return _insert(
            bwt, lcp, self._rows, self._symbol_before[self._cursors], prev_lcp, next_lcp
        )

    def finish(self, bwt: np.ndarray, lcp: np.ndarray) -> CollectionIndex:
        n_strings = len(self._stops)
        return CollectionIndex(
            bwt[n_strings:],
            lcp[n_strings:],
            _build_suffix_array(bwt, self._mark, self._stops),
        )


def _extend_suffixes(
    bwt: np.ndarray, lcp: np.ndarray, rows: np.ndarray, max_lcp: int
) -> tuple[np.ndarray, ...]:
    """Compute insert positions for the suffixes at the sorted ``rows``, each extended by its preceding symbol.

    Extended suffixes sort by that symbol, then by their previous order: the last-to-first (LF) mapping. A new suffix's
    neighbours come from the nearest rows with the same symbol, and its LCP with each is one plus the range minimum of
    ``lcp`` between the rows. Returns the new row order, the positions, and the LCP with the previous and next suffix.
    """
    keys, row_mask = _pack_symbol_and_row(bwt)
    order = np.argsort(keys[rows])
    query_keys = keys[rows[order]]
    keys.sort()
    positions = np.searchsorted(keys, query_keys)
    prev_rows = np.empty_like(rows)
    next_rows = np.empty_like(rows)
    prev_rows[order], next_rows[order] = (
        keys.take(positions + offset, mode="clip") & row_mask for offset in (-1, 1)
    )

    def compute_lcp(start_rows: np.ndarray, end_rows: np.ndarray) -> np.ndarray:
        # In reverse order, the slices between the queried ranges have start >= stop, so reduceat does not scan them.
        pairs = np.flatnonzero(
            (start_rows < end_rows) & (bwt[start_rows] == bwt[end_rows])
        )[::-1]
        bounds = np.column_stack((start_rows[pairs] + 1, end_rows[pairs])).ravel()
        lengths = np.zeros(len(rows), lcp.dtype)
        lengths[pairs] = (
            np.minimum(np.minimum.reduceat(lcp, bounds)[::2], lcp[end_rows[pairs]]) + 1
        )
        return np.minimum(lengths, max_lcp)[order]

    return order, positions, compute_lcp(prev_rows, rows), compute_lcp(rows, next_rows)


def _pack_symbol_and_row(bwt: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each symbol and its row index into one narrow integer for fast sorting. Return the keys and row mask."""
    row_bits = len(bwt).bit_length()
    keys = bwt.astype(np.uint32 if 8 * bwt.itemsize + row_bits <= 32 else np.uint64)
    keys <<= row_bits
    keys |= np.arange(len(bwt), dtype=keys.dtype)
    return keys, (1 << row_bits) - 1


def _insert(
    bwt: np.ndarray,
    lcp: np.ndarray,
    rows: np.ndarray,
    symbols: np.ndarray,
    prev_lcp: np.ndarray,
    next_lcp: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    is_existing = np.ones(len(bwt) + len(rows), bool)
    is_existing[rows] = False
    new_bwt = np.empty(len(is_existing), bwt.dtype)
    new_lcp = np.empty(len(is_existing), lcp.dtype)
    new_bwt[is_existing], new_bwt[rows] = bwt, symbols
    new_lcp[is_existing], new_lcp[rows] = lcp, prev_lcp
    new_lcp[rows[next_lcp > 0] + 1] = next_lcp[next_lcp > 0]
    return new_bwt, new_lcp


def _build_suffix_array(
    bwt: np.ndarray, sentinel: int, stops: np.ndarray
) -> np.ndarray:
    """Build the suffix array by following the LF mapping from the empty suffixes in the final BWT's first rows."""
    keys, row_mask = _pack_symbol_and_row(bwt)
    last_to_first = np.empty(len(bwt), np.int64)
    suffixes = np.empty(len(bwt), np.int64)
    last_to_first[np.sort(keys) & row_mask] = len(stops) + np.arange(len(bwt))
    rows, cursors = np.arange(len(stops)), stops
    while len(rows):
        suffixes[rows] = cursors
        unfinished = bwt[rows] != sentinel
        rows = last_to_first[rows[unfinished]]
        cursors = cursors[unfinished] - 1
    return suffixes[len(stops) :]


class _PassFile:
    """Intermediate file written by one pass and read by the next, with one part per collection.

    The name is unique, so a retried task never picks up a failed attempt's file. The file is deleted after reading.
    """

    def __init__(self, folder: str, parts: Iterable[Sequence[np.ndarray]]) -> None:
        self._files, path = resolve_filesystem(folder)
        self._path = f"{path}/pass-{uuid4().hex}"
        self._layouts: list[list[tuple[int, np.dtype]]] = []
        with self._files.open_output_stream(self._path, compression=None) as file:
            for part in parts:
                file.writelines(part)
                self._layouts.append([(values.nbytes, values.dtype) for values in part])

    def read(self) -> Iterator[list[np.ndarray]]:
        with self._files.open_input_stream(
            self._path, compression=None, buffer_size=_READ_AHEAD_BYTES
        ) as file:
            for layout in self._layouts:
                yield [
                    np.frombuffer(file.read(n_bytes), dtype)
                    for n_bytes, dtype in layout
                ]
        self._files.delete_file(self._path)
