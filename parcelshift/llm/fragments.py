"""Split byte strings into overlapping fragments so that identical windows can be matched without a global index.

A window's anchor is its minimizer (Roberts et al. 2004): the fixed-length substring with the smallest hash. Identical
windows have the same anchor regardless of position. A fragment spans consecutive windows that share an anchor, and
every window belongs to exactly one fragment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from parcelshift.llm.batches import (
    list_array,
    sizes_to_offsets,
    map_text_blocks,
    struct_array,
)

# The rolling hash base must be odd to be invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


def fragments(data: Column | str, window: int, anchor_bytes: int) -> Column:
    """Return each fragment's ``start``, ``size``, ``anchor`` hash, ``content`` hash and anchor occurrence count."""
    fields = "start: int, size: int, anchor: bigint, content: bigint, n_anchors: int"
    return map_text_blocks(
        data,
        lambda: _FragmentSplitter(window, anchor_bytes).cut,
        f"array<struct<{fields}>>",
    )


class _FragmentSplitter:
    def __init__(self, window: int, anchor_bytes: int) -> None:
        self._window = window
        self._anchor_bytes = anchor_bytes
        self._choices = window - anchor_bytes + 1
        size = _WINDOW_BATCH_SIZE + window
        self._powers = np.cumprod(np.full(size, _BASE, np.uint64))
        self._inverse_powers = (
            np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))
            * self._powers[1]
        )
        self._positions = np.arange(size, dtype=np.uint64)

    def cut(self, strings: pa.Array) -> pa.Array:
        buffer = b"".join(strings.to_pylist())
        offsets = sizes_to_offsets(pc.binary_length(strings).to_numpy())
        changes, anchors = self._anchor_changes(np.frombuffer(buffer, np.uint8))

        # The strings are concatenated, so also split at each string's start and where windows begin to cross its end.
        window_stops = np.maximum(offsets[:-1], offsets[1:] - self._window + 1)
        splits = np.sort(np.concatenate((changes, offsets, window_stops)))
        row_ids = np.searchsorted(offsets[:-1], splits[:-1], "right") - 1
        is_valid = (splits[:-1] < splits[1:]) & (splits[:-1] < window_stops[row_ids])
        starts = splits[:-1][is_valid]
        stops = splits[1:][is_valid]
        row_ids = row_ids[is_valid]
        anchors = anchors[np.searchsorted(changes, starts, "right") - 1]

        # Merge adjacent segments with the same anchor so that periodic text does not produce one fragment per byte.
        bins = (starts - offsets[row_ids]) // self._choices
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (
            (anchors[1:] != anchors[:-1])
            | (row_ids[1:] != row_ids[:-1])
            | (bins[1:] != bins[:-1])
        )
        boundaries = np.flatnonzero(is_boundary)
        first, last = boundaries[:-1], boundaries[1:] - 1
        starts = starts[first]
        stops = stops[last] + self._window - 1
        row_ids = row_ids[first]

        contents = map(buffer.__getitem__, map(slice, starts.tolist(), stops.tolist()))
        records = struct_array(
            start=(starts - offsets[row_ids]).astype(np.int32),
            size=(stops - starts).astype(np.int32),
            anchor=anchors[first].view(np.int64),
            content=np.fromiter(
                map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(starts)
            ).view(np.int64),
            n_anchors=np.diff(boundaries).astype(np.int32),
        )
        return list_array(records, np.searchsorted(row_ids, np.arange(len(offsets))))

    def _anchor_changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets where the anchor moves and the new anchor hashes. Ties use the leftmost anchor."""
        changes = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        last_position = -1
        for start in range(0, len(data) - self._window + 1, _WINDOW_BATCH_SIZE):
            batch = data[start : start + _WINDOW_BATCH_SIZE + self._window - 1]
            prefix_sums = np.zeros(len(batch) + 1, np.uint64)
            np.cumsum(batch * self._powers[: len(batch)], out=prefix_sums[1:])
            hashes = (
                prefix_sums[self._anchor_bytes :] - prefix_sums[: -self._anchor_bytes]
            )
            hashes *= self._inverse_powers[: len(hashes)]
            minimizers = hashes & ~_POSITION_MASK | self._positions[: len(hashes)]
            span = 1
            while span < self._choices:
                step = min(span, self._choices - span)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                span = span + step
            change_offsets = np.append(
                0, 1 + np.flatnonzero(minimizers[1:] != minimizers[:-1])
            )
            positions = (minimizers[change_offsets] & _POSITION_MASK).astype(np.int64)
            skip = int(start + positions[0] == last_position)
            last_position = start + positions[-1]
            changes.append(start + change_offsets[skip:])
            anchors.append(hashes[positions[skip:]])
        return np.concatenate(changes), np.concatenate(anchors)
