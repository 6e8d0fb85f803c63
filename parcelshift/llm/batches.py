"""Helpers for applying Python functions to text columns in size-limited Arrow blocks to bound task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from parcelshift.llm.corpus import null_to_empty

BLOCK_BYTES = 2 << 20

BlockFunction = Callable[..., pa.Array]


def map_text_blocks(
    text: Column | str,
    init_task: Callable[[], BlockFunction],
    result_type: str,
    *extra_columns: Column | str,
) -> Column:
    """Apply an Arrow UDF to blocks of ``text`` and ``extra_columns``. Texts are never split; null text becomes empty.

    ``init_task`` runs once per task to load shared state, and returns the function to apply to each block.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_block = init_task()
        for batch in batches:
            columns = batch.flatten()
            for block in slice_text_blocks(columns[0]):
                yield process_block(*(column[block] for column in columns))

    # Marked nondeterministic only to stop the optimizer from inlining the UDF into a filter and evaluating it twice.
    return arrow_udf(process_batches, result_type).asNondeterministic()(
        struct(null_to_empty(text), *extra_columns)
    )


def slice_text_blocks(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, BLOCK_BYTES)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets: the start of each segment, followed by the end of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each segment of a contiguous array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
