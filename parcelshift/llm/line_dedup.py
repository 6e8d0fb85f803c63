"""Deduplicate repeated runs of lines using a suffix array over the documents' line ids."""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
)

from parcelshift.llm.batches import map_text_blocks
from parcelshift.llm.corpus import join_decisions, document_key, unpack_row
from parcelshift.llm.suffix_array import find_earlier_repeats
from parcelshift.sources.scratch import materialize, workspace

_SPAN = pa.struct({"start": pa.int32(), "stop": pa.int32()})
_REMOVAL_RESULT = pa.struct(
    {
        "rest": pa.string(),
        "n_lines": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_SPAN),
    }
)
_REMOVAL_RESULT_DDL = "struct<rest: string, n_lines: bigint, n_removed: bigint, spans: array<struct<start: int, stop: int>>>"


def dedup_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_lines: int = 1,
    min_chars: int = 20,
    frequency_threshold: int = 10,
) -> DataFrame:
    """Remove every maximal run of lines that also starts earlier in the corpus, if it is long or frequent enough.

    Occurrences are ordered by document id, then by position, so the first is always kept. A run needs at least
    ``min_lines`` lines and ``min_chars`` characters, which preserves incidental repeats such as "Yes.". Lines that
    occur at least ``frequency_threshold`` times in the corpus are boilerplate, and runs of them are exempt from
    ``min_chars``. Lines are split on line feeds and stripped of surrounding whitespace for comparison. Blank lines
    neither match nor interrupt a run, and are removed only from inside one.

    Returns every row with its deduplicated text, plus ``n_lines`` and ``n_removed`` (counts of non-blank lines) and
    ``removed_spans`` (zero-based, half-open ranges over all lines), replacing any columns with those names. Null and
    empty texts are unchanged, and texts are indexed without truncation. Null ids sort last, and a text hash breaks
    ties between equal ids. Rows with the same id and text count as one document and get identical results.
    """
    result_df = _with_removal_result(
        docs, id_column, text_column, min_lines, min_chars, frequency_threshold
    )
    stats = {
        "n_lines": col("cut.n_lines"),
        "n_removed": col("cut.n_removed"),
        "removed_spans": col("cut.spans"),
    }
    return unpack_row(result_df, {text_column: col("rest"), **stats})


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str = "n_chars",
    min_lines: int = 1,
    min_chars: int = 20,
    frequency_threshold: int = 10,
) -> DataFrame:
    """Apply ``dedup_lines``, preserving the input schema and dropping documents whose lines are all removed.

    If ``length_column`` exists, it is recomputed for rows whose text changed.
    """
    result_df = _with_removal_result(
        docs, id_column, text_column, min_lines, min_chars, frequency_threshold
    )
    updated_columns = {text_column: col("rest")}
    if length_column in docs.columns:
        length = F.length("cut.rest").cast(docs.schema[length_column].dataType)
        updated_columns[length_column] = coalesce(length, col("row")[length_column])
    return unpack_row(
        result_df.filter("cut.n_removed = 0 OR cut.n_removed < cut.n_lines"),
        updated_columns,
    )


def _with_removal_result(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    min_lines: int,
    min_chars: int,
    frequency_threshold: int,
) -> DataFrame:
    """Return each document as the struct ``row``, with its removal result ``cut`` and remaining text ``rest``.

    Only the final join shuffles document text.
    """
    key = document_key(id_column, text_column)
    line_hashes = map_text_blocks(text_column, lambda: _hash_lines, "array<binary>")
    with workspace(docs.sparkSession) as save:
        sequences = save(
            docs.select(
                col(id_column).alias("id"),
                key.alias("key"),
                line_hashes.alias("symbols"),
            )
            .dropDuplicates(["key"])
            .orderBy(asc_nulls_last("id"), "key")
            .withColumn("doc", monotonically_increasing_id())
        )
        repeats = find_earlier_repeats(sequences, save)
        repeats = repeats.withColumn(
            "frequent", (col("copies") >= frequency_threshold).cast("int")
        )
        runs = repeats.groupBy("doc").agg(
            expr("collect_list(array(at, at + length, frequent)) AS runs")
        )
        runs = materialize(runs.join(sequences, "doc").select("key", "runs"))
    text = col("row")[text_column]
    result = map_text_blocks(
        text,
        lambda: partial(
            _remove_runs_from_block, min_lines=min_lines, min_chars=min_chars
        ),
        _REMOVAL_RESULT_DDL,
        "runs",
    )
    return (
        join_decisions(docs, key, runs)
        .withColumn("cut", result)
        .withColumn("rest", coalesce("cut.rest", text))
    )


def _hash_lines(texts: pa.Array) -> pa.Array:
    hashes = [
        [
            xxhash.xxh3_128_digest(line.encode())
            for line in map(str.strip, text.split("\n"))
            if line
        ]
        for text in texts.to_pylist()
    ]
    return pa.array(hashes, pa.list_(pa.binary()))


def _remove_runs_from_block(
    texts: pa.Array, runs: pa.Array, min_lines: int, min_chars: int
) -> pa.Array:
    documents = zip(texts.to_pylist(), runs.to_pylist())
    return pa.array(
        [
            _remove_runs_from_text(text, repeats or [], min_lines, min_chars)
            for text, repeats in documents
        ],
        _REMOVAL_RESULT,
    )


def _remove_runs_from_text(
    text: str, runs: list[list[int]], min_lines: int, min_chars: int
) -> tuple:
    """Remove qualifying runs from a text and return a tuple matching ``_REMOVAL_RESULT``.

    ``runs`` are ranges over the non-blank lines, each with a flag for whether its first line is frequent. The
    remaining text is null if nothing was removed.
    """
    lines = text.split("\n")
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    char_offsets = [
        0,
        *accumulate(len(lines[index].strip()) for index in nonblank_indices),
    ]
    merged: list[list[int]] = []
    frequent_indices = {start for start, _, is_frequent in runs if is_frequent}
    for start, stop, _ in sorted(runs):
        if char_offsets[stop] - char_offsets[start] < min_chars:
            stop = next(
                (
                    index
                    for index in range(start, stop)
                    if index not in frequent_indices
                ),
                stop,
            )
        if stop - start >= max(min_lines, 1):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], stop)
            else:
                merged.append([start, stop])
    spans = [
        (nonblank_indices[start], nonblank_indices[stop - 1] + 1)
        for start, stop in merged
    ]
    boundaries = [0, *(boundary for span in spans for boundary in span), len(lines)]
    kept_lines = (
        line
        for start, stop in zip(boundaries[::2], boundaries[1::2])
        for line in lines[start:stop]
    )
    return (
        "\n".join(kept_lines) if spans else None,
        len(nonblank_indices),
        sum(stop - start for start, stop in merged),
        spans,
    )
