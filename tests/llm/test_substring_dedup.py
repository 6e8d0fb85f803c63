from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pytest

from parcelshift.llm import collection_bwt
from parcelshift.llm.batches import sizes_to_offsets
from parcelshift.llm.collection_bwt import build_indexes
from parcelshift.llm.queries import deduplicated_substrings
from parcelshift.llm.substring_dedup import dedup_substrings
from parcelshift.llm.words import RaggedArray
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    preserves_conflicting_columns,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def brute_force_substring_dedup(texts: list[str | None], window: int) -> list[tuple]:
    """Return each text's byte length, the spans covered by duplicate windows, and the remaining bytes."""
    strings = [(text or "").encode() for text in texts]
    counts = Counter(
        data[pos : pos + window]
        for data in strings
        for pos in range(len(data) - window + 1)
    )
    results = []
    for data in strings:
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if counts[data[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = b"x" * window
        spans = tuple(run.span() for run in re.finditer(b"x+", duplicate_mask))
        results.append(
            (
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


@pytest.mark.parametrize("seed, max_lcp", [(0, 3), (1, 254), (2, 255), (3, 1000)])
def test_index_matches_naive_suffix_sort(tmp_path, seed, max_lcp):
    rng = random.Random(seed)
    strings = [
        rng.choices([0, 1, 255 * seed], k=rng.randint(0, 30)) for _ in range(25)
    ] + [[1] * 300, [], [0], [0]]
    offsets = sizes_to_offsets(np.array([len(string) for string in strings]))
    (index,) = build_indexes(
        [RaggedArray(np.array(sum(strings, [])), offsets)], max_lcp, str(tmp_path)
    )
    suffixes = sorted(
        (string[pos:], string_id, pos)
        for string_id, string in enumerate(strings)
        for pos in range(len(string))
    )
    lcp_lengths = [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert index.suffixes.tolist() == [
        offsets[string_id] + pos for _, string_id, pos in suffixes
    ]
    sentinel = max(255 * seed, 1) + 1
    assert index.bwt.tolist() == [
        strings[string_id][pos - 1] if pos else sentinel
        for _, string_id, pos in suffixes
    ]
    assert index.lcp.tolist() == [0, *(min(length, max_lcp) for length in lcp_lengths)]
    assert not list(tmp_path.iterdir())


def test_variable_length_collections_share_one_file_per_pass(tmp_path):
    rng = np.random.default_rng(0)
    sizes = ([3, 1], [40, 0, 7], [0], *([9] * 5 for _ in range(20)))
    collections = [
        RaggedArray(
            rng.integers(0, 3, sum(lengths)), sizes_to_offsets(np.array(lengths))
        )
        for lengths in sizes
    ]
    individual_indexes = [
        index
        for strings in collections
        for index in build_indexes([strings], 5, str(tmp_path))
    ]
    with patch.object(
        collection_bwt, "_PassFile", wraps=collection_bwt._PassFile
    ) as pass_file_spy:
        batched_indexes = list(build_indexes(collections, 5, str(tmp_path)))
    np.testing.assert_equal(batched_indexes, individual_indexes)
    assert pass_file_spy.call_count == 41 and not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "window, max_anchor_fragments", [(1, 1000), (12, 3), (40, 1000)]
)
def test_edge_cases_and_skewed_anchors_match_brute_force(
    spark, window, max_anchor_fragments
):
    rng = random.Random(window)
    shared_phrase = random_text(rng, 30)[: window - 1]
    boundary_text = random_text(rng, 30)[:window]
    texts = ["".join(rng.choices("aé", k=rng.randint(0, 60))) for _ in range(40)]
    texts += [
        random_text(rng, 8) + shared_phrase + random_text(rng, 8) for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "q" * window,
        "w" * (window + 1),
        "xyv" * 500,
        boundary_text,
        boundary_text[:5],
        boundary_text[5:],
        random_text(rng, 20_000),
    ]
    rows = [(i % 7 or None, text) for i, text in enumerate(texts)] + [
        (1, random_text(rng, 20))
    ] * 2
    docs = with_conflicting_columns(documents(spark, rows), "kept")
    settings = dict(
        window=window, collection_size=500, max_anchor_fragments=max_anchor_fragments
    )
    deduped_rows = dedup_substrings(docs, **settings).collect()
    actual = (
        (
            row.doc_id,
            row.text,
            row.n_bytes,
            tuple(map(tuple, row.removed_spans)),
            row.kept,
        )
        for row in deduped_rows
    )
    expected = brute_force_substring_dedup([text for _, text in rows], window)
    assert to_multiset(actual) == to_multiset(
        row + result for row, result in zip(rows, expected)
    )
    assert preserves_conflicting_columns(deduped_rows)


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(documents(spark, [])).collect() == []


def test_deduplicated_substrings_query_matches_brute_force(spark, small_dir):
    docs = read_parquet_rows(small_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc, (size, spans, remaining_bytes) in zip(
            docs, brute_force_substring_dedup([doc["text"] for doc in docs], 200)
        )
    ]
    assert to_multiset(
        deduplicated_substrings(spark, small_dir).collect()
    ) == to_multiset(expected)
