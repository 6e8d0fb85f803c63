from __future__ import annotations

import random
import string
from itertools import accumulate, combinations

import pytest

from parcelshift.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from parcelshift.llm.queries import contaminated_documents
from parcelshift.operators.rows import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    preserves_conflicting_columns,
    get_executed_plan,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
    words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def shingle_set(text: str | None) -> set[tuple]:
    normalized = (
        word.decode().lower().strip(string.punctuation)
        for word in (text or "").encode().split()
    )
    tokens = list(filter(None, normalized))
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}


def brute_force_matches(text: str | None, shingles_by_item: dict[int, set]) -> tuple:
    doc_shingles = shingle_set(text)
    containments = (
        (item_id, len(shingles & doc_shingles) / len(shingles))
        for item_id, shingles in sorted(shingles_by_item.items())
        if shingles
    )
    return tuple(match for match in containments if match[1] >= 0.8)


@pytest.mark.parametrize("block_bytes", [1 << 20, 8_000])
def test_matches_brute_force_for_full_truncated_and_split_items(spark, block_bytes):
    rng = random.Random(4)
    items = [words(rng, count) for count in (1, 4, 5, 6, 14, 20, 21, 37, 54, 300, 700)]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(items[1]),
        f"{random_text(rng, 400_000)} {' '.join(items[2])}",
    ]
    for item in items:
        midpoint = len(item) // 2
        threshold_length = 4 + (len(item) - 4) * 4 // 5
        passages = (
            item,
            item[:threshold_length],
            item[: threshold_length - 1],
            item[:midpoint] + words(rng, 200) + item[midpoint:],
            item + items[4],
        )
        texts += [
            f'{random_text(rng, 90)} "{", ".join(passage).upper()}." {random_text(rng, 50)}'
            for passage in passages
        ]
    rows = [(i % 9 or None, text) for i, text in enumerate(texts)] + [
        (1, texts[-1])
    ] * 2
    benchmark = [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    benchmark += [benchmark[5], (90, benchmark[4][1]), (91, None), (92, ""), (93, "?!")]
    docs = with_conflicting_columns(documents(spark, rows), "matches")
    config = ContaminationConfig(block_bytes=block_bytes)
    actual = find_contamination(
        docs, create_small_dataframe(spark, benchmark, BENCHMARK_SCHEMA), search=config
    ).collect()
    shingles_by_item = {item_id: shingle_set(text) for item_id, text in benchmark}
    assert to_multiset(
        (row.doc_id, row.text, tuple(map(tuple, row.matches))) for row in actual
    ) == to_multiset(
        (doc_id, text, brute_force_matches(text, shingles_by_item))
        for doc_id, text in rows
    )
    assert preserves_conflicting_columns(actual)


@pytest.mark.parametrize("block_bytes", [1 << 20, 3_000])
def test_passage_detection_matches_brute_force_for_all_word_and_line_spans(
    spark, block_bytes
):
    rng = random.Random(7)
    items = [
        [words(rng, count) for count in counts]
        for counts in ((30,), (4, 14, 5), (2, 0, 3, 12, 4), (3,), (13, 9))
    ]
    benchmark = [
        (item_id, "\n".join(map(" ".join, lines)))
        for item_id, lines in enumerate(items)
    ]
    expected = [(text, ()) for text in EDGE_CASE_TEXTS]
    for (item_id, item), lines in zip(benchmark, items):
        tokens, line_bounds = item.split(), {0, *accumulate(map(len, lines))}
        for start, stop in combinations(range(len(tokens) + 1), 2):
            text = f"{random_text(rng, 9)} {' '.join(tokens[start:stop]).upper()}, {random_text(rng, 9)}"
            containment = len(shingle_set(item) & shingle_set(text)) / len(
                shingle_set(item)
            )
            bounds_in_span = [
                bound for bound in line_bounds if start <= bound <= stop
            ] or [start]
            has_passage = (
                stop - start >= 13 or max(bounds_in_span) - min(bounds_in_span) >= 5
            )
            expected.append(
                (
                    text,
                    (
                        ((item_id, containment),)
                        if has_passage or containment >= 0.8
                        else ()
                    ),
                )
            )
    docs = documents(spark, [(1, text) for text, _ in expected])
    benchmark_df = create_small_dataframe(
        spark, [*benchmark, (91, None), (92, "\n?!\n")], BENCHMARK_SCHEMA
    )
    config = ContaminationConfig(passage_words=13, block_bytes=block_bytes)
    actual = find_contamination(docs, benchmark_df, search=config).collect()
    assert to_multiset(
        (row.text, tuple(map(tuple, row.matches))) for row in actual
    ) == to_multiset(expected)
    assert drop_contaminated(docs, benchmark_df.limit(0), search=config).count() == len(
        expected
    )


def test_drop_contaminated_avoids_shuffle_and_handles_empty_tables_and_null_item_ids(
    spark,
):
    docs = with_conflicting_columns(
        documents(spark, [(1, "so a b c d e f it ends"), (2, "a b c d"), (3, None)]),
        "matches",
    )
    benchmark_df = create_small_dataframe(
        spark, [(None, "a b c d e f")], BENCHMARK_SCHEMA
    )
    clean_docs = drop_contaminated(docs, benchmark_df)
    assert clean_docs.collect() == docs.collect()[
        1:
    ] and "Exchange" not in get_executed_plan(clean_docs)
    assert drop_contaminated(docs, benchmark_df.limit(0)).collect() == docs.collect()
    assert drop_contaminated(docs.limit(0), benchmark_df).collect() == []


def test_contaminated_documents_query_matches_brute_force(spark, medium_dir):
    shingles_by_item = {
        item["item_id"]: shingle_set(item["text"])
        for item in read_parquet_rows(medium_dir, "benchmark")
    }
    docs = read_parquet_rows(medium_dir, "documents")
    expected = {
        doc["doc_id"]: brute_force_matches(doc["text"], shingles_by_item)
        for doc in docs
    }
    actual = contaminated_documents(spark, medium_dir).collect()
    assert {
        row.doc_id: tuple(map(tuple, row.matches)) for row in actual
    } == expected and any(expected.values())
    assert all(
        row.contaminated == bool(row.matches) == (row.containment >= 0.8)
        for row in actual
    )
