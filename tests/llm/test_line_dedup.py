from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

from pyspark.sql import functions as F

from parcelshift.llm.line_dedup import dedup_lines, drop_repeated_lines
from parcelshift.llm.queries import deduplicated_lines
from parcelshift.llm.suffix_array import find_earlier_repeats
from parcelshift.operators.rows import create_small_dataframe
from parcelshift.sources.scratch import workspace
from tests.llm.corpora import (
    to_multiset,
    documents,
    preserves_conflicting_columns,
    read_parquet_rows,
    with_conflicting_columns,
)

NOTICE = "All rights are reserved."


def longest_earlier_runs(sequences: list[list]) -> dict[tuple[int, int], int]:
    suffixes_by_symbol, longest = {}, {}
    for doc, symbols in enumerate(sequences):
        for pos, symbol in enumerate(symbols):
            if earlier_suffixes := suffixes_by_symbol.setdefault(symbol, []):
                longest[doc, pos] = max(
                    len(commonprefix([symbols[pos:], suffix]))
                    for suffix in earlier_suffixes
                )
            earlier_suffixes.append(symbols[pos:])
    return longest


def test_longest_earlier_repeats_match_brute_force(spark):
    rng = random.Random(2)
    sequences = [
        rng.choices([b"a", b"b", b"c", b"%d" % doc], [9, 4, 1, 1], k=rng.randint(0, 24))
        for doc in range(70)
    ]
    sequences += [
        [b"a"] * 29,
        [b"a", b"b"] * 12,
        sequences[3],
        sequences[4] + sequences[5],
    ]
    sequences_df = create_small_dataframe(
        spark, list(enumerate(sequences)), "doc long, symbols array<binary>"
    )
    with workspace(spark) as save:
        actual = (
            find_earlier_repeats(sequences_df, save, block_ranks=16)
            .groupBy("doc", "at")
            .agg(F.max("length"))
            .collect()
        )
    assert {(doc, pos): length for doc, pos, length in actual} == longest_earlier_runs(
        sequences
    )


def test_removes_later_duplicates_but_keeps_isolated_short_lines(spark):
    long_text = "\n".join(f"line number {n} of a long text" for n in range(80_000))
    cases = [
        (1, f"Yes.\n{NOTICE}\nEnd", f"Yes.\n{NOTICE}\nEnd"),
        (2, f"Own\n\n Yes.\r\n\n{NOTICE}\n\nMore", "Own\n\n\nMore"),
        (3, "Yes.\nOther\nEnd", "Yes.\nOther\nEnd"),
        (
            4,
            "Said twice in one text.\nx\nSaid twice in one text.",
            "Said twice in one text.\nx",
        ),
        (5, "Repeated rows are one document.", "Repeated rows are one document."),
        (5, "Repeated rows are one document.", "Repeated rows are one document."),
        (6, f"{long_text}\n{NOTICE}", long_text),
        (None, NOTICE, ""),
        *((7, text, text) for text in (None, "", "\n \n")),
    ]
    docs = with_conflicting_columns(
        documents(spark, [case[:2] for case in reversed(cases)]), "n_removed"
    )
    actual = dedup_lines(docs).collect()
    assert to_multiset((row.doc_id, row.text) for row in actual) == to_multiset(
        (doc_id, expected) for doc_id, _, expected in cases
    )
    second_doc = next(row for row in actual if row.doc_id == 2)
    assert (second_doc.n_lines, second_doc.n_removed, second_doc.removed_spans) == (
        4,
        2,
        [(2, 5)],
    ) and preserves_conflicting_columns(actual)


def test_removes_frequent_short_lines(spark):
    texts = [f"Share\nYes.\nown {n}\nTop" for n in range(9)] + ["Top\nown\n Share "]
    expected = [texts[0], *(f"Yes.\nown {n}" for n in range(1, 9)), "own"]
    actual = dedup_lines(documents(spark, list(enumerate(texts)))).collect()
    assert sorted((row.doc_id, row.text) for row in actual) == list(enumerate(expected))
    assert sum(row.n_removed for row in actual) == 18


def test_keeps_one_copy_across_duplicate_ids_and_drops_emptied_documents(spark):
    docs = documents(
        spark,
        [(1, f"{NOTICE}\na"), (1, f"b\n{NOTICE}"), (2, NOTICE), (3, None), (4, "")],
    )
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )
    result = drop_repeated_lines(docs)
    assert result.dtypes == docs.dtypes
    assert to_multiset(result.select("doc_id", "n_chars").collect()) == to_multiset(
        [(1, len(NOTICE) + 2), (1, 1), (3, None), (4, 0)]
    )


def test_deduplicated_lines_query_matches_brute_force(spark, small_dir):
    docs = sorted(
        read_parquet_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"]
    )

    def split_nonblank_lines(text: str) -> list[str]:
        return [line.strip() for line in text.split("\n") if line.strip()]

    lines = [split_nonblank_lines(doc["text"]) for doc in docs]
    removed_positions = set()
    line_counts = Counter(line for doc_lines in lines for line in doc_lines)
    for (doc, pos), length in longest_earlier_runs(lines).items():
        if line_counts[lines[doc][pos]] >= 10:
            removed_positions.add((doc, pos))
        if len("".join(lines[doc][pos : pos + length])) >= 20:
            removed_positions.update((doc, pos + offset) for offset in range(length))
    expected = {
        docs[doc]["doc_id"]: [
            line
            for pos, line in enumerate(doc_lines)
            if (doc, pos) not in removed_positions
        ]
        for doc, doc_lines in enumerate(lines)
    }
    assert (
        removed_positions
        and {
            row.doc_id: split_nonblank_lines(row.text)
            for row in deduplicated_lines(spark, small_dir).collect()
        }
        == expected
    )
