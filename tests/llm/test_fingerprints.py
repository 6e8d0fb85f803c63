from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from parcelshift.llm import fingerprints
from parcelshift.llm.fingerprints import (
    merge_fingerprints,
    delete,
    fingerprint,
    add_to_fingerprint,
    estimate_similarity,
    to_hex,
    with_fingerprint,
)
from parcelshift.llm.queries import document_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    make_numbered_documents,
    get_executed_plan,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def evaluate(spark, *columns):
    return list(
        spark.range(1)
        .select(*(column.alias(f"c{i}") for i, column in enumerate(columns)))
        .first()
    )


def of(text: str):
    return fingerprint(lit(text))


def test_fingerprints_are_equal_iff_paragraph_multisets_are_equal(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "x\n" * 65_536,
        *("\n".join(rng.choices(["a", "b", "ab", ""], k=4)) for _ in range(200)),
    ]
    actual = (
        make_numbered_documents(spark, texts)
        .select("doc_id", to_hex(fingerprint("text")))
        .collect()
    )
    pairs = {
        (tuple(sorted(filter(None, (texts[doc_id] or "").split("\n")))), digest)
        for doc_id, digest in actual
    }
    assert (
        len(pairs)
        == len({multiset for multiset, _ in pairs})
        == len({digest for _, digest in pairs})
    )
    assert dict(pairs)[()] == "0" * 8 * fingerprints.LANES


def test_incremental_add_delete_and_merge_match_full_recompute(spark):
    expected, inserted, deleted, merged = evaluate(
        spark,
        of("a\nb\nc"),
        add_to_fingerprint(of("c"), lit("b\na")),
        delete(of("x\na\nb\nx\nc"), lit("x\nx")),
        merge_fingerprints(of("b"), of("c\na")),
    )
    assert expected == inserted == deleted == merged


def test_similarity_decreases_as_paragraph_overlap_shrinks(spark):
    paragraphs = [random_text(random.Random(seed), 5) for seed in range(40)]
    shifted_texts = (
        "\n".join(paragraphs[shift : shift + 20]) for shift in (0, 2, 10, 20)
    )
    similarities = evaluate(
        spark,
        *(
            estimate_similarity(of("\n".join(paragraphs[:20])), of(text))
            for text in shifted_texts
        ),
    )
    assert (
        1
        == similarities[0]
        > similarities[1]
        > 0.6
        > similarities[2]
        > similarities[3]
        == 0
    )
    assert evaluate(
        spark, estimate_similarity(of(""), of("")), estimate_similarity(of(""), of("a"))
    ) == [1, 0]


@pytest.mark.parametrize("size", [60, 600, 6_000])
def test_similarity_approximates_jaccard_with_far_more_paragraphs_than_lanes(
    spark, size
):
    def make_fingerprint(start: int):
        return of("\n".join(f"paragraph {i}" for i in range(start, start + size)))

    shifts = (0, size // 10, size // 2, size)
    similarities = evaluate(
        spark,
        *(
            estimate_similarity(make_fingerprint(0), make_fingerprint(shift))
            for shift in shifts
        ),
    )
    assert similarities[0] == 1 and similarities[-1] >= 0
    assert similarities == pytest.approx(
        [(size - shift) / (size + shift) for shift in shifts], abs=0.15
    )


def test_group_fingerprints_ignore_how_paragraphs_are_split_across_rows(spark):
    docs = documents(
        spark,
        [
            (1, "a\nb"),
            (1, "a"),
            (None, "a"),
            (None, "a"),
            (None, "b"),
            (None, None),
            (2, "a\nb"),
        ],
    )
    actual = dict(fingerprints.group_fingerprints(docs, ["doc_id"]).collect())
    assert actual[1] == actual[None] == evaluate(spark, of("a\na\nb"))[0] != actual[2]


def test_with_fingerprint_runs_in_jvm_without_shuffle_and_preserves_other_columns(
    spark,
):
    docs = with_conflicting_columns(
        spark.range(3).selectExpr("string(id DIV 2) AS text"), "fingerprint"
    )
    result = with_fingerprint(docs)
    actual = result.collect()
    assert (
        actual[0] == actual[1] != actual[2]
        and preserves_conflicting_columns(actual)
        and result.columns == docs.columns
    )
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Arrow", "Exchange")
    )
    assert with_fingerprint(docs.limit(0)).collect() == []


def test_document_fingerprints_are_unique_per_distinct_sample_text(spark, small_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(small_dir, "documents")
    }
    pairs = {
        (texts[doc_id], digest)
        for doc_id, digest in document_fingerprints(spark, small_dir).collect()
    }
    assert (
        len(pairs) == len(set(texts.values())) == len({digest for _, digest in pairs})
    )
