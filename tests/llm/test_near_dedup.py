from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from parcelshift.llm.components import connected_components
from parcelshift.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from parcelshift.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from parcelshift.llm.signatures import SimilarityConfig
from parcelshift.operators.rows import create_small_dataframe
from parcelshift.sources.scratch import workspace
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    preserves_conflicting_columns,
    make_numbered_documents,
    random_text,
    run_sql,
    with_conflicting_columns,
    words,
)


def brute_force_near_dedup(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[pos : pos + 5])
            for pos in range(max(len(tokens) - 4, 1))
            if tokens
        }
        for tokens in tokenized
    ]
    component = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and component[i] != component[j]
            and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
        ):
            low, high = sorted((component[i], component[j]))
            component = [low if label == high else label for label in component]
    return [
        (doc, len(shingle_sets[doc]), component[doc], doc == component[doc])
        for doc in range(len(texts))
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edit_positions = rng.sample(range(len(original)), n_edits)
    return [
        words(rng, 1)[0] if pos in edit_positions else word
        for pos, word in enumerate(original)
    ]


def test_large_clusters_near_threshold_match_brute_force(spark):
    rng = random.Random(3)
    dense_base, sparse_base, chain_base, boundary_doc, long_doc = (
        words(rng, count) for count in (150, 70, 200, 104, 60_000)
    )
    texts = [
        apply_random_edits(rng, dense_base, rng.choice([0, 1, 1, 2, 3]))
        for _ in range(150)
    ]
    texts += [apply_random_edits(rng, sparse_base, 1) for _ in range(60)]
    texts += [chain_base[start : start + 100] for start in range(0, 100, 6)]
    texts += [
        boundary_doc,
        boundary_doc[:89],
        boundary_doc[16:],
        long_doc,
        apply_random_edits(rng, long_doc, 100),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        " a\x0bB\n",
        "a b c",
        "É",
        "x x x x x",
        "x " * 50,
    ]
    rng.shuffle(texts)
    actual = find_near_duplicates(
        with_conflicting_columns(make_numbered_documents(spark, texts), "kept"),
        similarity=SimilarityConfig(0.85),
        block_seats=16,
    )
    assert sorted(map(tuple, actual.collect())) == brute_force_near_dedup(texts, 85)


def test_signatures_within_guaranteed_distance_share_a_bucket(spark):
    similarity = SimilarityConfig()
    rng = np.random.default_rng(0)
    rows = []
    for pair_id in range(50):
        symbols = rng.integers(256, size=(similarity.chunks, 8), dtype=np.uint8)
        mismatches = rng.permuted(
            np.tile(np.arange(8) < 2, (similarity.chunks, 1)), axis=1
        )
        mismatches.flat[rng.choice(np.flatnonzero(mismatches))] = pair_id == 0
        assert mismatches.sum() == similarity.guaranteed_distance + (pair_id == 0)
        rows += [
            (pair_id, signature.view(np.int64).ravel().tolist())
            for signature in (symbols, symbols ^ mismatches)
        ]
    buckets = similarity.buckets(
        create_small_dataframe(spark, rows, "node long, signature array<long>")
    )
    collisions = buckets.groupBy("node", "bucket").count().filter("count = 2")
    assert {row.node for row in collisions.collect()} == set(range(1, 50))


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (random_text(random.Random(seed), 80) for seed in range(3))
    rows = [
        (None, text_a),
        (2, text_a),
        (2, text_a),
        (2, text_a + " x"),
        (3, text_a),
        (None, text_b),
        (None, text_b),
        (3, text_c),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (4, None), (4, None), (5, None), (6, "")])
    )
    actual = drop_near_duplicates(docs).collect()
    assert to_multiset(
        (row.doc_id, row.text and row.text.removesuffix(" x")) for row in actual
    ) == to_multiset(
        [(2, text_a), (None, text_b), (3, text_c), (4, None), (5, None), (6, "")]
    )
    assert preserves_conflicting_columns(actual)
    assert to_multiset(
        find_near_duplicates(documents(spark, rows)).drop("n_shingles").collect()
    ) == to_multiset(
        [
            (None, 2, False),
            *[(2, 2, True)] * 3,
            (3, 2, False),
            *[(None, None, True)] * 2,
            (3, 3, True),
        ]
    )


def test_connected_components_of_long_chains(spark):
    nodes = random.Random(0).sample(range(60), 60)
    chains = [nodes[:40], nodes[40:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges_df = create_small_dataframe(spark, edges, "node long, component long")
    with workspace(spark) as save:
        actual = connected_components(edges_df, save).collect()
    assert to_multiset(actual) == to_multiset(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_near_duplicate_groups_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(NEAR_DUPLICATE_GROUPS_SQL, medium_dir, "documents")
    assert_same_rows(near_duplicate_groups(spark, medium_dir), expected)
