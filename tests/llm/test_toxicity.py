from __future__ import annotations

import random
import zlib

import pytest

from parcelshift.llm.queries import toxicity_scores
from parcelshift.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from parcelshift.operators.rows import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    make_numbered_documents,
    get_executed_plan,
    read_parquet_rows,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Insults made up for the test, and misspellings of them that are absent from the training data.
INSULTS = ("wuffyquack", "jabbyvexer")
MISSPELT_INSULTS = ("WUFFYQUAK!", "jabbyvexxer")
VOCABULARY = words(random.Random(0), 300)


def text(seed: int, *extra_words: str) -> str:
    return " ".join([*random.Random(seed).choices(VOCABULARY, k=60), *extra_words])


@pytest.fixture(scope="module")
def examples(spark):
    docs = [(n, text(n, *[INSULTS[n % 2]] * 2 * (n % 5 == 0))) for n in range(200)]
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    edge_case_docs = [docs[0], (None, "x"), (200, None), (201, "")]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (200, 0),
        (201, 0),
        (999, 1),
    ]
    return with_conflicting_columns(
        documents(spark, docs + edge_case_docs), "toxic"
    ), create_small_dataframe(spark, labels + edge_case_labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_subword_features_detect_unseen_misspellings(spark, model):
    texts = [
        text(1000),
        *(text(1000, word, word) for word in INSULTS + MISSPELT_INSULTS),
    ]
    assert [
        row.predicted
        for row in score_toxicity(
            make_numbered_documents(spark, texts), model
        ).collect()
    ] == [0, 1, 1, 1, 1]


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    text_with_toxic_suffix = " ".join([text(1)] * 6_000 + [INSULTS[0]] * 20_000)
    rows = [
        *((None, edge_case) for edge_case in (*EDGE_CASE_TEXTS, "z" * 400_000)),
        (1, text_with_toxic_suffix),
        (2, text(2)),
        (2, text(2)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    scored = score_toxicity(docs, model).collect()
    assert [row.doc_id for row in scored if row.predicted] == [1] and all(
        0 <= row.score <= 1 for row in scored
    )
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.collect() == [
        row for row in docs.collect() if row.doc_id != 1
    ] and preserves_conflicting_columns(scored)
    assert (
        "Exchange" not in get_executed_plan(non_toxic_df)
        and score_toxicity(docs.limit(0), model).collect() == []
    )


def test_model_depends_on_sample_limit_but_not_on_partitioning(examples, model):
    docs, labels = examples
    assert (
        train_toxicity(docs.repartition(5), labels).embeddings == model.embeddings
    ).all()
    assert (
        0
        < len(
            train_toxicity(
                docs, labels, training=TrainingConfig(max_rows_per_class=2)
            ).buckets
        )
        < len(model.buckets)
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, examples, labels, score
):
    constant_model = train_toxicity(
        examples[0], create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert {
        round(row.score, 9)
        for row in score_toxicity(examples[0], constant_model).collect()
    } == {score}


def test_held_out_precision_and_recall_meet_thresholds(spark, medium_dir):
    scored = {row.doc_id: row for row in toxicity_scores(spark, medium_dir).collect()}
    assert len(scored) == len(read_parquet_rows(medium_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scored.items()
    )
    held_out = [
        label
        for label in read_parquet_rows(medium_dir, "labels")
        if scored[label["doc_id"]].held_out
    ]
    flagged = [
        label["toxic"] for label in held_out if scored[label["doc_id"]].predicted
    ]
    assert sum(flagged) >= 0.9 * len(flagged) and sum(flagged) >= 0.8 * sum(
        label["toxic"] for label in held_out
    )
