from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    read_parquet_rows,
    words,
)

FOOTER = "Subscribe to hear about new articles."
# An insult made up for the test.
INSULT = "wuffyquack"


def test_pipeline_applies_every_stage_and_handles_edge_cases(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = words(rng, 200)
    leaked_text = random_text(rng, 20)
    clean = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(80)]
    texts = {n: text + f" {INSULT}" * 4 * (n >= 60) for n, text in enumerate(clean)}
    texts |= {
        0: f"{clean[0]}\n{FOOTER}",
        1: f"{clean[1]}\n{FOOTER}",
        2: f"{clean[2]} {leaked_text}",
    }
    texts |= {
        80: clean[3],
        81: clean[4] + " more",
        82: None,
        83: "",
        84: " ".join(rng.choices(vocabulary, k=90_000)),
    }
    rows = [*texts.items(), (5, clean[5]), (None, " ".join(vocabulary))]
    extra_columns = dict.fromkeys(
        (*CONFLICTING_COLUMNS, "score", "matches", "kept", "token_ids"), "mine"
    )
    tables = {
        "documents": [
            {
                "doc_id": n,
                "text": text,
                "n_chars": text and len(text) or None,
                **extra_columns,
            }
            for n, text in rows
        ],
        "labels": [{"doc_id": n, "toxic": int(n >= 60)} for n in range(80)],
        "benchmark": [{"item_id": 0, "text": leaked_text}],
    }
    for name, table in tables.items():
        pq.write_table(pa.Table.from_pylist(table), tmp_path / f"{name}.parquet")

    tokenized_rows = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    stages = [read_parquet_rows(tmp_path, "documents")]
    stages += [
        pq.read_table(stage_dir).to_pylist()
        for stage_dir in sorted((tmp_path / "out").iterdir())
    ]
    ids = [{row["doc_id"] for row in stage} for stage in stages]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(range(60, 80)),
        {80},
        {81},
        {2},
        set(),
    ]
    assert all(
        list(stage[0]) == list(stages[0][0])
        and extra_columns.items() <= stage[0].items()
        for stage in stages[:-1]
    )
    final_docs = {row["doc_id"]: (row["text"], row["n_chars"]) for row in stages[-2]}
    assert (
        final_docs[0][0] == texts[0]
        and final_docs[1] == (clean[1], len(clean[1]))
        and final_docs[82] == (None, None)
    )
    assert len(tokenized_rows) == len(final_docs) and {
        row.doc_id for row in tokenized_rows if row.n_tokens == 0
    } == {82, 83}


def test_detects_benchmark_leak_after_line_dedup_removes_middle_line(spark, tmp_path):
    rng = random.Random(6)
    items = [
        [random_text(rng, count) for count in counts]
        for counts in ((20, 25, 3), (4, 27, 6))
    ]
    benchmark = [
        {"item_id": item_id, "text": "\n".join(lines)}
        for item_id, lines in enumerate(items)
    ]
    pq.write_table(pa.Table.from_pylist(benchmark), tmp_path / "benchmark.parquet")
    texts = [
        f"{random_text(rng, 60)} {item['text']} {random_text(rng, 60)}"
        for item in benchmark * 2
    ] + [random_text(rng, 60)]

    docs = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, list(enumerate(texts))), str(tmp_path)
    )
    deduped_texts = dict(docs.collect())
    assert all(
        lines[0] in deduped_texts[n] and lines[1] not in deduped_texts[n]
        for n, lines in enumerate(items, start=2)
    )
    assert corpus_pipeline.remove_benchmark_leaks(
        spark, docs, str(tmp_path)
    ).collect() == [(4, texts[4])]


def test_every_stage_handles_empty_input(spark, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), small_dir).collect() == []
