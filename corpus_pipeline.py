"""Corpus preprocessing pipeline: toxicity filtering, line and near deduplication, decontamination and BPE tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages but the last preserve their input columns, including extra columns of any name. Null and
empty texts pass every filter and produce no tokens; nulls in other columns are passed through; long texts are never
truncated; empty input produces empty output. Near deduplication also collapses rows with the same id and text.
Ties between documents are always broken by smallest id, nulls last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelshift.llm.corpus import read_table
from parcelshift.llm.decontamination import ContaminationConfig, drop_contaminated
from parcelshift.llm.line_dedup import drop_repeated_lines
from parcelshift.llm.near_dedup import drop_near_duplicates
from parcelshift.llm.queries import tokenized, toxicity_model
from parcelshift.llm.toxicity import drop_toxic
from parcelshift.sources.paths import save_parquet
from parcelshift.sources.scratch import resolve_output_folder


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.7, using a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence. Update ``n_chars`` and drop documents left empty."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by a similarity of at least 0.8 on five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any benchmark item in ``sf_dir``.

    Line deduplication may have left only part of an item, so a document is also dropped if it contains 13 consecutive
    words of the item, or complete lines of the item with at least five words.
    """
    return drop_contaminated(
        docs,
        read_table(spark, sf_dir, "benchmark"),
        search=ContaminationConfig(passage_words=13),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with hashes of the ids and of the decoded text."""
    return tokenized(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each to Parquet (under ``output`` if given)."""
    output_dir = resolve_output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        docs = save_parquet(
            stage(spark, docs, sf_dir), output_dir / f"{stage_number}_{name}"
        )
    return docs
