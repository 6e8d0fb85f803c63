"""Reproducible folds for cross-fitting and cross-validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, col, conv, explode, expr, lit, substring

from parcelshift.functions.text import fingerprint
from parcelshift.operators.ranking import with_position


def hash_fold(key: str, folds: int = 5, seed: int = 0) -> Column:
    """Assign a fold by hashing the key, so that rows with the same key share a fold across tables and runs."""
    return (
        conv(substring(fingerprint(key, seed), 1, 8), 16, 10).cast("long") % folds
    ).cast("int")


def with_stratified_fold(
    df: DataFrame, key: str, label: str, folds: int = 5, seed: int = 0
) -> DataFrame:
    """Add ``fold``, assigning each label's rows round-robin in fingerprint order so its fold sizes differ by at most 1.

    The key must be unique within a label. Fingerprints are uniformly distributed, so their prefixes split a label
    of any size into evenly sized buckets for sorting.
    """
    hashed = df.withColumn("_fingerprint", fingerprint(key, seed))
    ranked = with_position(
        hashed,
        [label],
        ["_fingerprint", key],
        expr("coalesce(left(_fingerprint, 3), '')"),
    )
    return ranked.select(
        *df.columns, (col("position") % folds).cast("int").alias("fold")
    )


def expand_to_other_folds(totals: DataFrame, folds: int) -> DataFrame:
    """Replicate each fold's totals to every other fold, so that grouping by ``fold`` gives out-of-fold totals."""
    return totals.withColumn(
        "fold", explode(array_remove(lit(list(range(folds))), col("fold")))
    )
