"""Homomorphic multiset hash of a text's paragraphs, using only built-in Spark functions.

Each paragraph is hashed to a vector of 128 lanes, and a fingerprint is the sum of these vectors modulo 2**32. The sum
is order-independent, and paragraphs can be added or removed incrementally without the rest of the text.

A paragraph contributes to all 32 dense lanes, whose 1,024 bits determine equality. It also adds a small signed weight
to one of the 96 sparse lanes, which are used to estimate similarity: an edit leaves most of them unchanged, and even
when all are occupied they still form a count sketch (Charikar, Chen and Farach-Colton 2002) of the paragraphs.

Paragraphs are the non-empty segments between line feeds. They are compared exactly, and duplicates are counted. A null
or empty text has no paragraphs and an all-zero fingerprint. Texts are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from parcelshift.llm.corpus import null_to_empty

DENSE_LANES = 32
SPARSE_LANES = 96
LANES = DENSE_LANES + SPARSE_LANES
MODULUS = 1 << 32
# The magnitude of a paragraph's sparse lane weight is in [_SPARSE_UNIT, 2 * _SPARSE_UNIT).
_SPARSE_UNIT = 1 << 16


def with_fingerprint(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace the ``fingerprint`` column without a shuffle. Duplicate rows are preserved."""
    return docs.withColumn("fingerprint", fingerprint(text_column))


def fingerprint(text: Column | str) -> Column:
    """Return a text's fingerprint as an array of lanes."""
    return add_to_fingerprint(array_repeat(lit(0).cast("long"), LANES), text)


def add_to_fingerprint(lanes: Column, text: Column | str) -> Column:
    """Return the fingerprint with the paragraphs of ``text`` added. Their position does not matter."""
    return _add_paragraphs(lanes, text, sign=1)


def delete(lanes: Column, text: Column | str) -> Column:
    """Return the fingerprint with the paragraphs of ``text`` removed."""
    return _add_paragraphs(lanes, text, sign=-1)


def merge_fingerprints(left: Column, right: Column) -> Column:
    """Merge two fingerprints into the fingerprint of their combined paragraphs."""
    return zip_with(left, right, lambda a, b: _wrap_uint32(a + b))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of shared paragraphs, from 0 to 1. Equal fingerprints return exactly 1.

    If at most half of the sparse lanes are occupied, this is the fraction of occupied lanes that match, which is
    exactly 0 for texts with no shared paragraph. In longer texts, edits affect nearly every lane, so the estimate uses
    inner products instead, with a standard error of about 0.06 at any length and more weight on duplicate paragraphs.
    """
    a, b = (F.slice(lanes, DENSE_LANES + 1, SPARSE_LANES) for lanes in (left, right))

    def count_lanes(predicate: Callable[[Column, Column], Column]) -> Column:
        return size(array_remove(zip_with(a, b, predicate), False))

    def estimate(n_occupied: Column) -> Column:
        match_ratio = coalesce(
            try_divide(count_lanes(lambda x, y: (x > 0) & (x == y)), n_occupied),
            lit(1.0),
        )
        return when(
            n_occupied > SPARSE_LANES // 2, _count_sketch_similarity(a, b)
        ).otherwise(match_ratio)

    # Wrap the count in a single-element array so it is evaluated once, however often it is referenced.
    return transform(array(count_lanes(lambda x, y: x + y > 0)), estimate)[0]


def to_hex(lanes: Column) -> Column:
    return lower(
        array_join(transform(lanes, lambda lane: lpad(F.hex(lane), 8, "0")), "")
    )


def group_fingerprints(
    docs: DataFrame, keys: Sequence[str], text_column: str = "text"
) -> DataFrame:
    """Compute one ``fingerprint`` over each group's paragraphs, to check whether two corpus copies have the same text.

    Partial aggregation within each task avoids skew from large groups. Null keys form their own group.
    """
    lanes = with_fingerprint(docs, text_column).select(
        struct(*keys).alias("keys"), posexplode("fingerprint").alias("lane", "value")
    )
    lane_sum = (F.sum(col("value").cast("decimal(28)")) % MODULUS).cast("long")
    return (
        lanes.groupBy("keys", "lane")
        .agg(lane_sum.alias("value"))
        .groupBy("keys")
        .agg(
            sort_array(collect_list(struct("lane", "value")))["value"].alias(
                "fingerprint"
            )
        )
        .select("keys.*", "fingerprint")
    )


def _add_paragraphs(lanes: Column, text: Column | str, sign: int) -> Column:
    def hash_paragraph(paragraph: Column) -> Column:
        return unhex(sha2(paragraph, 256))

    def assign_sparse_lane(seed: Column) -> Column:
        return struct(
            seed.alias("seed"),
            (DENSE_LANES + pmod(F.hash(seed), SPARSE_LANES)).alias("own_lane"),
        )

    def accumulate(acc: Column, paragraph: Column) -> Column:
        def update_lane(total: Column, lane: Column) -> Column:
            lane_hash = xxhash64(lane, paragraph["seed"])
            return (
                when(
                    lane < DENSE_LANES,
                    _wrap_uint32(total + sign * _wrap_uint32(lane_hash)),
                )
                .when(
                    lane == paragraph["own_lane"],
                    _wrap_uint32(total + sign * _small_signed_weight(lane_hash)),
                )
                .otherwise(total)
            )

        return transform(acc, update_lane)

    paragraphs = array_remove(split(null_to_empty(text), "\n"), "")
    return aggregate(
        transform(transform(paragraphs, hash_paragraph), assign_sparse_lane),
        lanes,
        accumulate,
    )


def _count_sketch_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two count sketches.

    The inner product measures shared paragraphs, and the squared distance measures differing ones.
    """

    def sum_lanes(term: Callable[[Column, Column], Column]) -> Column:
        return aggregate(zip_with(left, right, term), lit(0.0), lambda acc, x: acc + x)

    dot = sum_lanes(lambda x, y: _to_signed(x) * _to_signed(y))
    sq_dist = sum_lanes(lambda x, y: _to_signed(x - y) ** 2)
    return when(dot > 0, dot / (dot + sq_dist)).otherwise(0.0)


def _wrap_uint32(value: Column) -> Column:
    return value.bitwiseAND(MODULUS - 1)


def _small_signed_weight(lane_hash: Column) -> Column:
    magnitude = _SPARSE_UNIT + lane_hash.bitwiseAND(_SPARSE_UNIT - 1)
    return when(lane_hash < 0, -magnitude).otherwise(magnitude)


def _to_signed(lane: Column) -> Column:
    """Interpret a lane as a signed 32-bit integer and cast it to double."""
    return (_wrap_uint32(lane + MODULUS // 2) - MODULUS // 2).cast("double")
