"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with one or a few rows per key onto a DataFrame whose keys may be heavily skewed.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits skewed
    partitions, but only when both sides come directly from a shuffle, which a table just aggregated by the join keys
    does not. Also joining on a hash of the keys forces that shuffle and gives both sorts a cheap leading key.
    """
    key_hash = xxhash64(*on)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(
            lookup_df.withColumn("_key_hash", key_hash),
            ["_key_hash", *_validate_join_key_types(df, lookup_df, on)],
            how,
        )
        .drop("_key_hash")
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Eagerly collect and broadcast a narrow DataFrame if it has at most ``max_rows``; otherwise return it unchanged.

    The planner overestimates the size of an aggregate over a large table, and would shuffle the other side of a
    join before runtime statistics are available. Checking first avoids that shuffle.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def _validate_join_key_types(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> Sequence[str]:
    """Equal values of different types hash differently, which would lose matches silently."""
    for key in on:
        if left_df.schema[key].dataType != right_df.schema[key].dataType:
            raise TypeError(f"join key {key} has different types on the two sides")
    return on


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the rows whose key occurs in ``keys_df``. Duplicate keys never cause fan-out."""
    return lookup_join(df, keys_df.select(*on).distinct(), on, "left_semi")


def stream_lookup_join(
    stream_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
    max_broadcast_rows: int = 2_000_000,
    n_salts: int = 16,
) -> DataFrame:
    """Join a narrow static lookup table onto a stream, where AQE skew handling is unavailable.

    The lookup table is counted, and broadcast if it has at most ``max_broadcast_rows``. Otherwise the join is salted:
    each key's rows are distributed over ``n_salts`` tasks by a hash of the ``spread_by`` column.
    """
    if lookup_df.count() <= max_broadcast_rows:
        return stream_df.join(broadcast(lookup_df), list(on), how)
    salted_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    return (
        stream_df.withColumn("_salt", pmod(F.hash(spread_by), n_salts))
        .join(salted_df, [*on, "_salt"], how)
        .drop("_salt")
    )


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    time_column: str,
    first: str,
    last: str,
    keep_empty: bool = False,
    bucket_days: int = 16,
    spread_by: str | None = None,
    n_salts: int = 256,
) -> DataFrame:
    """Join each point to every range that contains its ``time_column`` date or timestamp, bounds inclusive.

    Ranges are split into buckets of days and joined on the bucket, so a point is compared only with nearby ranges.
    With ``keep_empty``, unmatched range buckets are kept with null point columns. Buckets have low cardinality, so
    for large inputs set ``spread_by`` to a column whose hash salts each bucket across ``n_salts`` tasks.
    """

    def to_bucket(column: str) -> Column:
        return floor(unix_date(col(column).cast("date")) / bucket_days)

    bucketed = ranges.withColumn(
        "_bucket",
        explode(
            sequence(to_bucket(first), greatest(to_bucket(first), to_bucket(last)))
        ),
    )
    condition = (col("_bucket") == to_bucket(time_column)) & col(time_column).between(
        col(first), col(last)
    )
    if spread_by:
        bucketed = bucketed.withColumn(
            "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        condition &= col("_salt") == pmod(F.hash(spread_by), n_salts)
    return points.join(bucketed, condition, "right" if keep_empty else "inner").drop(
        "_bucket", "_salt"
    )
