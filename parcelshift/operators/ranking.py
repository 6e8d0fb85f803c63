"""Distributed ranks and exact quantiles that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    expr,
    floor,
    lit,
    log1p,
    signum,
    zeroifnull,
)

from parcelshift.functions.columns import alias_columns
from parcelshift.sources.scratch import materialize

_BUCKETS_PER_LOG_UNIT = 4096


def sum_preceding(weight: str, window: WindowSpec) -> Column:
    """Return the cumulative sum of ``weight`` over a window, excluding the current row."""
    return zeroifnull(
        F.sum(expr(weight)).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    weight: str = "1",
) -> DataFrame:
    """Add ``position``, the cumulative weight of preceding rows with the same non-null keys, sorted by ``order_by``.

    ``bucket`` must be non-decreasing in the sort order. Each bucket is sorted independently and then offset by the
    total weight of the preceding buckets.
    """
    bucketed = df.withColumn("_bucket", bucket)
    offsets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*alias_columns(_total=f"sum({weight})"))
        .select(
            *keys,
            "_bucket",
            sum_preceding("_total", Window.partitionBy(*keys).orderBy("_bucket")).alias(
                "_offset"
            ),
        )
    )
    position_in_bucket = sum_preceding(
        weight, Window.partitionBy("_bucket", *keys).orderBy(*order_by)
    )
    return (
        bucketed.withColumn("_within", position_in_bucket)
        .join(offsets, ["_bucket", *keys])
        .select(*df.columns, expr("_offset + _within AS position"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize per-column value frequencies as ``column_name``, ``value`` and ``n``, excluding nulls and NaNs."""
    values = df.select(
        *alias_columns(**{name: f"nanvl(double(`{name}`), NULL)" for name in columns})
    )
    return materialize(
        values.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("value", "column_name")
        .agg(count("*").alias("n"))
    )


def exact_quantiles(counts: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """Compute exact quantiles from ``value_counts`` output, one row per ``column_name`` and ``fraction``.

    Each quantile is linearly interpolated at position ``fraction * (n - 1)`` of the values in ascending order.
    Spark's built-in exact percentile would collect all of a column's values in a single task.
    """
    bucket = floor(signum("value") * log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT)
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("n_values"))
    neighbors = (
        with_position(counts, ["column_name"], ["value"], bucket, weight="n")
        .join(broadcast(totals), "column_name")
        .withColumn(
            "fraction", explode(lit([float(fraction) for fraction in fractions]))
        )
        .withColumn("target", expr("fraction * (n_values - 1)"))
        .filter("position <= ceil(target) AND floor(target) < position + n")
    )
    return neighbors.groupBy("column_name", "fraction").agg(
        *alias_columns(
            quantile="min(value) + (max(value) - min(value)) * min(target - floor(target))"
        )
    )
