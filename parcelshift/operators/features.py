"""Feature engineering: scaling, indicator columns and daily volume."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    stddev_pop,
    struct,
    weekday,
)

from parcelshift.functions.columns import indicator, alias_columns
from parcelshift.functions.dates import DAY_NAMES, day_name, is_weekend


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_scaled``, the z-score using the population standard deviation, or 0 for a constant column.

    The means and standard deviations are computed eagerly, in one pass over ``df``.
    """
    stat_exprs = [
        struct(
            *alias_columns(
                mean=avg(name),
                deviation=stddev_pop(name),
                varies=F.min(name) < F.max(name),
            )
        )
        for name in columns
    ]
    return df.withColumns(
        {
            f"{name}_scaled": (
                (col(name) - stats.mean) / stats.deviation if stats.varies else lit(0.0)
            )
            for name, stats in zip(columns, df.agg(*stat_exprs).first())
        }
    )


def one_hot(
    df: DataFrame, column: str, values: Iterable[str], prefix: str
) -> DataFrame:
    """Add one 0/1 column per listed value, so that the schema does not depend on which values occur."""
    return df.withColumns(
        {
            f"{prefix}_{value.lower()}": indicator(col(column) == value)
            for value in values
        }
    )


def with_weekday(df: DataFrame, date_column: str) -> DataFrame:
    """Add the day-of-week name, one indicator per day of the week and a weekend flag."""
    weekdays = {
        f"{name.lower()}_ind": indicator(weekday(date_column) == index)
        for index, name in enumerate(DAY_NAMES)
    }
    return df.withColumns(
        {
            "dow": day_name(date_column),
            **weekdays,
            "dow_weekend": indicator(is_weekend(date_column)),
        }
    )


def with_daily_volume(df: DataFrame, date_column: str, output_column: str) -> DataFrame:
    """Add the number of rows that share each row's date.

    There is only one count per calendar date regardless of input size, so the counts are broadcast to avoid
    shuffling ``df``.
    """
    daily_counts = df.groupBy(date_column).agg(count("*").alias(output_column))
    return df.join(broadcast(daily_counts), date_column, "left").select(
        *df.columns, output_column
    )
