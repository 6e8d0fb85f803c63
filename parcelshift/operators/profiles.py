"""Column profiling: null counts, data quality checks and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count_if, try_divide

from parcelshift.functions.columns import alias_columns, unpivot_rows
from parcelshift.functions.text import is_padded
from parcelshift.operators.ranking import exact_quantiles, value_counts
from parcelshift.operators.rows import fill_missing_label_combinations

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def any_null_condition(columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true when any of the columns is null."""
    return "(" + " OR ".join(f"`{name}` IS NULL" for name in columns) + ")"


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count nulls per column in a single pass. The ``*`` entry counts rows with at least one null."""
    conditions = {name: any_null_condition([name]) for name in df.columns} | {
        "*": any_null_condition(df.columns)
    }
    counts = {
        name: {"n_rows": "count(*)", "n_missing": f"count_if({condition})"}
        for name, condition in conditions.items()
    }
    return df.agg(unpivot_rows("column_name", counts)).withColumn(
        "missing_share", try_divide("n_missing", "n_rows")
    )


def profile_data_quality(df: DataFrame) -> DataFrame:
    """Count nulls and strings with leading or trailing whitespace per column in a single pass."""
    counts = {
        name: {
            "n_rows": "count(*)",
            "n_missing": f"count(*) - count(`{name}`)",
            "n_padded": count_if(is_padded(name)) if dtype == "string" else "0L",
        }
        for name, dtype in df.dtypes
    }
    return df.agg(unpivot_rows("column_name", counts))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column, ignoring nulls."""
    counts = value_counts(df, columns)
    means = counts.groupBy("column_name").agg(
        *alias_columns(mean_value="sum(value * n) / sum(n)")
    )
    moments = (
        counts.join(broadcast(means), "column_name")
        .groupBy("column_name", "mean_value")
        .agg(
            *alias_columns(
                n_values="sum(n)",
                std_value="sqrt(try_divide(sum(n * pow(value - mean_value, 2)), sum(n) - 1))",
                min_value="min(value)",
                max_value="max(value)",
            )
        )
    )
    quartiles = (
        exact_quantiles(counts, list(QUARTILES.values()))
        .groupBy("column_name")
        .agg(
            *alias_columns(
                **{
                    name: f"max(quantile) FILTER (WHERE fraction = {fraction})"
                    for name, fraction in QUARTILES.items()
                }
            )
        )
    )
    summary = fill_missing_label_combinations(
        moments.join(quartiles, "column_name"),
        {"column_name": columns},
        zero=["n_values"],
    )
    return summary.select(
        "column_name",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )
