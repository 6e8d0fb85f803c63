"""Helpers for filtering, deduplicating and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from parcelshift.functions.columns import all_of, indicator

ValueLists = Mapping[str, Collection[object]]


def filter_by_value_lists(
    df: DataFrame, allow: ValueLists | None = None, deny: ValueLists | None = None
) -> DataFrame:
    """Filter rows by per-column allowlists and denylists. Rows with a null in any listed column are dropped."""
    allow_conditions = [
        col(name).isin(*values) for name, values in (allow or {}).items()
    ]
    deny_conditions = [
        col(name).isNotNull() & ~col(name).isin(*values)
        for name, values in (deny or {}).items()
    ]
    return df.filter(all_of(allow_conditions + deny_conditions))


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def keep_latest(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return each key's distinct rows tied for the latest ``time_col``, using one shuffle with map-side deduplication.

    A key's distinct rows are collected into an array, so use this when there are few, such as one per routing run.
    """
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    versions = df.groupBy(*keys).agg(
        F.max(time_col).alias("_latest"), collect_set(non_key_struct).alias("_versions")
    )
    latest_versions = F.filter(
        "_versions", lambda version: version[time_col].eqNullSafe(col("_latest"))
    )
    return versions.select(*keys, inline(latest_versions)).select(*df.columns)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting the first occurrence of each row.

    Spark shuffles every duplicate to the task that holds its state. Each Arrow batch is therefore deduplicated
    first, so that a heavily duplicated row does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def deduplicate_if_consistent(
    df: DataFrame, key: str, value: Column, extract_col: str
) -> DataFrame:
    """Deduplicate each key to its latest extract if its non-null values match; otherwise keep all its rows.

    Expects at most one row per key and extract. Adds ``n_extracts``, the key's row count before deduplication,
    and ``conflict``, 1 for keys that retain multiple rows. Keys with only null values are treated as inconsistent.
    """
    key_window = Window.partitionBy(key)
    is_consistent = coalesce(
        F.min(value).over(key_window) == F.max(value).over(key_window), lit(False)
    )
    n_extracts = count("*").over(key_window)
    return (
        df.withColumns(
            {
                "n_extracts": n_extracts,
                "conflict": indicator(~is_consistent & (n_extracts > 1)),
                "_is_last": col(extract_col) == F.max(extract_col).over(key_window),
            }
        )
        .filter("conflict = 1 OR _is_last")
        .drop("_is_last")
    )


def stack(*dfs: DataFrame, distinct: bool = False) -> DataFrame:
    """Union DataFrames by name, filling missing columns with nulls. Duplicates are kept unless ``distinct`` is set."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return unioned.distinct() if distinct else unioned


def fill_missing_label_combinations(
    summary: DataFrame, labels: Mapping[str, Sequence[object]], zero: Sequence[str] = ()
) -> DataFrame:
    """Reindex a summary to every combination of labels. Added rows have 0 in ``zero`` columns and nulls elsewhere."""
    combinations = summary.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in labels.items():
        combinations = combinations.withColumn(name, explode(lit(list(values))))
    return combinations.join(summary, list(labels), "left").fillna(0, list(zero))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model coefficients."""
    schema = DataType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
