"""Helpers for reading corpus tables and joining per-document decisions back to their rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, sha2, substring, unhex


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def digest(text: Column) -> Column:
    """Return the first 128 bits of a text's SHA-256. Unlike 64 bits, this avoids collisions in trillions of texts."""
    return unhex(substring(sha2(text, 256), 1, 32))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a surrogate key from id and text, since ids may be null or duplicated. Keys match only if both match.

    Unlike a row number, the key is deterministic across table scans and task retries.
    """
    return digest(
        concat(
            null_to_empty(col(id_column).cast("string")),
            lit(":"),
            null_to_empty(text_column),
        )
    )


def join_decisions(
    docs: DataFrame,
    key: Column,
    decisions: DataFrame,
    how: str = "left",
    once: bool = False,
) -> DataFrame:
    """Join documents to a narrow ``decisions`` table that is unique on its ``key`` column.

    Document columns are nested in the ``row`` struct to avoid name collisions. A shuffle hash join with ``decisions``
    as the build side avoids sorting the texts, and adaptive query execution splits partitions skewed by duplicates.
    If ``once`` is set, documents are deduplicated by key.
    """
    packed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    if once:
        packed = packed.dropDuplicates(["key"])
    return packed.join(decisions.hint("shuffle_hash"), "key", how)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns of the same name. The struct is evaluated once."""
    packed = df.select(F.struct("*").alias("row"), struct.alias("added"))
    return unpack_row(
        packed,
        {name: col("added")[name] for name in packed.schema["added"].dataType.names},
    )


def unpack_row(packed: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct. ``new_columns`` replace same-named columns (case-insensitive) or are appended."""
    name_map = {name.lower(): name for name in new_columns}
    row_columns = {
        name_map.get(name.lower(), name): col("row")[name]
        for name in packed.schema["row"].dataType.names
    }
    return packed.select(
        *(column.alias(name) for name, column in {**row_columns, **new_columns}.items())
    )
