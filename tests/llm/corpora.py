"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelshift.operators.rows import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "id",
    "cut",
    "rest",
    "runs",
    "spans",
    "data",
    "node",
    "group",
    "number",
    "added",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n",
    "\x00",
    "é",
    "😀 😀",
    "İ ΟΔΟΣ ß",
    "a\u00a0b\u2028c",
)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def preserves_conflicting_columns(rows: Sequence) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abdegiklmnoprstuz", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(statement: str, data_dir: str | Path, table: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(Path(data_dir, f"{table}.parquet")))
        return connection.sql(statement).to_arrow_table()
