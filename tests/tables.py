"""Source table builders for tests. All rows and data quality issues are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from parcelshift.operators.rows import create_small_dataframe
from parcelshift.sources.schemas import SCHEMAS, schema_ddl
from parcelshift.sources.tables import Sources, table_path

UNIQUE_KEY_TABLES = ("locations", "products", "inspections")
NON_NULL_COLUMNS = {
    "locations": {"location_key", "location_code"},
    "products": {"product_part_number"},
    "order_items": {"batch_dttm", "batch_id", "order_id", "partnumber"},
    "shipment_lines": {"order_id"},
    "routes": {"fcname", "route_date", "zip5"},
    "assortment": {"inv_date", "location_code", "product_part_number"},
    "batch_inventory": {"batch_id", "fc_name", "partnumber"},
    "change_events": {"event_name", "valid_from", "valid_to"},
    "inspections": {"inspection_id"},
}


def make_table(
    spark: SparkSession, table: str, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame with the source table's schema. Columns missing from a row are null."""
    return create_small_dataframe(
        spark,
        [[row.get(column) for column in SCHEMAS[table]] for row in rows],
        schema_ddl(table),
    )


def make_sources(
    spark: SparkSession, **tables: Iterable[Mapping[str, object]]
) -> Sources:
    """Create Sources from the given rows. Unspecified tables are empty."""
    return Sources(lambda table: make_table(spark, table, tables.get(table, ())))


def make_eligible_locations(*codes: str) -> list[dict]:
    flags = {
        "fulfillment_active": True,
        "location_active_warehouse": 1,
        "product_company_description": "Core",
    }
    return [
        {"location_key": key, "location_code": code, **flags}
        for key, code in enumerate(codes)
    ]


def write_empty_copy(data_dir: str, folder: Path) -> str:
    for table in SCHEMAS:
        pq.write_table(
            pq.read_table(table_path(data_dir, table)).slice(0, 0),
            table_path(folder, table),
        )
    return str(folder)


def write_dirty_copy(
    data_dir: str, folder: Path, corruption_rate: float = 0.015, seed: int = 7
) -> str:
    """Copy the sources, injecting nulls, NaNs, whitespace, duplicate rows, and near-duplicates that differ in one column."""
    rng = random.Random(seed)
    for table in SCHEMAS:
        original = pq.read_table(table_path(data_dir, table))
        rows = original.to_pylist()
        if table not in UNIQUE_KEY_TABLES:
            for row in rng.sample(rows, len(rows) // 6):
                mutated_column = rng.choice(original.column_names)
                rows.append(
                    {
                        **row,
                        mutated_column: rng.choice(
                            [row, rng.choice(rows), rng.choice(rows)]
                        )[mutated_column],
                    }
                )
        for column, dtype in SCHEMAS[table].items():
            for row in rng.sample(rows, int(len(rows) * corruption_rate)):
                if dtype == "string" and row[column] and rng.random() < 0.5:
                    row[column] = rng.choice(["\t{}", "{} \r\n", "\n {}\t"]).format(
                        row[column]
                    )
                elif column not in NON_NULL_COLUMNS.get(table, ()):
                    row[column] = (
                        rng.choice([None, float("nan")]) if dtype == "double" else None
                    )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), table_path(folder, table)
        )
    return str(folder)
