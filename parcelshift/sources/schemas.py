"""Schema definitions and schema enforcement for the source tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nanvl, raise_error, when

from parcelshift.functions.dates import to_utc_timestamp_ntz

_PACKAGE_DIMENSION_FIELDS = {
    "package_length": "double",
    "package_width": "double",
    "package_height": "double",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "locations": {
        "location_key": "bigint",
        "location_code": "string",
        "fulfillment_active": "boolean",
        "location_warehouse_type": "int",
        "location_active_warehouse": "int",
        "product_company_description": "string",
    },
    "products": {
        "product_part_number": "bigint",
        "product_length": "double",
        "product_width": "double",
        "product_height": "double",
        "product_name": "string",
    },
    "order_items": {
        "order_id": "bigint",
        "batch_id": "bigint",
        "batch_dttm": "timestamp_ntz",
        "itemtype": "string",
        "partnumber": "bigint",
        "zipcode": "string",
    },
    "shipment_lines": {
        "shipment_tracking_number": "string",
        "order_id": "bigint",
        "product_part_number": "bigint",
        "shipment_quantity": "bigint",
        "shipment_planned_weight": "double",
        "shipment_shipped_dttm": "timestamp_ntz",
        "order_placed_dttm": "timestamp_ntz",
        "actual_transit_days": "int",
        "ffmcenter_name": "string",
        "carrier_code": "string",
        "cartonization_flag": "boolean",
        "product_company_description": "string",
    },
    "fedex_invoices": {
        "shipment_tracking_number": "string",
        "order_placed_dttm": "timestamp_ntz",
        "bill_to_account": "string",
        "freight_amt": "double",
        "fuel_surcharge_amount": "double",
        "residential_delivery_amount": "double",
        "additional_handling_amount": "double",
        "earned_discount": "double",
        "performance_pricing_discount": "double",
        "miscellaneous_service_charge1_code_key": "int",
        "miscellaneous1_amount": "double",
        "bill_weight": "double",
        "original_weight": "double",
        **_PACKAGE_DIMENSION_FIELDS,
        "invoice_note": "string",
    },
    "ontrac_invoices": {
        "shipment_tracking_number": "string",
        "invoice_date": "date",
        "ground_service_charge_cost": "double",
        "fuel_surcharge": "double",
        "residential_fee": "double",
        "heavy_weight_service_charge_cost": "double",
        "oversize_fee": "double",
        "weight": "double",
        **_PACKAGE_DIMENSION_FIELDS,
    },
    "usps_invoices": {
        "shipment_tracking_number": "string",
        "amount": "double",
        "weight": "double",
    },
    "predicted_costs": {
        "tracking_number": "string",
        "fc": "string",
        "carrier": "string",
        "segment": "string",
        "ship_date": "date",
        "base_rate": "double",
        "fuel": "double",
        "resi_amount": "double",
        "handling_weight_amt": "double",
        "oversize_amount": "double",
        "bill_weight_oversize_included": "double",
        "actual_weight": "double",
        "dim_weight": "double",
        "ship_zone": "int",
        **_PACKAGE_DIMENSION_FIELDS,
        "oversize_flag": "int",
        "add_handling_flag": "int",
    },
    "routes": {
        "route_date": "date",
        "zip5": "string",
        "fcname": "string",
        "ship_zone": "int",
        "itemtype": "string",
        "state_code": "string",
    },
    "assortment": {
        "inv_date": "date",
        "location_code": "string",
        "product_part_number": "bigint",
        "discontinued": "boolean",
    },
    "batch_inventory": {
        "batch_id": "bigint",
        "fc_name": "string",
        "partnumber": "bigint",
        "quantity_available": "bigint",
    },
    "change_events": {
        "event_name": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    "inspections": {
        "inspection_id": "bigint",
        "tracking_number": "string",
        "order_id": "bigint",
        "measured_cost": "double",
        "estimated_cost": "double",
        "measured_weight": "double",
        "units": "bigint",
    },
}

# The inspections table is only required for studies that use an inspector cost basis.
REQUIRED_TABLES = tuple(table for table in SCHEMAS if table != "inspections")


class SchemaError(ValueError):
    """Raised when a required column is missing or cannot be cast to its declared type."""


def schema_ddl(table: str) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns, cast them to their declared types and replace NaN with null.

    A missing column or an unsupported cast raises immediately. An individual value that cannot be cast fails
    the job that reads it. Both errors include the table and column name.
    """
    expected_types = SCHEMAS[table]
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    missing_columns = [name for name in expected_types if name not in actual_types]
    if missing_columns:
        raise SchemaError(f"table {table} lacks column {', '.join(missing_columns)}")
    casts = {
        name: _cast_or_raise(df, table, name, actual_types[name])
        for name, dtype in expected_types.items()
        if actual_types[name] != dtype
    }
    typed_df = df.withColumns(casts) if casts else df
    return typed_df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
            for name, dtype in expected_types.items()
        )
    )


def _cast_or_raise(df: DataFrame, table: str, name: str, actual_type: str) -> Column:
    expected_type = SCHEMAS[table][name]
    if (actual_type, expected_type) == ("timestamp", "timestamp_ntz"):
        return to_utc_timestamp_ntz(name)
    message = f"column {name} of table {table} cannot be cast from {actual_type} to {expected_type}"
    value = nanvl(name, lit(None)) if actual_type in ("float", "double") else col(name)
    cast_value = value.try_cast(expected_type)
    try:
        df.select(cast_value)
    except AnalysisException as error:
        raise SchemaError(message) from error
    return when(
        value.isNotNull() & cast_value.isNull(), raise_error(message)
    ).otherwise(cast_value)
