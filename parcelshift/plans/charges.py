"""Normalize invoice lines and cost predictions to a common schema.

These transformations are stateless, so they also work on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from parcelshift.functions.amounts import (
    cents,
    dim_weight,
    sum_of_fees,
    total_charge,
    volume,
)
from parcelshift.functions.carriers import ALL_SERVICES, carrier_family
from parcelshift.functions.columns import alias_columns
from parcelshift.functions.text import trim_whitespace
from parcelshift.operators.rows import filter_by_value_lists, stack
from parcelshift.settings import Scope, Study
from parcelshift.sources.tables import Sources

COMPONENTS = ("base_cost", "fuel_surch", "residential_surch", "handling_surch")
RANKED_AMOUNTS = ("rank_amount", "cost", *COMPONENTS)
WEIGHTS = ("bill_weight", "actual_weight", "dim_weight")


def _box_volume() -> Column:
    return volume("package_length", "package_width", "package_height")


def compute_fedex_charges(invoices: DataFrame, study: Study) -> DataFrame:
    """Compute net FedEx charges for the retailer's own accounts.

    Discounts are stored as negative amounts, so they are added. An oversize code with no amount yields a null
    cost. ``rank_amount``, used to select a package's primary invoice line, excludes discounts and oversize fees.
    """
    rules = study.cost_rules
    is_oversize = col("miscellaneous_service_charge1_code_key") == rules.oversize_code
    oversize_fee = when(is_oversize, col("miscellaneous1_amount")).otherwise(0.0)
    fee_cols = (
        "fuel_surcharge_amount",
        "residential_delivery_amount",
        "additional_handling_amount",
    )
    return filter_by_value_lists(
        invoices, deny={"bill_to_account": study.scope.foreign_accounts}
    ).select(
        *alias_columns(
            tracking_number="shipment_tracking_number",
            charge_date=col("order_placed_dttm").cast("date"),
            base_cost="freight_amt",
            fuel_surch="fuel_surcharge_amount",
            residential_surch="residential_delivery_amount",
            handling_surch=col("additional_handling_amount") + oversize_fee,
            cost=total_charge(
                "freight_amt",
                *fee_cols,
                "earned_discount",
                "performance_pricing_discount",
            )
            + oversize_fee,
            rank_amount=sum_of_fees("freight_amt", *fee_cols),
            bill_weight="bill_weight",
            actual_weight="original_weight",
            dim_weight=dim_weight(_box_volume(), rules.fedex_dim_divisor),
        )
    )


def compute_ontrac_charges(invoices: DataFrame, study: Study) -> DataFrame:
    """Compute OnTrac charges. Heavy-weight and oversize fees count as handling, and actual weight is not measured."""
    handling_cols = ("heavy_weight_service_charge_cost", "oversize_fee")
    amount_cols = (
        "ground_service_charge_cost",
        "fuel_surcharge",
        "residential_fee",
        *handling_cols,
    )
    return invoices.select(
        *alias_columns(
            tracking_number="shipment_tracking_number",
            charge_date="invoice_date",
            base_cost="ground_service_charge_cost",
            fuel_surch="fuel_surcharge",
            residential_surch="residential_fee",
            handling_surch=sum_of_fees(*handling_cols),
            cost=total_charge(*amount_cols),
            rank_amount=sum_of_fees(*amount_cols),
            bill_weight="weight",
            actual_weight=lit(0.0),
            dim_weight=dim_weight(_box_volume(), study.cost_rules.ontrac_dim_divisor),
        )
    )


def compute_usps_charges(invoices: DataFrame) -> DataFrame:
    """Compute USPS charges, which have a single flat amount and no charge date."""
    zero = lit(0.0)
    return invoices.select(
        *alias_columns(
            tracking_number="shipment_tracking_number",
            charge_date=lit(None).cast("date"),
            base_cost="amount",
            fuel_surch=zero,
            residential_surch=zero,
            handling_surch=zero,
            cost="amount",
            rank_amount="amount",
            bill_weight="weight",
            actual_weight=zero,
            dim_weight=zero,
        )
    )


def carrier_charges(sources: Sources, study: Study) -> DataFrame:
    """Union the invoice lines of all three carriers without deduplicating."""
    charges_by_carrier = {
        "fedex": compute_fedex_charges(sources["fedex_invoices"], study),
        "ontrac": compute_ontrac_charges(sources["ontrac_invoices"], study),
        "usps": compute_usps_charges(sources["usps_invoices"]),
    }
    return stack(
        *(
            df.select(lit(carrier).alias("carrier"), "*")
            for carrier, df in charges_by_carrier.items()
        )
    )


def build_invoice_rank_struct(
    amount_cols: tuple[str, ...] = RANKED_AMOUNTS,
    weight_cols: tuple[str, ...] = WEIGHTS,
) -> Column:
    """Build a sortable struct whose maximum per package is the primary invoice line.

    Lines are ordered by amounts in cents, then by weights. Nulls sort lowest.
    """
    return struct(
        *(cents(name).alias(f"{name}_cents") for name in amount_cols),
        *weight_cols,
        *amount_cols,
    )


def predicted_charges(predicted_costs: DataFrame, scope: Scope) -> DataFrame:
    """Normalize cost predictions for in-scope segments and the three carriers' services without deduplicating."""
    handling_fee = sum_of_fees("handling_weight_amt", "oversize_amount")
    in_scope = filter_by_value_lists(
        predicted_costs,
        allow={"carrier": ALL_SERVICES},
        deny={"segment": scope.excluded_segments},
    )
    return in_scope.select(
        *alias_columns(
            tracking_number="tracking_number",
            ship_date="ship_date",
            site=trim_whitespace("fc"),
            carrier=carrier_family("carrier"),
            base_cost="base_rate",
            fuel_surch=sum_of_fees("fuel"),
            residential_surch=sum_of_fees("resi_amount"),
            handling_surch=handling_fee,
            cost=total_charge("base_rate", "fuel", "resi_amount", handling_fee),
            bill_weight="bill_weight_oversize_included",
            actual_weight="actual_weight",
            dim_weight="dim_weight",
            ship_zone=coalesce("ship_zone", lit(0)),
            ship_volume=_box_volume(),
            oversize_flag="oversize_flag",
            handling_flag="add_handling_flag",
        )
    )


def priced_predictions(predicted_costs: DataFrame, study: Study) -> DataFrame:
    """Return predicted charges with a non-null cost and ship date, flagged ``treated`` from the treatment start date."""
    valid_charges = predicted_charges(predicted_costs, study.scope).filter(
        "cost IS NOT NULL AND ship_date IS NOT NULL"
    )
    return valid_charges.withColumn(
        "treated", (col("ship_date") >= study.treatment.start).cast("int")
    )
