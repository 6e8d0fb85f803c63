"""Order facts: order costs enriched with route, assortment and inventory features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, desc, least, max_by, when

from parcelshift.functions.columns import classify, indicator, alias_columns
from parcelshift.operators.joins import lookup_join
from parcelshift.operators.rows import keep_first
from parcelshift.plans.keys import DESTINATION_KEY, ORDER_KEY
from parcelshift.settings import Period, Study


def order_facts(
    costs: DataFrame, route_features: DataFrame, supply_features: DataFrame
) -> DataFrame:
    """Left join network features to order costs. No order is dropped or duplicated; unmatched features are null."""
    costs_with_supply = costs.join(supply_features.hint("merge"), ORDER_KEY, "left")
    return lookup_join(costs_with_supply, route_features, DESTINATION_KEY).select(
        *costs.columns,
        "min_zone",
        "num_lz_fc",
        "assortment.*",
        "inventory.*",
        indicator(col("inventory.units_in_order") == 1).alias("singles"),
    )


def get_study_weeks(study: Study) -> list[Period]:
    """Return the weeks of both periods, clipped to each period's end so control never overlaps treatment."""
    return [week for period in study.periods for week in period.weeks(clip=True)]


def label_weeks(df: DataFrame, study: Study) -> DataFrame:
    """Map weekly ``period`` labels back to their study period and add ``week_start`` and ``week_end``."""
    week_start = col("period").cast("date")
    period = classify(
        "period",
        {
            period.name: [week.name for week in period.weeks()]
            for period in study.periods
        },
    )
    period_end = when(period == study.control.name, study.control.end).otherwise(
        study.treatment.end
    )
    return df.select(
        *alias_columns(
            period=period,
            week_start=week_start,
            week_end=least(date_add(week_start, 7), period_end),
        ),
        *(name for name in df.columns if name != "period"),
    )


def get_latest_week_costs(weekly_costs: DataFrame) -> DataFrame:
    """Return the latest weekly cost row for each order and period."""
    return keep_first(weekly_costs, ORDER_KEY, [desc("week_start")])


def get_latest_week_supply(weekly_supply: DataFrame) -> DataFrame:
    """Return the latest non-null weekly value of each feature group for each order and period."""

    def get_latest_non_null(column: str) -> Column:
        return max_by(column, when(col(column).isNotNull(), col("week_start"))).alias(
            column
        )

    return weekly_supply.groupBy(*ORDER_KEY).agg(
        get_latest_non_null("assortment"), get_latest_non_null("inventory")
    )


def with_inspections(
    facts: DataFrame, packages: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Add per-order measurements and cost estimates from the shipment inspection system.

    Only the latest inspection per package is used. The order ID comes from ``packages``, because the one recorded at
    inspection may be wrong. Per-package costs divide by the inspected package count, and totals include variable cost.
    """
    valid_inspections = inspections.filter("tracking_number IS NOT NULL")
    latest_inspections = keep_first(
        valid_inspections, ["tracking_number"], [desc("inspection_id")]
    )
    inspected_packages = packages.select(*ORDER_KEY, "tracking_number").join(
        latest_inspections.drop("order_id"), "tracking_number"
    )
    order_totals = inspected_packages.groupBy(*ORDER_KEY).agg(
        *alias_columns(
            cpo_shipment_inspector=F.sum("measured_cost"),
            cpo_est_shipment_inspector=F.sum("estimated_cost"),
            ship_weight_si=F.sum("measured_weight"),
            upo_si=F.sum("units"),
            num_shipments_si=count("*"),
        )
    )
    derived_cols = {}
    for suffix in ("shipment_inspector", "est_shipment_inspector"):
        derived_cols[f"cpp_{suffix}"] = f"try_divide(cpo_{suffix}, num_shipments_si)"
        derived_cols[f"tcpo_{suffix}"] = f"cpo_{suffix} + vcpo"
        derived_cols[f"tcpp_{suffix}"] = (
            f"try_divide(cpo_{suffix} + vcpo, num_shipments_si)"
        )
    return facts.join(order_totals, ORDER_KEY, "left").select(
        *facts.columns,
        *order_totals.columns[len(ORDER_KEY) :],
        *alias_columns(**derived_cols),
    )
