"""Jobs that compute route, assortment and inventory features of the fulfillment network as of order routing time."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelshift.functions.columns import alias_columns
from parcelshift.jobs.study_folder import StudyFolder
from parcelshift.operators.joins import lookup_join
from parcelshift.plans import routes, supply
from parcelshift.plans.routing import with_product_count
from parcelshift.plans.study_plan import StudyPlan
from parcelshift.sample import SAMPLE_STUDY
from parcelshift.settings import Study
from parcelshift.sources.extracts import ExtractTable
from parcelshift.sources.scratch import materialize
from parcelshift.sources.tables import Data


def lowest_zone_routes(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Return each site's zone per day and ZIP, with the lowest zone and the number of sites in that zone."""
    return routes.with_lowest_zone(
        routes.get_min_zone_per_site(StudyPlan.of(spark, data, study).routes)
    )


def route_features(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Return the two route covariates per day and ZIP: the lowest zone and the number of sites in that zone."""
    features = routes.route_features(
        routes.zone_rings(StudyPlan.of(spark, data, study).routes)
    )
    return features.select("batch_date", "zipcode", "min_zone", "num_lz_fc")


def latest_lines(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Return the latest routing record per order and product, with the order's distinct product count."""
    lines = with_product_count(StudyPlan.of(spark, data, study).latest_lines)
    return lines.select(
        "period",
        "order_id",
        "partnumber",
        "batch_id",
        "zipcode",
        "batch_date",
        "units_in_order",
    )


def assortment_features(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Flag whether each order's lowest-zone sites list all its products, individually or combined."""
    plan = StudyPlan.of(spark, data, study)
    orders = supply.order_supply(plan.product_supply(listings=plan.listings))
    return orders.filter("assortment IS NOT NULL").select(
        "period", "order_id", "assortment.*"
    )


def assortment_gaps(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Count orders per period and product where it was unlisted, or listed but out of stock, in the lowest zone.

    Unlisted products should be listed at more sites; out-of-stock products should be replenished sooner.
    """
    plan = StudyPlan.of(spark, data, study)
    is_listed = "size(listed_near) > 0"
    return (
        plan.product_supply(plan.listings, plan.stock)
        .filter("min_zone IS NOT NULL")
        .groupBy("period", "partnumber")
        .agg(
            *alias_columns(
                n_orders="count(*)",
                n_unlisted=f"count_if(NOT {is_listed})",
                n_sold_out=f"count_if({is_listed} AND stock_zone IS DISTINCT FROM min_zone)",
                mean_listing_sites="avg(size(listed_near))",
            )
        )
    )


def stocked_sites(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """List the sites that had each ordered product in stock at routing time, with their zones to the customer."""
    plan = StudyPlan.of(spark, data, study)
    zones = routes.get_min_zone_per_site(plan.period_routes)
    return supply.join_in_stock_sites(
        with_product_count(plan.latest_lines), plan.inventory, zones, plan.sites
    )


def inventory_features(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Return each order's lowest in-stock zone and how much of the order a single site in that zone could fulfill."""
    plan = StudyPlan.of(spark, data, study)
    orders = supply.order_supply(plan.product_supply(stock=plan.stock))
    return orders.filter("inventory IS NOT NULL").select(
        "period", "order_id", "inventory.*"
    )


def stockout_zone_penalty(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Report how often, and by how much, each product's lowest in-stock zone exceeded the customer's lowest zone."""
    plan = StudyPlan.of(spark, data, study)
    return (
        plan.product_supply(stock=plan.stock)
        .filter("min_zone IS NOT NULL")
        .groupBy("period", "partnumber")
        .agg(
            *alias_columns(
                n_orders="count(*)",
                n_unstocked="count_if(stock_zone IS NULL)",
                n_farther="count_if(stock_zone > min_zone)",
                mean_extra_zones="avg(stock_zone - min_zone)",
            )
        )
    )


def study_stock_extract(
    spark: SparkSession,
    data: Data,
    study: Study = SAMPLE_STUDY,
    output: str | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Save eligible sites' inventory for the study's batches, partitioned by date, and return the extract.

    If ``days`` is given, only those partitions are extracted and overwritten.
    """
    plan = StudyPlan.of(spark, data, study)
    batches = plan.latest_lines.select("batch_date", "batch_id").distinct()
    if days is not None:
        batches = batches.filter(col("batch_date").isin(*days))
    stock = lookup_join(
        plan.sites.keep_eligible(plan.inventory, "fc_name"),
        materialize(batches),
        ["batch_id"],
        "inner",
    )
    extract = ExtractTable(
        StudyFolder(spark, study, output).path / "stock", by="batch_date"
    )
    extract.save(
        stock.select(
            "batch_date", "batch_id", "site", "partnumber", "quantity_available"
        ),
        only=days,
    )
    return extract.read()
