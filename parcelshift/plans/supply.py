"""Assortment and inventory features that measure how well the sites near a customer could have fulfilled an order.

Each snapshot is aggregated to one row per product, with the set of sites that carry it, before it is joined to order
lines. This avoids join fan-out, and sites without any products add no overhead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnotnull, lit, struct, when

from parcelshift.functions.columns import alias_columns
from parcelshift.operators.joins import lookup_join
from parcelshift.plans.keys import DESTINATION_KEY, ORDER_KEY, ORDER_PRODUCT_KEY
from parcelshift.plans.sites import SiteNetwork

# Each order's products are salted into this many buckets (the ``share`` column) and pre-aggregated to limit skew.
_NUM_SALT_BUCKETS = 64


def collect_listing_sites(assortment: DataFrame, sites: SiteNetwork) -> DataFrame:
    """Collect the set of sites that list each product on each date."""
    return (
        sites.keep_eligible(assortment.filter(~col("discontinued")), "location_code")
        .groupBy(
            *alias_columns(partnumber="product_part_number", batch_date="inv_date")
        )
        .agg(collect_set("site").alias("listed_at"))
    )


def collect_in_stock_sites(inventory: DataFrame, sites: SiteNetwork) -> DataFrame:
    """Collect the set of sites that have each product in stock, per batch. Ordered quantities are ignored."""
    return (
        _filter_in_stock(inventory, sites)
        .groupBy("partnumber", "batch_id")
        .agg(collect_set("site").alias("stocked_at"))
    )


def _filter_in_stock(inventory: DataFrame, sites: SiteNetwork) -> DataFrame:
    return sites.keep_eligible(inventory.filter("quantity_available > 0"), "fc_name")


def product_supply(
    order_lines: DataFrame,
    zone_rings: DataFrame,
    listings: DataFrame | None = None,
    stock: DataFrame | None = None,
) -> DataFrame:
    """Return product availability, with one row per period, order and product.

    ``min_zone`` is the destination's lowest zone and ``listed_near`` is the set of sites in that zone that list the
    product. ``stocked`` indicates whether any site had it in stock, ``stock_zone`` is the lowest zone with stock and
    ``stocked_near`` is the set of in-stock sites in that zone. An omitted snapshot is treated as empty.
    A product routed twice at the same timestamp has two lines; the one with stock in the lower zone is used.
    """
    null_sites = lit(None).cast("array<string>")
    for snapshot, join_key, column in (
        (stock, "batch_id", "stocked_at"),
        (listings, "batch_date", "listed_at"),
    ):
        order_lines = (
            order_lines.withColumn(column, null_sites)
            if snapshot is None
            else lookup_join(order_lines, snapshot, [join_key, "partnumber"])
        )

    line_stock_expr = (
        "struct(ring.zone, array_intersect(ring.sites, stocked_at) AS sites)"
    )
    return (
        lookup_join(order_lines, zone_rings, DESTINATION_KEY)
        .withColumn(
            "ring",
            expr(
                "get(filter(rings, ring -> arrays_overlap(ring.sites, stocked_at)), 0)"
            ),
        )
        .select(
            *ORDER_PRODUCT_KEY,
            "batch_date",
            *alias_columns(
                share=f"pmod(hash(partnumber), {_NUM_SALT_BUCKETS})",
                min_zone="rings[0].zone",
                listed_near="array_intersect(rings[0].sites, listed_at)",
                stocked="stocked_at IS NOT NULL",
                stock=line_stock_expr,
            ),
        )
        .repartition(*ORDER_KEY, "share")
        .groupBy(*ORDER_PRODUCT_KEY, "share", "batch_date")
        .agg(
            *alias_columns(
                min_zone="min(min_zone)",
                listed_near="array_distinct(flatten(collect_list(listed_near)))",
                stocked="bool_or(stocked)",
                stock_zone="min(stock.zone)",
                stock="collect_list(stock)",
            )
        )
        .withColumn(
            "stocked_near",
            expr(
                "array_distinct(flatten(filter(stock, s -> s.zone = stock_zone).sites))"
            ),
        )
        .drop("stock")
    )


def order_supply(products: DataFrame) -> DataFrame:
    """Aggregate product availability to one row per period and order, with two feature structs.

    ``assortment`` indicates whether the lowest-zone sites list every product in the order, individually or combined.
    It is null for an order without a route. ``inventory`` describes the lowest zone with stock, on the latest date on
    which a site with a route had any of the order's products. It is null if there is no such date.
    """
    order_window = Window.partitionBy(*ORDER_KEY)
    product_counts = _count_order_products(products).withColumns(
        {
            "units_in_order": F.sum(expr("if(kind = 'ordered', n, 0)")).over(
                order_window
            ),
            "best": F.max(
                expr("if(kind = 'stocked', struct(day, -zone, zone), NULL)")
            ).over(order_window),
        }
    )
    in_best_zone = "day = best.day AND zone = best.zone"
    orders = product_counts.groupBy(*ORDER_KEY, "units_in_order").agg(
        *alias_columns(
            routed="bool_or(routed)",
            n_listing_all="count_if(kind = 'listed' AND n = units_in_order)",
            all_listed="bool_and(all_listed)",
            best_zone="min(best.zone)",
            n_stocking_all=f"count_if({in_best_zone} AND n = units_in_order)",
            most_at_one_site=f"max(n) FILTER (WHERE {in_best_zone})",
            n_stocked="sum(n_stocked) FILTER (WHERE kind = 'ordered' AND day = best.day)",
        )
    )
    assortment_features = alias_columns(
        num_lz_fc_assort_shipcomplete="n_listing_all",
        ship_complete_assort_lzfc="int(n_listing_all > 0)",
        lz_fc_assort_all_fc="int(all_listed)",
    )
    inventory_features = alias_columns(
        min_zone_inv="best_zone",
        num_lz_fc_inv_shipcomplete="n_stocking_all",
        ship_complete_inv_lzfc="int(n_stocking_all > 0)",
        lz_fc_inv_all_fc="int(n_stocked = units_in_order)",
        percent_inv_lzfc="most_at_one_site / units_in_order",
        count_parts="n_stocked",
        units_in_order="units_in_order",
    )
    return orders.select(
        *ORDER_KEY,
        when(col("routed"), struct(*assortment_features)).alias("assortment"),
        when(isnotnull("best_zone"), struct(*inventory_features)).alias("inventory"),
    )


def _count_order_products(products: DataFrame) -> DataFrame:
    """Count each order's products: ``ordered`` by day, ``stocked`` by day, zone and site, and ``listed`` by site.

    Each salt bucket is pre-aggregated within its existing partition, so an order's row count in the final shuffle
    depends only on the days, zones and sites, not on its number of products.
    """
    sites_expr = "concat(array(NULL), stocked_near, listed_near)"
    kind_expr = "CASE WHEN nth = 0 THEN 'ordered' WHEN nth <= size(stocked_near) THEN 'stocked' ELSE 'listed' END"
    group_columns = alias_columns(
        day="if(kind = 'listed', NULL, batch_date)",
        zone="if(kind = 'stocked', stock_zone, NULL)",
    )
    return (
        products.selectExpr("*", f"posexplode({sites_expr}) AS (nth, site)")
        .withColumn("kind", expr(kind_expr))
        .groupBy(*ORDER_KEY, "share", "kind", *group_columns, "site")
        .agg(
            *alias_columns(
                n="count(*)",
                n_stocked="count_if(stocked)",
                routed="bool_or(min_zone IS NOT NULL)",
                all_listed="bool_and(size(listed_near) > 0)",
            )
        )
        .repartition(*ORDER_KEY)
        .groupBy(*ORDER_KEY, "kind", "day", "zone", "site")
        .agg(
            *alias_columns(
                n="sum(n)",
                n_stocked="sum(n_stocked)",
                routed="any(routed)",
                all_listed="every(all_listed)",
            )
        )
    )


def join_in_stock_sites(
    order_lines: DataFrame, inventory: DataFrame, zones: DataFrame, sites: SiteNetwork
) -> DataFrame:
    """Return one row per period, order, product and in-stock site, with the site's zone if it has a route.

    Quantities and zones stay nested on each order line and are only expanded into rows after the final shuffle.
    """
    stock = (
        _filter_in_stock(inventory, sites)
        .groupBy("partnumber", "batch_id")
        .agg(expr("collect_set(struct(site, quantity_available)) AS quantities"))
    )
    zones = zones.groupBy("zipcode", col("route_date").alias("batch_date")).agg(
        expr("map_from_entries(collect_list(struct(site, ship_zone))) AS zones")
    )
    return (
        lookup_join(
            lookup_join(order_lines, stock, ["batch_id", "partnumber"], "inner"),
            zones,
            DESTINATION_KEY,
        )
        .repartition(*ORDER_PRODUCT_KEY)
        .selectExpr("*", "inline(quantities)")
        .groupBy("period", "order_id", "partnumber", "site", "batch_date")
        .agg(
            *alias_columns(
                units_in_order="min(units_in_order)",
                ship_zone="min(zones[site])",
                quantity_available="max(quantity_available)",
            )
        )
    )
