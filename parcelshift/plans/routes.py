"""Shipping zones between sites and destinations, and destination state and region lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    sort_array,
    struct,
)

from parcelshift.functions.columns import alias_columns
from parcelshift.functions.geography import region
from parcelshift.operators.joins import lookup_join
from parcelshift.plans.keys import DESTINATION_KEY
from parcelshift.plans.sites import SiteNetwork
from parcelshift.settings import Scope


def filter_eligible_routes(
    routes: DataFrame, sites: SiteNetwork, scope: Scope
) -> DataFrame:
    """Return routes from eligible sites for the study's item type, including those with a null zone."""
    item_type_routes = routes.filter(col("itemtype") == scope.route_item_type)
    return sites.keep_eligible(item_type_routes, "fcname").select(
        "route_date", col("zip5").alias("zipcode"), "site", "ship_zone"
    )


def get_min_zone_per_site(routes: DataFrame) -> DataFrame:
    """Return the minimum shipping zone per date, ZIP and site."""
    return (
        routes.filter("ship_zone IS NOT NULL")
        .groupBy("route_date", "zipcode", "site")
        .agg(F.min("ship_zone").alias("ship_zone"))
    )


def with_lowest_zone(site_zones: DataFrame) -> DataFrame:
    """Add the minimum zone for each row's date and ZIP, and the number of sites in that zone."""
    destination_window = Window.partitionBy("zipcode", "route_date")
    return site_zones.withColumn(
        "min_zone", F.min("ship_zone").over(destination_window)
    ).withColumn(
        "num_lz_fc",
        count_if(col("ship_zone") == col("min_zone")).over(destination_window),
    )


def zone_rings(routes: DataFrame) -> DataFrame:
    """Return one row per destination and date, with ``rings``: an array of (zone, sites) in ascending zone order."""
    return (
        routes.filter("ship_zone IS NOT NULL")
        .groupBy(
            "zipcode",
            col("route_date").alias("batch_date"),
            col("ship_zone").alias("zone"),
        )
        .agg(collect_set("site").alias("sites"))
        .groupBy(*DESTINATION_KEY)
        .agg(sort_array(collect_list(struct("zone", "sites"))).alias("rings"))
    )


def route_features(rings: DataFrame) -> DataFrame:
    """Return the minimum zone per destination and date, and the number of sites in that zone."""
    return rings.select(
        *DESTINATION_KEY,
        *alias_columns(
            min_zone="rings[0].zone", num_lz_fc="bigint(size(rings[0].sites))"
        ),
    )


def with_region(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``state_code``, looked up by ZIP in the routes table, and that state's ``region``."""
    zip_states = routes.groupBy(col("zip5").alias("zipcode")).agg(
        F.min("state_code").alias("state_code")
    )
    return lookup_join(
        df, zip_states.withColumn("region", region("state_code")), ["zipcode"]
    )
