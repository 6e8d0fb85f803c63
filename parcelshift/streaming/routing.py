"""Streaming jobs on routing rows and shipment lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelshift.functions.columns import indicator, alias_columns, unpivot_rows
from parcelshift.functions.dates import business_date, local_date
from parcelshift.operators.joins import stream_lookup_join
from parcelshift.operators.rows import deduplicate_stream
from parcelshift.plans import routes
from parcelshift.plans.keys import DESTINATION_KEY
from parcelshift.plans.packages import filter_lines_in_scope
from parcelshift.plans.routing import routed_items, with_batch_time, with_treatment
from parcelshift.plans.study_plan import StudyPlan
from parcelshift.sample import SAMPLE_STUDY
from parcelshift.settings import Study
from parcelshift.sources.scratch import materialize
from parcelshift.streaming.runner import StreamRun


def stream_latest_batch(
    spark: SparkSession,
    data: str,
    study: Study = SAMPLE_STUDY,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each order's latest routing batch and treatment arm, by event time rather than arrival order."""
    run = StreamRun.of(spark, data, output, files_per_batch)
    # The minimum struct has the latest timestamp, with ties broken by highest batch ID, then lowest ZIP (nulls last).
    latest_routing_expr = """min(struct(
        TIMESTAMP_NTZ '1970-01-01 00:00:00' - batch_dttm, ~batch_id, zipcode IS NULL, zipcode, batch_id, batch_dttm))"""
    orders = (
        routed_items(run.streams["order_items"], study.scope)
        .groupBy("order_id")
        .agg(*alias_columns(routing=latest_routing_expr))
        .select("order_id", "routing.batch_id", "routing.batch_dttm", "routing.zipcode")
    )
    labelled_orders = with_treatment(
        with_batch_time(orders, study.clock), study
    ).select(
        "order_id",
        "batch_id",
        "batch_dttm",
        "batch_date",
        "batch_hour",
        "zipcode",
        "treated",
    )
    return run.upsert("latest_batch", labelled_orders, ["order_id"])


def stream_daily_order_volume(
    spark: SparkSession,
    data: str,
    study: Study = SAMPLE_STUDY,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain exact distinct counts of orders, batches and lines per business day.

    Each order, batch and line has its own state key, so a high-volume day's state is distributed across all tasks.
    """
    run = StreamRun.of(spark, data, output, files_per_batch)
    keys_by_metric = {
        "n_orders": {"order_id": "order_id", "batch_id": "0L", "partnumber": "0L"},
        "n_batches": {"order_id": "0L", "batch_id": "batch_id", "partnumber": "0L"},
        "n_lines": {
            "order_id": "order_id",
            "batch_id": "batch_id",
            "partnumber": "partnumber",
        },
    }
    business_day = business_date(
        "batch_dttm", study.clock.zone, study.clock.start_hour
    ).alias("business_date")
    treated = indicator(col("business_date") >= study.treatment.start).alias("treated")
    items = routed_items(run.streams["order_items"], study.scope)
    counts = (
        deduplicate_stream(
            items.select(business_day, unpivot_rows("counted", keys_by_metric))
        )
        .groupBy("business_date")
        .agg(
            *alias_columns(
                **{
                    metric: f"count_if(counted = '{metric}')"
                    for metric in keys_by_metric
                }
            )
        )
        .select("business_date", treated, *keys_by_metric)
    )
    return run.upsert("daily_order_volume", counts, ["business_date"])


def stream_route_enrichment(
    spark: SparkSession,
    data: str,
    study: Study = SAMPLE_STUDY,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append deduplicated order routings, enriched with the minimum zone to each ZIP and partitioned by batch date."""
    run = StreamRun.of(spark, data, output, files_per_batch)
    plan = StudyPlan(run.tables, study)
    min_zones = materialize(routes.route_features(routes.zone_rings(plan.routes)))
    routings = deduplicate_stream(
        routed_items(run.streams["order_items"], study.scope)
        .filter("zipcode IS NOT NULL")
        .select(
            "order_id",
            "batch_id",
            local_date("batch_dttm", study.clock.zone).alias("batch_date"),
            "zipcode",
        )
    )
    enriched = stream_lookup_join(
        routings, min_zones, DESTINATION_KEY, spread_by="order_id"
    )
    return run.append(
        "routings",
        enriched.select(*routings.columns, "min_zone", "num_lz_fc"),
        by="batch_date",
    )


def stream_package_totals(
    spark: SparkSession,
    data: str,
    study: Study = SAMPLE_STUDY,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate shipment lines for known products and eligible sites into package totals, including all late data."""
    run = StreamRun.of(spark, data, output, files_per_batch)
    lines = filter_lines_in_scope(
        run.streams["shipment_lines"], StudyPlan(run.tables, study).sites, study.scope
    )
    products = run.tables["products"].select("product_part_number")
    packages = (
        stream_lookup_join(
            lines, products, products.columns, spread_by="tracking_number", how="inner"
        )
        .groupBy("tracking_number")
        .agg(
            *alias_columns(
                order_id="min(order_id)",
                n_lines="count(*)",
                item_count="sum(shipment_quantity)",
                shipped_dttm="max(shipment_shipped_dttm)",
            )
        )
    )
    return run.upsert("package_totals", packages, ["tracking_number"])
