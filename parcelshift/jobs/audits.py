"""Data quality jobs that check whether the source data is suitable for a study."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, when

from parcelshift.functions.amounts import cents
from parcelshift.functions.carriers import SERVICES
from parcelshift.functions.columns import alias_columns
from parcelshift.functions.dates import local_date
from parcelshift.functions.text import trim_whitespace
from parcelshift.operators.joins import lookup_join, semi_join
from parcelshift.operators.profiles import profile_data_quality
from parcelshift.operators.rows import stack
from parcelshift.plans.keys import ORDER_KEY, PACKAGE_KEY
from parcelshift.plans.model_table import ModelPlan
from parcelshift.plans.study_plan import StudyPlan
from parcelshift.sample import SAMPLE_STUDY
from parcelshift.settings import Study
from parcelshift.sources.schemas import REQUIRED_TABLES
from parcelshift.sources.scratch import materialize
from parcelshift.sources.tables import Data, Sources


def validate_sources(
    spark: SparkSession, data: Data, tables: Sequence[str] = REQUIRED_TABLES
) -> DataFrame:
    """Validate each source against its declared schema, then count missing and whitespace-padded values per column."""
    sources = Sources.of(spark, data)
    sources.open(*tables)
    return stack(
        *(
            profile_data_quality(sources[table]).select(
                lit(table).alias("table_name"), "*"
            )
            for table in tables
        )
    )


def invoice_coverage(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Count packages that are invoiced, predicted, or dropped due to a missing prediction, by day and carrier."""
    plan = StudyPlan.of(spark, data, study)
    predicted_keys = (
        plan.predictions.select(*PACKAGE_KEY)
        .distinct()
        .withColumn("predicted", lit(True))
    )
    return (
        plan.with_batch(
            plan.invoiced_packages.join(
                predicted_keys.hint("merge"), PACKAGE_KEY, "left"
            )
        )
        .groupBy("period", "batch_date", col("shipper").alias("carrier"))
        .agg(
            *alias_columns(
                n_packages="count(*)",
                n_invoiced="count(invoice.cost)",
                n_predicted="count(predicted)",
                n_lost="count_if(invoice.cost IS NOT NULL AND predicted IS NULL)",
                invoiced_share="count(invoice.cost) / count(*)",
            )
        )
    )


def prediction_accuracy(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Compare predicted and invoiced package costs by carrier and zone to validate the predicted cost basis."""
    has_cost_variance = F.min(cents("cost")) < F.max(cents("cost"))
    return (
        StudyPlan.of(spark, data, study)
        .package_costs.withColumn("error", expr("cost_pred - cost"))
        .filter("error IS NOT NULL")
        .groupBy("period", "carrier", "ship_zone")
        .agg(
            *alias_columns(
                n_rows="count(*)",
                mean_cost="avg(cost)",
                bias="avg(error)",
                mae="avg(abs(error))",
                mse="avg(error * error)",
                r2=when(
                    has_cost_variance, expr("1 - avg(error * error) / var_pop(cost)")
                ),
            )
        )
    )


def repeated_invoice_audit(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Find tracking numbers billed more than once and the excess over their largest charge, which studies ignore."""
    return (
        StudyPlan.of(spark, data, study)
        .carrier_charges.filter("tracking_number IS NOT NULL AND cost IS NOT NULL")
        .withColumn("cents", cents("cost").cast("long"))
        .groupBy("tracking_number")
        .agg(
            *alias_columns(
                n_lines="count(*)",
                n_carriers=" + ".join(
                    f"max(bigint(carrier = '{carrier}'))" for carrier in SERVICES
                ),
                n_amounts="count(DISTINCT cents)",
                total_cost="sum(cents) / 100",
                max_cost="max(cents) / 100",
                extra_cost="(sum(cents) - max(cents)) / 100",
            )
        )
        .filter("n_lines > 1")
    )


def recurring_unshipped_orders(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Find orders that are routed in multiple batches but never assigned a tracking number.

    A cheap first pass identifies these few orders, so the distinct counts run only on their rows.
    """
    sources = Sources.of(spark, data)
    items = sources["order_items"]
    shipped = (
        sources["shipment_lines"]
        .filter("shipment_tracking_number IS NOT NULL")
        .select("order_id")
        .distinct()
    )
    recurring = (
        items.groupBy("order_id")
        .agg(expr("min(batch_id) < max(batch_id) AS recurs"))
        .filter("recurs")
    )
    unshipped = recurring.join(
        shipped.withColumn("shipped", lit(True)), "order_id", "left"
    ).filter("shipped IS NULL")
    return (
        semi_join(items, materialize(unshipped.select("order_id")), ["order_id"])
        .groupBy("order_id")
        .agg(
            *alias_columns(
                n_batches="count(DISTINCT batch_id)",
                n_products="count(DISTINCT partnumber)",
                n_days=count_distinct(local_date("batch_dttm", study.clock.zone)),
                first_batch_dttm="min(batch_dttm)",
                last_batch_dttm="max(batch_dttm)",
            )
        )
    )


def order_attrition(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Count daily routed orders remaining at each step up to the model table. Uneven attrition can bias a study."""
    plan = StudyPlan.of(spark, data, study)
    shipped = (
        plan.packages.select(*ORDER_KEY).distinct().withColumn("shipped", lit(True))
    )
    costed = ModelPlan(plan.order_facts, study).checked.select(
        *ORDER_KEY, "num_shipments_order", "dropped_by"
    )
    is_costed = "num_shipments_order IS NOT NULL"
    return (
        plan.latest_batch.join(shipped.hint("merge"), ORDER_KEY, "left")
        .join(costed, ORDER_KEY, "left")
        .groupBy("period", "batch_date")
        .agg(
            *alias_columns(
                n_routed="count(*)",
                n_shipped="count(shipped)",
                n_costed=f"count_if({is_costed})",
                n_invoiced="count_if(num_shipments_order > 0)",
                n_complete=f"count_if({is_costed} AND dropped_by IS DISTINCT FROM 'incomplete')",
                n_modelled=f"count_if({is_costed} AND dropped_by IS NULL)",
            )
        )
        .withColumn("kept_share", expr("n_modelled / n_routed"))
    )


def order_shipping_context(spark: SparkSession, data: Data) -> DataFrame:
    """Enrich each package with its order's earliest placement time, latest ship date, and package and site counts."""
    shipment_lines = (
        Sources.of(spark, data)["shipment_lines"]
        .withColumnRenamed("shipment_tracking_number", "tracking_number")
        .filter("tracking_number IS NOT NULL")
    )
    packages = shipment_lines.groupBy("order_id", "tracking_number").agg(
        *alias_columns(
            item_count="sum(shipment_quantity)",
            ship_date="date(max(shipment_shipped_dttm))",
        )
    )
    orders = shipment_lines.groupBy("order_id").agg(
        *alias_columns(
            max_ship_date="date(max(shipment_shipped_dttm))",
            first_placed_dttm="min(order_placed_dttm)",
            n_packages="count(DISTINCT tracking_number)",
            n_sites=count_distinct(trim_whitespace("ffmcenter_name")),
        )
    )
    return lookup_join(packages, orders, ["order_id"])


def package_fill_rates(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Compute each package's ratio of product volume to box volume, since carriers also bill for empty space."""
    plan = StudyPlan.of(spark, data, study)
    product_volumes = plan.shipment_details.groupBy("tracking_number").agg(
        *alias_columns(
            n_lines="count(*)",
            n_unmeasured="count_if(line_volume IS NULL)",
            product_volume="sum(line_volume)",
        )
    )
    box_volumes = plan.predicted_charges.groupBy("tracking_number").agg(
        F.max("ship_volume").alias("ship_volume")
    )
    return product_volumes.join(
        box_volumes.hint("merge"), "tracking_number", "left"
    ).withColumn(
        "fill_rate",
        expr(
            "if(n_unmeasured = 0 AND ship_volume > 0, product_volume / ship_volume, NULL)"
        ),
    )
