"""Jobs that expose each step of the cost calculation, from sites and batches to reconciled packages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from parcelshift.functions.carriers import ground_mode
from parcelshift.functions.columns import alias_columns
from parcelshift.jobs.study_folder import StudyFolder
from parcelshift.plans import charges, sites
from parcelshift.plans.charges import COMPONENTS, WEIGHTS
from parcelshift.plans.packages import join_predictions
from parcelshift.plans.study_plan import StudyPlan
from parcelshift.sample import SAMPLE_STUDY
from parcelshift.settings import Study
from parcelshift.sources.paths import save_parquet
from parcelshift.sources.scratch import materialize
from parcelshift.sources.tables import Data, Sources

log = logging.getLogger(__name__)

PACKAGE_COLUMNS = """
    period tracking_number order_id site carrier_code planned_weight item_count batch_id batch_date
    """.split()
PREDICTION_COLUMNS = """
    period tracking_number order_id carrier_pred cost_pred vcpu_pred units_pred
    ship_weight_pred actual_weight_pred dim_weight_pred ship_zone_pred ship_volume oversize_flag handling_flag
    """.split()
RECONCILED_COLUMNS = """
    invoiced null_invoice carrier cost vcpu units ship_weight actual_weight dim_weight ship_zone
    """.split()


def eligible_sites(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """List the site records whose shipments, routes and inventory are in scope for the study."""
    return sites.eligible_sites(Sources.of(spark, data)["locations"], study.scope)


def latest_batch(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Return each order's latest routing batch per period, which determines the order's date and treatment arm."""
    return StudyPlan.of(spark, data, study).latest_batch


def shipment_volumes(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """List in-scope shipment lines across all dates, with their site and product volume."""
    details = StudyPlan.of(spark, data, study).shipment_details
    return details.select(
        "tracking_number",
        "order_id",
        "site",
        "product_part_number",
        "shipment_quantity",
        "line_volume",
    )


def shipped_packages(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Aggregate shipment lines to package level for the orders routed in each period."""
    plan = StudyPlan.of(spark, data, study)
    return plan.with_batch(plan.packages).select(*PACKAGE_COLUMNS)


def fedex_charges(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Compute the net charge of each FedEx invoice line billed to the retailer's own accounts."""
    return charges.compute_fedex_charges(
        Sources.of(spark, data)["fedex_invoices"], study
    )


def carrier_charges(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Union the invoice lines of the three carriers under a common schema."""
    return StudyPlan.of(spark, data, study).carrier_charges


def predicted_charges(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Normalize the rating system's cost predictions to the invoice schema."""
    return StudyPlan.of(spark, data, study).predicted_charges


def best_invoices(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Select each package's largest invoice line from its own carrier, to avoid double-counting rebills."""
    plan = StudyPlan.of(spark, data, study)
    return plan.with_batch(plan.invoiced_packages.filter("invoice IS NOT NULL")).select(
        "period",
        "tracking_number",
        "site",
        *alias_columns(carrier="shipper", ground_mode=ground_mode("carrier_code")),
        *(f"invoice.{name}" for name in (*COMPONENTS, "cost", *WEIGHTS)),
    )


def package_predictions(
    spark: SparkSession,
    data: Data,
    study: Study = SAMPLE_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Join predicted cost, weights and variable cost to each package, producing one row per prediction.

    Packages with multiple predictions are counted more than once in their order's cost, so they trigger a warning
    and are saved to the study's ``repeated_predictions`` report.
    """
    plan = StudyPlan.of(spark, data, study)
    predictions = join_predictions(plan.with_batch(plan.packages), plan.predictions)
    predictions = materialize(predictions.select(*PREDICTION_COLUMNS))
    counts = predictions.groupBy("period", "tracking_number").agg(
        count("*").alias("n_predictions")
    )
    with StudyFolder(spark, study, output).new_results(
        "repeated_predictions"
    ) as report_path:
        n_duplicates = save_parquet(
            counts.filter("n_predictions > 1"), report_path
        ).count()
    if n_duplicates:
        log.warning(
            "%d packages have more than one prediction; they are listed in %s",
            n_duplicates,
            report_path,
        )
    return predictions


def package_costs(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Reconcile each package's invoice with its prediction. These rows sum to the order costs."""
    return StudyPlan.of(spark, data, study).package_costs.select(
        *PREDICTION_COLUMNS, *RECONCILED_COLUMNS, *COMPONENTS
    )
