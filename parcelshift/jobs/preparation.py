"""Jobs that prepare the model table and profile its inputs."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from parcelshift.jobs.study_folder import StudyFolder
from parcelshift.operators.profiles import describe, profile_nulls
from parcelshift.plans import analysis
from parcelshift.plans import model_table as cleaning
from parcelshift.plans.model_table import ANALYSIS_COLUMNS, ModelPlan
from parcelshift.plans.study_plan import StudyPlan
from parcelshift.sample import SAMPLE_STUDY
from parcelshift.settings import Outcomes, Study, require_choice
from parcelshift.sources.extracts import export_csv
from parcelshift.sources.paths import SharedPath
from parcelshift.sources.scratch import materialize
from parcelshift.sources.tables import Data, Sources

log = logging.getLogger(__name__)

PREDICTED_COST_STUDY = replace(SAMPLE_STUDY, outcomes=Outcomes(basis="predicted"))
INSPECTED_COST_STUDY = replace(SAMPLE_STUDY, outcomes=Outcomes(basis="inspector"))
LIGHT_ORDER_STUDY = replace(
    SAMPLE_STUDY, outcomes=Outcomes(row_filter="actual_weight < 67")
)


def model_plan(spark: SparkSession, data: Data, study: Study) -> ModelPlan:
    """Build the model table plan from saved facts if ``data`` includes them, otherwise from the source tables."""
    plan = StudyPlan.of(spark, data, study)
    return ModelPlan(
        plan.order_facts,
        study,
        plan.sources.saved_facts is not None,
        lambda: plan.sources["routes"],
    )


def export_model_table(plan: ModelPlan, folder: SharedPath) -> None:
    """Log order counts for the row filter and each cleaning rule, and write the model table as CSV."""
    counts = plan.cleaning_counts()
    if row_filter := plan.study.outcomes.row_filter:
        log.info(
            "the filter %s keeps %d of %d orders",
            row_filter,
            sum(counts.values()),
            plan.facts.count(),
        )
    log.info("orders by cleaning rule: %s", counts)
    export_csv(plan.table.selectExpr(*plan.columns), folder)


def labelled_orders(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Return every order with its cost outcomes, treatment arm, flags and daily volume, before cleaning."""
    return model_plan(spark, data, study).labelled.selectExpr(*ANALYSIS_COLUMNS)


def model_table(
    spark: SparkSession,
    data: Data,
    study: Study = SAMPLE_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Clean the labelled orders, add packaging, scale the covariates and export the result as CSV."""
    plan = model_plan(spark, data, study)
    if study.outcomes.row_filter and not plan.saved:
        plan = model_plan(
            spark, Sources.of(spark, data).with_facts(materialize(plan.facts)), study
        )
    with StudyFolder(spark, study, output).new_results("model_table") as folder:
        export_model_table(plan, folder)
    return plan.table.selectExpr(*plan.columns)


def predicted_basis_model_table(
    spark: SparkSession,
    data: Data,
    study: Study = PREDICTED_COST_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Build the model table from predicted costs, for preliminary analysis before invoices arrive."""
    require_choice("this job's cost basis", study.outcomes.basis, ["predicted"])
    return model_table(spark, data, study, output)


def inspector_basis_model_table(
    spark: SparkSession,
    data: Data,
    study: Study = INSPECTED_COST_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Build the model table from a shipment inspection system's costs. ``data`` must include ``inspections``."""
    require_choice(
        "this job's cost basis",
        study.outcomes.basis,
        ["inspector", "inspector_estimate"],
    )
    return model_table(spark, data, study, output)


def filtered_model_table(
    spark: SparkSession,
    data: Data,
    study: Study = LIGHT_ORDER_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Build the model table for only the orders the treatment can affect, by default those under 67 pounds."""
    if not study.outcomes.row_filter:
        raise ValueError("this job needs a study with a row_filter")
    return model_table(spark, data, study, output)


def quality_report(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Count orders per treatment arm with missing invoices, missing values, suspect weights or no cost."""
    return cleaning.build_quality_report(model_plan(spark, data, study).checked)


def missing_value_profile(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Report which analysis columns contain nulls and how many orders are dropped as a result."""
    return profile_nulls(labelled_orders(spark, data, study))


def fact_distributions(
    spark: SparkSession,
    data: Data,
    study: Study = SAMPLE_STUDY,
    columns: tuple[str, ...] = ("percent_inv_lzfc", "tcpo", "tcpp"),
) -> DataFrame:
    """Summarize inventory coverage and total costs over all order facts, with exact quartiles."""
    return describe(StudyPlan.of(spark, data, study).order_facts, columns)


def treatment_calendar(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Report each date's treatment arm, volume and mean costs, to validate the periods and the cutover."""
    return analysis.build_treatment_calendar(model_plan(spark, data, study).unscaled)
