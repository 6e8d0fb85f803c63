"""Jobs that assign orders to folds and tune hyperparameters by cross-validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelshift.functions.columns import alias_columns
from parcelshift.functions.text import fingerprint
from parcelshift.jobs.preparation import model_plan
from parcelshift.learners.base import Learner
from parcelshift.learners.boosting import BoostedTrees
from parcelshift.operators.folds import hash_fold, with_stratified_fold
from parcelshift.operators.selection import grid_search, cross_validate_linear_fit
from parcelshift.plans.analysis import sparse_logistic
from parcelshift.plans.routing import get_latest_routing_time, with_treatment
from parcelshift.sample import SAMPLE_STUDY
from parcelshift.settings import Study
from parcelshift.sources.scratch import materialize
from parcelshift.sources.tables import Data, Sources

Grid = Mapping[str, Sequence[object]]

TREE_GRID: Grid = {"n_trees": (20, 50), "max_depth": (2, 4)}
PENALTY_GRID: Grid = {"penalty": (1.0, 10.0, 100.0)}


def order_folds(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Return each order's hash fingerprint and the cross-fitting fold derived from it."""
    n_folds = study.estimation.folds
    seed = study.estimation.seed
    orders = Sources.of(spark, data)["order_items"].select("order_id").distinct()
    return orders.select(
        "*",
        *alias_columns(
            fingerprint=fingerprint("order_id", seed),
            fold=hash_fold("order_id", n_folds, seed),
        ),
    )


def stratified_folds(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Assign all orders to folds stratified by treatment arm. An order's latest batch determines its arm."""
    orders = with_treatment(
        get_latest_routing_time(Sources.of(spark, data)["order_items"], study.clock),
        study,
    )
    return with_stratified_fold(
        orders.select("order_id", "treated"),
        "order_id",
        "treated",
        study.estimation.folds,
        study.estimation.seed,
    )


def freight_fold_metrics(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Cross-validate a linear regression of FedEx freight on billed weight, with folds grouped by package."""
    n_folds = study.estimation.folds
    seed = study.estimation.seed
    invoice_lines = (
        Sources.of(spark, data)["fedex_invoices"]
        .filter(
            "shipment_tracking_number IS NOT NULL AND freight_amt IS NOT NULL AND bill_weight IS NOT NULL"
        )
        .withColumn("fold", hash_fold("shipment_tracking_number", n_folds, seed))
    )
    return cross_validate_linear_fit(
        invoice_lines, "bill_weight", "freight_amt", n_folds
    )


def outcome_model_grid_search(
    spark: SparkSession,
    data: Data,
    study: Study = SAMPLE_STUDY,
    model: Callable[..., Learner] = BoostedTrees,
    grid: Grid = TREE_GRID,
) -> DataFrame:
    """Tune the hyperparameters of the cost-per-order model, by default its tree count and depth."""
    plan = model_plan(spark, data, study)
    return grid_search(
        plan.table, "cpo", plan.covariates, model, grid, study.estimation.folds
    ).drop("n_rows")


def propensity_grid_search(
    spark: SparkSession,
    data: Data,
    study: Study = SAMPLE_STUDY,
    model: Callable[..., Learner] = sparse_logistic,
    grid: Grid = PENALTY_GRID,
) -> DataFrame:
    """Tune the propensity model's hyperparameters, by default its penalty, using error rate on stratified folds."""
    plan = model_plan(spark, data, study)
    n_folds = study.estimation.folds
    orders = plan.table.select("order_id", "treated", *plan.covariates)
    orders = materialize(
        with_stratified_fold(
            orders, "order_id", "treated", n_folds, study.estimation.seed
        )
    )
    scores = grid_search(
        orders, "treated", plan.covariates, model, grid, n_folds, threshold=0.5
    )
    return scores.withColumnRenamed("n_rows", "n_orders").drop("n_folds", "mean_r2")
