"""Unadjusted and covariate-adjusted comparisons of the treatment and control arms of a model table.

This is a before/after design, so any other change at the cutover is attributed to the treatment.
Carrier and package counts are controlled for, although the treatment itself may have affected them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import groupby

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from parcelshift.functions.columns import alias_columns
from parcelshift.learners.base import Fit, Learner
from parcelshift.learners.boosting import BoostedTrees
from parcelshift.learners.linear import Regression
from parcelshift.learners.mllib import MllibLearner
from parcelshift.operators.comparison import ARM_SIZES, mann_whitney, mean_difference
from parcelshift.operators.crossfit import (
    clip_propensity,
    nuisance_fits,
    stratum_predictions,
)
from parcelshift.operators.effects import (
    by_metric,
    treatment_effects,
    with_effect_score,
)
from parcelshift.operators.rows import (
    create_small_dataframe,
    fill_missing_label_combinations,
)
from parcelshift.plans.model_table import METRICS, get_all_covariates, covariates
from parcelshift.settings import Estimation

DAYS_PER_YEAR = 365
EFFECT_COLUMNS = ("estimate", "std_error", "t_stat", "p_value", "ci_low", "ci_high")

# Stratify orders by single vs. multiple packages and by 15-pound weight class, with a top class of 45 and above.
STRATA = {
    "is_split": "num_shipments_order > 1",
    "weight_class": "least(floor(ship_weight / 15), 3)",
}


def compare_unadjusted_costs(
    orders: DataFrame, duration_days: float | None = None
) -> DataFrame:
    """Compare mean costs and units between arms, scaling each cost difference to daily and annual volume.

    A negative change is a saving. Daily volume is distinct orders divided by distinct calendar dates. A period from
    06:00 to 06:00 spans one extra calendar date, so pass its actual length as ``duration_days`` to correct for that.
    """
    n_days = (
        "count(DISTINCT batch_date)" if duration_days is None else float(duration_days)
    )
    means = mean_difference(
        orders,
        (*METRICS, "upo"),
        daily_orders=f"try_divide(double(count(DISTINCT order_id)), {n_days})",
        packages="avg(num_shipments_order)",
    )
    daily_change = "difference * daily_orders * CASE metric WHEN 'cpo' THEN 1 WHEN 'cpp' THEN packages END"
    return means.selectExpr(
        "metric",
        *ARM_SIZES,
        "n_treated - n_control AS n_difference",
        "mean_treated",
        "mean_control",
        "difference",
        f"{daily_change} AS daily_change",
        f"{DAYS_PER_YEAR} * {daily_change} AS annual_change",
    )


def run_rank_tests(orders: DataFrame) -> DataFrame:
    """Run a one-sided Mann-Whitney U test per cost metric of whether treated orders rank below control orders."""
    costs = orders.unpivot("treated", list(METRICS), "metric", "cost")
    results = mann_whitney(costs, "cost", by=["metric"]).drop("difference")
    return fill_missing_label_combinations(
        results, {"metric": METRICS}, zero=[*ARM_SIZES, "u"]
    )


def build_treatment_calendar(orders: DataFrame) -> DataFrame:
    """Aggregate order volume and mean costs by date and arm."""
    return orders.groupBy("batch_date", "treated").agg(
        *alias_columns(
            n_orders="count(*)",
            num_orders_day="max(num_orders_day)",
            mean_cpo="avg(cpo)",
            mean_cpp="avg(cpp)",
        )
    )


def crossfit_by_stratum(orders: DataFrame, estimation: Estimation) -> DataFrame:
    """Add out-of-fold predictions of both cost metrics and the propensity score, using stratum means."""
    predictions = stratum_predictions(
        orders.select("*", *alias_columns(**STRATA)),
        list(STRATA),
        METRICS,
        estimation.folds,
    )
    return clip_propensity(predictions, estimation.clip)


def compute_stratum_scores(
    orders: DataFrame, estimation: Estimation, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute doubly robust effect scores from stratum means, one row per order and metric."""
    return with_effect_score(
        by_metric(crossfit_by_stratum(orders, estimation), metrics)
    )


def sparse_logistic(penalty: float = 1.0) -> Regression:
    return Regression(logistic=True, l1=penalty)


def build_outcome_learner(estimation: Estimation) -> Learner:
    n_trees = estimation.outcome_trees
    max_depth = estimation.outcome_depth
    if estimation.trainer == "mllib":
        return MllibLearner(
            GBTRegressor(
                maxIter=n_trees,
                maxDepth=max_depth,
                minInstancesPerNode=3,
                seed=estimation.seed,
            )
        )
    return BoostedTrees(n_trees, max_depth)


def build_propensity_learner(estimation: Estimation) -> Learner:
    """Build the configured propensity learner.

    Boosted models use shallow trees with large leaves, because overconfident propensity scores inflate the error.
    """
    n_trees = estimation.propensity_trees
    if estimation.propensity_model == "logistic":
        return sparse_logistic()
    if estimation.trainer == "mllib":
        return MllibLearner(
            GBTClassifier(
                maxIter=n_trees,
                maxDepth=3,
                minInstancesPerNode=20,
                seed=estimation.seed,
            )
        )
    return BoostedTrees(n_trees, max_depth=3, logistic=True, min_leaf_weight=5.0)


def build_crossfit_plan(
    estimation: Estimation,
    outcome: Learner | None = None,
    propensity: Learner | None = None,
) -> list[Fit]:
    """Return the nuisance models to fit per fold, using the given learners or the configured defaults.

    Metrics share a propensity model unless their covariates differ.
    """
    learners = outcome or build_outcome_learner(
        estimation
    ), propensity or build_propensity_learner(estimation)
    arms = (0,) if estimation.estimand == "ATTE" else (0, 1)
    fits: list[Fit] = []
    for covariate_cols, group in groupby(METRICS, partial(covariates, estimation)):
        metrics = list(group)
        propensity = f"m_{metrics[0]}" if fits else "m"
        fits += nuisance_fits(
            metrics,
            covariate_cols,
            *learners,
            estimation.folds,
            arms,
            propensity=propensity,
        )
    return fits


def build_diagnostic_fit(estimation: Estimation) -> Fit:
    """Define a propensity model on all orders, used to check overlap and identify covariates that separate the arms."""
    return Fit(
        "propensity",
        build_propensity_learner(estimation),
        "treated",
        get_all_covariates(estimation),
    )


def estimate_effects(predictions: DataFrame, estimation: Estimation) -> DataFrame:
    """Estimate the configured treatment effect per cost metric from out-of-fold predictions; null if an arm is empty."""
    sample_sizes = predictions.agg(
        *alias_columns(n_orders="count(*)", n_treated=ARM_SIZES["n_treated"])
    ).first()
    clipped = clip_propensity(by_metric(predictions, METRICS), estimation.clip)
    return fill_missing_label_combinations(
        treatment_effects(clipped, [estimation.estimand]), {"metric": METRICS}
    ).select(
        "metric",
        *(
            lit(size).cast("long").alias(name)
            for name, size in sample_sizes.asDict().items()
        ),
        *EFFECT_COLUMNS,
    )


def build_clipping_report(predictions: DataFrame, clip_threshold: float) -> DataFrame:
    """Report the range of out-of-fold propensity scores and the fraction clipped in each arm."""
    return predictions.groupBy("treated").agg(
        *alias_columns(
            n_orders="count(*)",
            min_propensity="min(m)",
            max_propensity="max(m)",
            clipped_share=avg(
                (~col("m").between(clip_threshold, 1 - clip_threshold)).cast("int")
            ),
        )
    )


def get_top_features(
    spark: SparkSession, fit: Fit, model: object | None, top_n: int = 5
) -> DataFrame:
    """Return a model's ``top_n`` features by importance, breaking ties by feature name."""
    importances = (
        [0.0] * len(fit.features) if model is None else fit.learner.importances(model)
    )
    ranked = sorted(
        zip(fit.features, importances), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [(rank, *pair) for rank, pair in enumerate(ranked[:top_n], start=1)]
    return create_small_dataframe(
        spark, rows, "feature_rank int, feature string, importance double"
    )
