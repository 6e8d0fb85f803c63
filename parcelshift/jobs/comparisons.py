"""Jobs that compare costs before and after the change, without covariate adjustment."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from parcelshift.functions.amounts import to_fixed_point
from parcelshift.functions.carriers import ground_mode
from parcelshift.functions.columns import indicator, alias_columns
from parcelshift.jobs.packages import best_invoices
from parcelshift.jobs.preparation import model_plan
from parcelshift.operators.comparison import (
    ARM_SIZES,
    arm_means,
    bootstrap_difference,
    mann_whitney,
    mean_difference,
)
from parcelshift.operators.rows import fill_missing_label_combinations
from parcelshift.plans import analysis
from parcelshift.plans.charges import COMPONENTS, priced_predictions
from parcelshift.plans.keys import ORDER_KEY, PACKAGE_KEY
from parcelshift.plans.model_table import (
    BASIS_COLUMNS,
    METRICS,
    get_basis_substitutions,
    flag_invalid_orders,
    filter_valid_orders,
    label_orders,
    required_columns,
)
from parcelshift.plans.study_plan import StudyPlan
from parcelshift.sample import SAMPLE_STUDY
from parcelshift.settings import Period, Study
from parcelshift.sources.tables import Data, Sources


def raw_cost_comparison(
    spark: SparkSession,
    data: Data,
    study: Study = SAMPLE_STUDY,
    days: float | None = None,
) -> DataFrame:
    """Compare mean costs and units between treatment and control, and project daily and annual cost differences."""
    return analysis.compare_unadjusted_costs(model_plan(spark, data, study).clean, days)


def cost_rank_test(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Test whether treated orders cost less, using a rank test that is robust to outliers."""
    return analysis.run_rank_tests(model_plan(spark, data, study).clean)


def bootstrap_cost_difference(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY, resamples: int = 500
) -> DataFrame:
    """Compute bootstrap confidence intervals for the unadjusted cost differences used to project savings."""
    return bootstrap_difference(
        model_plan(spark, data, study).clean,
        METRICS,
        ORDER_KEY,
        resamples,
        study.estimation.seed,
    )


def cost_component_shift(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Decompose the unadjusted change in cost per order into base cost, surcharges, packaging and a residual.

    The residual covers variable cost and discounts, minus what uninvoiced packages contribute to the other components.
    """
    components = (*COMPONENTS, "packaging")
    orders = (
        model_plan(spark, data, study)
        .clean.withColumn(
            "packaging", study.outcomes.packaging_cost * col("num_shipments_order")
        )
        .withColumn("other", expr(" - ".join(("cpo", *components))))
    )
    return (
        mean_difference(orders, (*components, "other"))
        .drop(*ARM_SIZES)
        .withColumnRenamed("metric", "component")
    )


def cost_basis_sensitivity(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Repeat the unadjusted comparison on invoiced and predicted costs, with and without variable cost and packaging.

    Each order is validated separately for each of the eight scenarios, in a single pass over the order facts.
    """
    param_grid = {
        "basis": ("invoice", "predicted"),
        "with_variable_cost": (True, False),
        "with_packaging": (True, False),
    }
    basis_cols = BASIS_COLUMNS["predicted"]
    variants = []
    for scenario in product(*param_grid.values()):
        overrides = get_basis_substitutions(
            replace(study.outcomes, basis=scenario[0], with_variable_cost=scenario[1])
        )
        columns = {name: overrides.get(name, name) for name in basis_cols} | dict(
            zip(param_grid, map(lit, scenario))
        )
        variants.append(struct(*alias_columns(**columns)))

    facts = StudyPlan.of(spark, data, study).order_facts
    scenario_facts = (
        facts.withColumn("variant", explode(array(*variants)))
        .drop(*basis_cols)
        .select("*", "variant.*")
        .filter(study.outcomes.row_filter or "true")
    )
    packaging_cost = indicator("with_packaging") * study.outcomes.packaging_cost
    orders = filter_valid_orders(
        flag_invalid_orders(
            label_orders(scenario_facts, study), packaging_cost, required_columns(study)
        )
    )
    differences = mean_difference(orders, METRICS, by=list(param_grid)).drop(
        "mean_treated", "mean_control"
    )
    return fill_missing_label_combinations(
        differences, {**param_grid, "metric": METRICS}, zero=list(ARM_SIZES)
    )


def delivery_speed_shift(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Check whether the change slowed delivery or moved packages off ground services, by minimum shipping zone.

    For each modelled order, ``max_transit_days`` is the transit time of its slowest package and ``ground_share`` is the
    fraction of its invoiced packages shipped by ground. Orders with a null value are excluded from that metric.
    """
    plan = StudyPlan.of(spark, data, study)
    transit_times = (
        plan.sources["shipment_lines"]
        .groupBy(col("shipment_tracking_number").alias("tracking_number"), "order_id")
        .agg(F.max("actual_transit_days").alias("transit_days"))
    )
    metrics = {
        "max_transit_days": "double(max(transit_days))",
        "ground_share": "avg(ground_mode)",
    }
    deliveries = (
        plan.invoiced_packages.join(
            plan.predictions.select(*PACKAGE_KEY).distinct(), PACKAGE_KEY
        )
        .join(transit_times, ["tracking_number", "order_id"])
        .withColumn(
            "ground_mode", when(isnotnull("invoice"), ground_mode("carrier_code"))
        )
        .groupBy(*ORDER_KEY)
        .agg(*alias_columns(**metrics))
    )
    return (
        model_plan(spark, plan.sources, study)
        .clean.join(deliveries, ORDER_KEY)
        .unpivot(["min_zone", "treated"], list(metrics), "metric", "value")
        .filter("value IS NOT NULL")
        .groupBy("metric", "min_zone")
        .agg(*alias_columns(**ARM_SIZES, **arm_means("value")))
    )


def site_rank_tests(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Run a Mann-Whitney U test per site and carrier for lower invoiced package costs after the change.

    The p-values are not corrected for multiple comparisons.
    """
    treated = indicator(col("period") == study.treatment.name)
    invoices = best_invoices(spark, data, study).withColumn("treated", treated)
    return mann_whitney(invoices, "cost", by=["site", "carrier"], decimals=2)


def approx_rank_comparison(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Estimate per carrier the probability that a post-change package has a lower predicted cost than a pre-change one.

    A histogram with one-cent bins is as compact as a sketch and is exact to the cent.
    """
    predictions = priced_predictions(Sources.of(spark, data)["predicted_costs"], study)
    return mann_whitney(predictions, "cost", by=["carrier"], decimals=2).selectExpr(
        "carrier",
        *ARM_SIZES,
        "1 - try_divide(u, double(n_treated) * n_control) AS prob_lower",
    )


def placebo_cutover_scan(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Use every ship date as a placebo cutover to assess how unusual the saving at the actual cutover is.

    ``saving_rank`` is 1 for a carrier's lowest difference in predicted cost. The study's control and treatment periods
    are applied as sliding windows over daily totals.
    """
    daily_totals = (
        priced_predictions(Sources.of(spark, data)["predicted_costs"], study)
        .groupBy("carrier", col("ship_date").alias("cutover_date"))
        .agg(*alias_columns(n="count(*)", total="sum(cost)"))
    )
    date_window = Window.partitionBy("carrier").orderBy(unix_date("cutover_date"))

    def rolling_sum(period: Period, column: str) -> Column:
        start_offset, end_offset = (
            (day - study.treatment.start).days for day in (period.start, period.end)
        )
        return F.sum(column).over(
            date_window.rangeBetween(start_offset, end_offset - 1)
        )

    def rolling_mean(period: Period) -> Column:
        return rolling_sum(period, "total") / rolling_sum(period, "n")

    rank = F.rank().over(
        Window.partitionBy("carrier").orderBy(
            to_fixed_point("difference", 6).asc_nulls_last()
        )
    )
    return daily_totals.select(
        "carrier",
        "cutover_date",
        *alias_columns(
            n_treated=rolling_sum(study.treatment, "n"),
            n_control=zeroifnull(rolling_sum(study.control, "n")),
            difference=rolling_mean(study.treatment) - rolling_mean(study.control),
        ),
    ).withColumn("saving_rank", when(isnotnull("difference"), rank.cast("long")))
