"""Unadjusted comparisons of treatment and control arms. Every input has a 0/1 column ``treated``; 0 is control."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from parcelshift.functions.amounts import to_fixed_point
from parcelshift.functions.columns import alias_columns, unpivot_rows
from parcelshift.functions.distributions import (
    normal_cdf,
    poisson_draw,
    population_variance,
)
from parcelshift.operators.ranking import sum_preceding
from parcelshift.operators.rows import fill_missing_label_combinations

ARM_SIZES = {"n_treated": "count_if(treated = 1)", "n_control": "count_if(treated = 0)"}

_RUN_LENGTH = 2**16


def arm_means(value: str) -> dict[str, str]:
    """Return SQL aggregates for each arm's mean of ``value`` and their difference. An empty arm has a null mean."""
    treated, control = (
        f"avg({value}) FILTER (WHERE treated = {arm})" for arm in (1, 0)
    )
    return {
        "mean_treated": treated,
        "mean_control": control,
        "difference": f"{treated} - {control}",
    }


def mean_difference(
    df: DataFrame, metrics: Sequence[str], by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Compute arm sizes, means, their difference and any ``extra_aggs`` per group and ``metric``, in one pass."""
    summaries = {
        metric: {**ARM_SIZES, **arm_means(metric), **extra_aggs} for metric in metrics
    }
    return df.groupBy(*by).agg(unpivot_rows("metric", summaries))


def mann_whitney(
    df: DataFrame, value_column: str, by: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Run a one-sided Mann-Whitney U test per group, testing whether treated values rank lower than control values.

    ``u`` counts the pairs whose treated value is larger, with ties counting 0.5. ``z`` and ``p_value`` come from
    the normal approximation with tie and continuity corrections, and are null if an arm is empty or all values
    tie. ``difference`` is the difference in means. Values are rounded first, so that upstream floating-point
    summation order cannot create or break a tie.

    To avoid a cross join or a global ranking, rows are counted per value and runs of adjacent values are merged
    in three stages, so that each task sorts a bounded number of counts.
    """
    runs = (
        df.filter(isnotnull(value_column))
        .groupBy(to_fixed_point(value_column, decimals).alias("place"), *by)
        .agg(*alias_columns(**ARM_SIZES))
        .select(
            "*",
            *alias_columns(
                u="double(n_treated) * n_control / 2",
                ties="pow(n_treated + n_control, 3) - (n_treated + n_control)",
                n_distinct="1",
                treated_total="place * n_treated",
                control_total="place * n_control",
            ),
        )
    )
    for bucket_width in (_RUN_LENGTH, _RUN_LENGTH, None):
        runs = _merge_runs(runs, by, bucket_width)

    n_pairs = "double(n_treated) * n_control"
    n = "double(n_treated + n_control)"
    variance = f"{n_pairs} / 12 * ({n} + 1 - ties / ({n} * ({n} - 1)))"
    test_stats = runs.select(
        *by,
        *ARM_SIZES,
        *alias_columns(
            difference=f"(try_divide(treated_total, n_treated) - try_divide(control_total, n_control)) / 1e{decimals}",
            u="u",
            z=f"if({n_pairs} > 0 AND n_distinct > 1, (u - {n_pairs} / 2 + 0.5) / sqrt({variance}), NULL)",
        ),
    )
    return test_stats.withColumn("p_value", normal_cdf("z"))


def _merge_runs(
    runs: DataFrame, by: Sequence[str], bucket_width: int | None
) -> DataFrame:
    """Merge adjacent runs into buckets of ``bucket_width`` (one bucket if None), adding cross-run pairs to ``u``."""
    bucket = floor(col("place") / bucket_width) if bucket_width else lit(0)
    preceding_controls = sum_preceding(
        "n_control", Window.partitionBy("merged_place", *by).orderBy("place")
    )
    sums = {name: f"sum({name})" for name in runs.columns if name not in (*by, "place")}
    return (
        runs.withColumn("merged_place", bucket)
        .withColumn(
            "u", col("u") + col("n_treated").cast("double") * preceding_controls
        )
        .groupBy(col("merged_place").alias("place"), *by)
        .agg(*alias_columns(**sums))
    )


def bootstrap_difference(
    df: DataFrame,
    metrics: Sequence[str],
    keys: Sequence[str],
    n_resamples: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Compute each metric's difference in means, with a bootstrap standard error and 95% percentile interval.

    Each resample gives a row a Poisson weight derived from a hash of its unique ``keys``, so the result does not
    depend on partitioning or retries. Resample 0 gives every row weight 1 and yields the observed difference. All
    resamples are aggregated map-side in one pass, before the shuffle.
    """
    weighted = (
        df.select("treated", *metrics, xxhash64(lit(seed), *keys).alias("row_seed"))
        .withColumn("resample", explode(sequence(lit(0), lit(n_resamples))))
        .withColumn("random_bits", xxhash64("row_seed", "resample"))
        .withColumn(
            "weight",
            when(col("resample") == 0, 1).otherwise(poisson_draw("random_bits")),
        )
    )
    means = weighted.groupBy("resample", "treated").agg(
        *alias_columns(
            **{
                metric: f"try_divide(sum(weight * {metric}), sum(weight))"
                for metric in metrics
            }
        )
    )
    resample_filter = "FILTER (WHERE resample > 0)"
    summary = (
        mean_difference(means, metrics, by=["resample"])
        .groupBy("metric")
        .agg(
            *alias_columns(
                difference="max(difference) FILTER (WHERE resample = 0)",
                boot_std_error=f"stddev_samp(difference) {resample_filter}",
                ci_low=f"percentile(difference, 0.025) {resample_filter}",
                ci_high=f"percentile(difference, 0.975) {resample_filter}",
            )
        )
    )
    return fill_missing_label_combinations(summary, {"metric": metrics}).select(
        "metric", lit(n_resamples).alias("n_resamples"), *summary.columns[1:]
    )


def covariate_balance(
    df: DataFrame, covariates: Sequence[str], propensity: str = "m"
) -> DataFrame:
    """Compute each covariate's standardized mean difference, both unweighted and inverse-propensity weighted."""
    weight = f"1 / if(treated = 1, {propensity}, 1 - {propensity})"
    values = df.select(
        "treated",
        *alias_columns(
            weight=weight, **{name: f"double({name})" for name in covariates}
        ),
    )
    arm_stats = (
        values.unpivot(["treated", "weight"], list(covariates), "covariate", "x")
        .groupBy("covariate", "treated")
        .agg(
            *alias_columns(
                mean="avg(x)",
                variance=population_variance("x"),
                weighted_mean="sum(x * weight) / sum(weight)",
            )
        )
    )
    unweighted = arm_means("mean")
    weighted = arm_means("weighted_mean")
    pooled_stddev = "sqrt(avg(variance))"
    balance = arm_stats.groupBy("covariate").agg(
        *alias_columns(
            mean_treated=unweighted["mean_treated"],
            mean_control=unweighted["mean_control"],
            std_difference=f"try_divide({unweighted['difference']}, {pooled_stddev})",
            weighted_std_difference=f"try_divide({weighted['difference']}, {pooled_stddev})",
        )
    )
    return fill_missing_label_combinations(balance, {"covariate": covariates})
