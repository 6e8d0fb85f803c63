"""Cross-validation and grid search. Input DataFrames must have a ``fold`` column."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, posexplode

from parcelshift.functions.columns import indicator, alias_columns, map_values
from parcelshift.functions.distributions import population_variance
from parcelshift.learners.base import Fit, Learner, fit_models
from parcelshift.operators.rows import fill_missing_label_combinations


def compute_fold_metrics(
    predictions: DataFrame, label_col: str, prediction_expr: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean squared error and R-squared per group and fold. R-squared is null when the label is constant."""
    mse = f"avg(pow({prediction_expr} - {label_col}, 2))"
    return predictions.groupBy(*by, "fold").agg(
        *alias_columns(
            n_rows="count(*)",
            mse=mse,
            r2=f"1 - try_divide({mse}, {population_variance(label_col)})",
        )
    )


def cross_validate_linear_fit(
    df: DataFrame, x: str, y: str, n_folds: int = 5
) -> DataFrame:
    """Cross-validate a least-squares regression of ``y`` on ``x``, returning per-fold metrics and their means.

    Each row is test data for its own fold and training data for the others. The test error can be derived from the
    test set's moments, so a single aggregation fits and scores all folds.
    """
    splits = df.withColumn("held_out", explode(lit(list(range(n_folds))))).select(
        col("held_out").alias("fold"),
        *alias_columns(
            **{
                f"test_{axis}": f"if(fold = held_out, {name}, NULL)"
                for axis, name in (("x", x), ("y", y))
            }
        ),
        *alias_columns(
            **{
                f"train_{axis}": f"if(fold = held_out, NULL, {name})"
                for axis, name in (("x", x), ("y", y))
            }
        ),
    )
    moments = splits.groupBy("fold").agg(
        *alias_columns(
            n_rows="count(test_y)",
            intercept="if(min(train_x) < max(train_x), regr_intercept(train_y, train_x), NULL)",
            slope="if(min(train_x) < max(train_x), regr_slope(train_y, train_x), NULL)",
            x_mean="avg(test_x)",
            y_mean="avg(test_y)",
            x_variance=population_variance("test_x"),
            y_variance=population_variance("test_y"),
            covariance="covar_pop(test_x, test_y)",
        )
    )
    residual_variance = (
        "abs(y_variance - 2 * slope * covariance + slope * slope * x_variance)"
    )
    fold_metrics = (
        moments.filter("n_rows > 0")
        .withColumn(
            "mse",
            expr(f"{residual_variance} + pow(y_mean - intercept - slope * x_mean, 2)"),
        )
        .selectExpr(
            "fold",
            "n_rows",
            "intercept",
            "slope",
            "mse",
            "1 - try_divide(mse, y_variance) AS r2",
        )
    )
    return _with_global_aggregates(fold_metrics, mean_mse="avg(mse)", mean_r2="avg(r2)")


def grid_search(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    learner_factory: Callable[..., Learner],
    param_grid: Mapping[str, Sequence[object]],
    n_folds: int = 5,
    threshold: float | None = None,
) -> DataFrame:
    """Cross-validate ``learner_factory(**params)`` for each combination in the grid, numbered from 1 as ``candidate``.

    ``mean_mse`` and ``mean_r2`` are unweighted means across folds, and ``is_best`` flags the first candidate
    with the lowest error. If ``threshold`` is set, predictions above it map to class 1 and the rest to class 0.
    """
    candidates = dict(
        enumerate(
            (dict(zip(param_grid, values)) for values in product(*param_grid.values())),
            start=1,
        )
    )
    fits = [
        fit
        for candidate_id, params in candidates.items()
        for fit in Fit(
            f"candidate_{candidate_id}",
            learner_factory(**params),
            label_col,
            tuple(feature_cols),
        ).per_fold(n_folds)
    ]
    exploded_predictions = posexplode(
        array(*(f"candidate_{candidate_id}" for candidate_id in candidates))
    )
    predictions = (
        fit_models(df, fits)
        .predict(df)
        .select("fold", label_col, exploded_predictions.alias("index", "prediction"))
        .withColumn("candidate", col("index") + 1)
    )
    prediction_expr = (
        "prediction" if threshold is None else f"int(prediction > {threshold})"
    )
    scores = (
        compute_fold_metrics(predictions, label_col, prediction_expr, by=["candidate"])
        .groupBy("candidate")
        .agg(
            *alias_columns(
                n_rows="sum(n_rows)",
                n_folds="int(count(*))",
                mean_mse=_deterministic_mean_sql("mse"),
                mean_r2=_deterministic_mean_sql("r2"),
            )
        )
    )
    scores = fill_missing_label_combinations(
        scores, {"candidate": list(candidates)}, zero=["n_rows", "n_folds"]
    )
    best_candidate_expr = (
        "min(struct(mean_mse, candidate)) FILTER (WHERE mean_mse IS NOT NULL)"
    )
    param_cols = {
        name: map_values(
            "candidate", {i: params[name] for i, params in candidates.items()}
        )
        for name in param_grid
    }
    return _with_global_aggregates(scores, best=best_candidate_expr).select(
        "candidate",
        *alias_columns(**param_cols),
        *scores.columns[1:],
        indicator("candidate = best.candidate").alias("is_best"),
    )


def _with_global_aggregates(summary: DataFrame, **aggregates: str) -> DataFrame:
    """Add global aggregates to every row of a small summary with one row per fold or candidate."""
    return summary.agg(
        *alias_columns(_rows="collect_list(struct(*))", **aggregates)
    ).selectExpr("inline(_rows)", *aggregates)


def _deterministic_mean_sql(metric_col: str) -> str:
    """Return SQL that averages fold scores in sorted order, so candidates with equal scores tie exactly."""
    return f"try_divide(aggregate(sort_array(collect_list({metric_col})), 0D, (a, b) -> a + b), count({metric_col}))"
