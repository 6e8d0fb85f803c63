"""Backtest forecasts on many time series in parallel.

Each series is one row, with its values in an array aligned to a shared calendar. The calendar length bounds the
row size, and the series are distributed across the cluster.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
)

from parcelshift.functions.columns import alias_columns
from parcelshift.learners.forecasting import Errors, Forecaster
from parcelshift.sources.scratch import materialize

FAILED_FIT_SCORE = 9_999_999.0
BEST_TOLERANCE = 1e-6


def build_dense_series(
    observations: DataFrame, key: str, date_column: str, value_column: str
) -> DataFrame:
    """Aggregate one row per key and day into one row per key with arrays ``dates`` and ``y``.

    ``dates`` contains every day on which any key was observed. Missing values are filled with 0.
    """
    observations = materialize(observations)
    calendar = (
        observations.select(date_column)
        .distinct()
        .agg(sort_array(collect_list(date_column)))
    )
    return (
        observations.groupBy(key)
        .agg(
            map_from_entries(collect_list(struct(date_column, value_column))).alias(
                "observed"
            )
        )
        .withColumn("dates", calendar.scalar())
        .select(
            key,
            "dates",
            expr("transform(dates, day -> zeroifnull(observed[day])) AS y"),
        )
    )


def rolling_origins(
    series: DataFrame, key: str, min_train: int, horizon: int
) -> DataFrame:
    """Return one train/test split per series and origin: train on all earlier points, test on the next ``horizon``."""

    def build_sum_sql(start: str, length: str) -> str:
        return f"aggregate(slice(y, {start} + 1, {length}), y[0] * 0, (a, b) -> a + b)"

    return (
        series.filter(size("y") >= min_train + horizon)
        .withColumn("origin", explode(sequence(lit(min_train), size("y") - horizon)))
        .select(
            key,
            "origin",
            *alias_columns(
                train_end="dates[origin - 1]",
                test_start="dates[origin]",
                test_end=f"dates[origin + {horizon} - 1]",
                train_total=build_sum_sql("0", "origin"),
                test_total=build_sum_sql("origin", str(horizon)),
            ),
        )
    )


def forecast_search(
    series: DataFrame,
    key: str,
    regressors: Sequence[str],
    candidates: Sequence[Forecaster],
    min_train: int,
    horizon: int,
) -> DataFrame:
    """Score every candidate on every series by its mean squared error, averaged over the rolling origins.

    ``regressors`` names additional array columns. A failed fit scores ``FAILED_FIT_SCORE`` and never fails the job;
    ``first_error`` gives the reason for the first failure, and each task logs the first error that a model raises.
    ``is_best`` marks each series' first candidate within ``BEST_TOLERANCE`` of its lowest score.
    """
    columns = [key, "y", *regressors]

    def score_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        error_logged = False
        for batch in batches:
            values = np.stack(
                [np.stack(batch[name]) for name in columns[1:]], axis=-1
            ).astype(float)
            y, x = values[..., 0], values[..., 1:]
            mse, fit_errors = zip(
                *(
                    _origin_errors(model, y, x, min_train, horizon)
                    for model in candidates
                )
            )
            mse = np.stack(mse, axis=1)
            failed = ~np.isfinite(mse)
            reasons = [
                errors.get(row, "no finite forecast")
                for row in range(len(batch))
                for errors in fit_errors
            ]
            if not error_logged and (
                first_error := next(
                    (error for errors in fit_errors for error in errors.values()), None
                )
            ):
                logging.getLogger(__name__).warning(
                    "a forecast model failed with %s", first_error
                )
                error_logged = True
            scores = np.where(failed, FAILED_FIT_SCORE, mse).mean(axis=2)
            best_indices = (
                scores <= scores.min(axis=1, keepdims=True) + BEST_TOLERANCE
            ).argmax(axis=1)
            candidate_indices = np.arange(len(candidates))
            yield pd.DataFrame(
                {
                    key: batch[key].repeat(len(candidates)).reset_index(drop=True),
                    "candidate": np.tile(candidate_indices + 1, len(batch)),
                    "n_origins": mse.shape[2],
                    "n_failed": failed.sum(axis=2).ravel(),
                    "mean_mse": scores.ravel(),
                    "is_best": (candidate_indices == best_indices[:, None])
                    .ravel()
                    .astype("int32"),
                    "first_error": np.where(failed.any(axis=2).ravel(), reasons, None),
                }
            )

    key_type = series.schema[key].dataType.simpleString()
    score_fields = "n_origins bigint, n_failed bigint, mean_mse double, is_best int, first_error string"
    schema = f"{key} {key_type}, candidate int, {score_fields}"
    return (
        series.filter(size("y") >= min_train + horizon)
        .select(*columns)
        .mapInPandas(score_candidates, schema)
    )


def _origin_errors(
    model: Forecaster, y: np.ndarray, x: np.ndarray, min_train: int, horizon: int
) -> tuple[np.ndarray, Errors]:
    """Return the MSE per series and origin (non-finite for failed fits) and the errors that the model raised."""
    mse, fit_errors = [], {}
    with np.errstate(all="ignore"):
        for origin in range(min_train, y.shape[1] - horizon + 1):
            forecast = model.forecast(
                y[:, :origin], x[:, : origin + horizon], fit_errors
            )
            mse.append(
                np.mean((forecast - y[:, origin : origin + horizon]) ** 2, axis=1)
            )
    return np.stack(mse, axis=1), fit_errors
