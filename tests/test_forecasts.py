from datetime import date
from fractions import Fraction
from functools import partial

import numpy as np
import pytest

from parcelshift.jobs import demand
from parcelshift.learners.forecasting import (
    ArimaOrder,
    LeastSquaresArima,
    PerSeriesModel,
)
from parcelshift.operators import backtest
from parcelshift.operators.rows import create_small_dataframe
from tests.comparing import index_rows_by


def exact_least_squares(rows, targets):
    """Solve the normal equations in exact rational arithmetic. Return None if there is no unique solution."""
    design = np.array(rows, dtype=object)
    system = [
        [Fraction(value) for value in row]
        for row in design.T @ np.column_stack([design, targets])
    ]
    for column in range(len(system)):
        pivot = next(
            (row for row in range(column, len(system)) if system[row][column]), None
        )
        if pivot is None:
            return None
        system[column], system[pivot] = system[pivot], system[column]
        pivot_row = [value / system[column][column] for value in system[column]]
        system = [
            [value - row[column] * scaled for value, scaled in zip(row, pivot_row)]
            for row in system
        ]
        system[column] = pivot_row
    return [row[-1] for row in system]


def exact_score(y, x, origin, lags, differenced):
    values = (
        [None, *(b - a for a, b in zip(y, y[1:origin]))] if differenced else y[:origin]
    )

    def build_features(t):
        return [1, x[t], *(values[t - lag] for lag in lags)]

    train_steps = range(max(lags) + differenced, origin)
    weights = exact_least_squares(
        [build_features(t) for t in train_steps], [values[t] for t in train_steps]
    )
    if weights is None:
        return backtest.FAILED_FIT_SCORE
    for t in range(origin, origin + 7):
        values.append(
            sum(weight * value for weight, value in zip(weights, build_features(t)))
        )
    forecast = (
        y[origin - 1] + np.cumsum(values[origin:])
        if differenced
        else np.array(values[origin:])
    )
    return float(np.mean((forecast - y[origin : origin + 7]) ** 2))


def test_search_matches_exact_arithmetic_including_degenerate_series(spark):
    rng = np.random.default_rng(3)
    weekend = [int(day % 7 >= 4) for day in range(30)]
    series = {
        f"rate {rate}": rng.poisson(rate, 30).tolist()
        for rate in (0.1, 0.2, 0.5, 3, 2_000_000)
    } | {
        "never": [0] * 30,
        "constant": [4] * 30,
        "trend": list(range(30)),
        "once, late": [int(day == 20) for day in range(30)],
        "weekends": [5 * flag for flag in weekend],
    }
    series_df = create_small_dataframe(
        spark,
        [[name, y, weekend] for name, y in series.items()],
        "k string, y array<bigint>, x array<int>",
    )
    candidates = [LeastSquaresArima(order) for order in demand.AUTOREGRESSIONS]
    actual = index_rows_by(
        ("k", "candidate"),
        backtest.forecast_search(series_df, "k", ["x"], candidates, 21, 7),
    )
    for name, y in series.items():
        model_specs = [([1], False), ([1, 2], False), ([1, 7], False), ([1], True)]
        scores = np.array(
            [
                [exact_score(y, weekend, origin, *spec) for origin in (21, 22, 23)]
                for spec in model_specs
            ]
        )
        best_index = np.flatnonzero(
            scores.mean(axis=1) <= scores.mean(axis=1).min() + 1e-6
        )[0]
        for index, candidate_scores in enumerate(scores):
            expected = (
                3,
                sum(candidate_scores == backtest.FAILED_FIT_SCORE),
                candidate_scores.mean(),
                int(index == best_index),
            )
            assert actual[name, index + 1][2:6] == pytest.approx(
                expected, rel=1e-9, abs=1e-9
            ), (name, index)


def test_series_share_calendar_and_rolling_origins_require_enough_data(spark):
    days = [date(2023, 9, day) for day in (1, 2, 3, 4, 5, 6, 7, 8, 9, 20)]
    observed = create_small_dataframe(
        spark,
        [["a", day, 1] for day in days] + [["b", days[6], 5]],
        "k string, day date, n bigint",
    )
    series = backtest.build_dense_series(observed, "k", "day", "n")
    assert sorted(
        backtest.rolling_origins(series, "k", 6, 2).filter("k = 'b'").collect()
    ) == [
        ("b", 6, days[5], days[6], days[7], 0, 5),
        ("b", 7, days[6], days[7], days[8], 5, 0),
        ("b", 8, days[7], days[8], days[9], 5, 0),
    ]
    assert backtest.rolling_origins(series, "k", 9, 2).isEmpty()


def test_dense_series_supports_long_calendars(spark):
    observed = spark.range(25_000).selectExpr(
        "id DIV 100 AS k", "date_from_unix_date(int(id)) AS day", "1L AS n"
    )
    assert (
        backtest.build_dense_series(observed, "k", "day", "n")
        .selectExpr("size(y)")
        .first()[0]
        == 25_000
    )


def test_moving_average_term_reduces_error_on_ma1_series():
    shocks = np.random.default_rng(0).normal(size=(400, 202))
    y = shocks[:, 1:] + 0.7 * shocks[:, :-1]
    x = np.empty((400, 201, 0))

    def compute_mse(order):
        return np.mean(
            (LeastSquaresArima(order).forecast(y[:, :200], x) - y[:, 200:]) ** 2
        )

    assert compute_mse(ArimaOrder(ma=1)) == pytest.approx(
        np.mean(shocks[:, -1] ** 2), rel=0.08
    )
    assert compute_mse(ArimaOrder()) > 1.3 * compute_mse(ArimaOrder(ma=1))


def test_differencing_extrapolates_trend_and_seasonality_and_returns_nan_for_short_series():
    y = np.array([[2.0 * day + (day % 7) ** 2 for day in range(31)]])
    x = np.empty((1, 31, 0))
    model = LeastSquaresArima(ArimaOrder(i=1, si=1))
    assert model.forecast(y[:, :21], x) == pytest.approx(y[:, 21:])
    assert np.isnan(model.forecast(y[:, :8], x)).all()


def test_custom_model_runs_per_product_and_failures_are_recorded(spark, small_dir):
    class LastValue:
        def __init__(self, endog, exog, order, seasonal_order):
            if order[2] or len(exog) != len(endog) or seasonal_order[3] != 7:
                raise ValueError("unsupported")
            self.last = endog[-1]

        def fit(self):
            return self

        def forecast(self, steps, exog):
            return [self.last] * min(steps, len(exog))

    options = dict(
        orders=[ArimaOrder(ma=1), ArimaOrder(i=1)],
        model=partial(PerSeriesModel, LastValue),
    )
    actual = index_rows_by(
        ("partnumber", "ma"), demand.seasonal_arima_search(spark, small_dir, **options)
    )
    for part_number, _, y, _ in demand.product_demand(spark, small_dir).collect():
        errors = [
            np.mean((np.array(y[origin : origin + 7]) - y[origin - 1]) ** 2)
            for origin in range(21, len(y) - 6)
        ]
        assert actual[part_number, 1][-4:] == (
            len(errors),
            backtest.FAILED_FIT_SCORE,
            0,
            "ValueError: unsupported",
        )
        assert actual[part_number, 0][-4:] == pytest.approx(
            (0, np.mean(errors), 1, None)
        )
    with pytest.raises(TypeError, match="class or function"):
        PerSeriesModel("SARIMAX", ArimaOrder())


@pytest.mark.parametrize("job", [demand.forecast_search, demand.seasonal_arima_search])
def test_every_product_gets_exactly_one_best_candidate(spark, dirty_dir, job):
    scores = job(spark, dirty_dir).toArrow().to_pandas()
    best_mse = scores[scores.is_best == 1].set_index("partnumber").mean_mse.sort_index()
    assert best_mse.to_numpy() == pytest.approx(
        scores.groupby("partnumber").mean_mse.min().to_numpy(), abs=1e-6
    )
