"""Forecasting models that run inside backtest tasks on batches of time series."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, Protocol

import numpy as np

_SINGULARITY_TOLERANCE = 1e-11
_RESIDUAL_LAGS = (1, 2, 3)

# Maps the index of a series in its batch to its first error message.
Errors = dict[int, str]


class Forecaster(Protocol):
    def forecast(
        self, y: np.ndarray, x: np.ndarray, errors: Errors | None = None
    ) -> np.ndarray:
        """Forecast ``y`` (series x time) through the last time step of ``x`` (series x time x regressors).

        A failed fit returns NaN and may record the reason in ``errors``.
        """


@dataclass(frozen=True)
class ArimaOrder:
    """Autoregressive, differencing and moving-average orders, their seasonal counterparts and the seasonal period."""

    ar: int = 0
    i: int = 0
    ma: int = 0
    sar: int = 0
    si: int = 0
    sma: int = 0
    s: int = 7

    def lags(self, nonseasonal_order: int, seasonal_order: int) -> list[int]:
        return sorted(
            {
                *range(1, nonseasonal_order + 1),
                *(self.s * k for k in range(1, seasonal_order + 1)),
            }
        )


@dataclass(frozen=True)
class LeastSquaresArima:
    """Regresses the differenced series on an intercept, exogenous regressors, its own lags and lagged innovations.

    Seasonal and non-seasonal lags are additive, and regressors are not differenced. The innovations for moving-average
    terms are estimated as the residuals of a long autoregression (Hannan and Rissanen, Biometrika 69(1), 1982). The
    fit fails if the regression is rank-deficient.
    """

    order: ArimaOrder

    def forecast(
        self, y: np.ndarray, x: np.ndarray, errors: Errors | None = None
    ) -> np.ndarray:
        return self._integrated(
            y, x, [1] * self.order.i + [self.order.s] * self.order.si
        )

    def _integrated(
        self, y: np.ndarray, x: np.ndarray, diff_lags: list[int]
    ) -> np.ndarray:
        if not diff_lags:
            return self._stationary(y, x)
        lag, n_obs = diff_lags[0], y.shape[1]
        if n_obs <= lag:
            return _nan_forecast(y, x)
        y_extended = np.hstack(
            [y, self._integrated(y[:, lag:] - y[:, :-lag], x[:, lag:], diff_lags[1:])]
        )
        for t in range(n_obs, y_extended.shape[1]):
            y_extended[:, t] += y_extended[:, t - lag]
        return y_extended[:, n_obs:]

    def _stationary(self, y: np.ndarray, x: np.ndarray) -> np.ndarray:
        order, n_obs = self.order, y.shape[1]
        ar_lags = order.lags(order.ar, order.sar)
        ma_lags = order.lags(order.ma, order.sma)
        long_ar_lags = (
            sorted({*_RESIDUAL_LAGS, *ar_lags, *ma_lags}) if ma_lags else ar_lags
        )
        if n_obs <= max(long_ar_lags, default=0):
            return _nan_forecast(y, x)
        y_extended = np.hstack([y, _nan_forecast(y, x)])
        resid = np.zeros(x.shape[:2])

        def build_design_matrix(
            times: np.ndarray, y_lags: list[int], resid_lags: list[int]
        ) -> np.ndarray:
            lagged = [y_extended[:, times - lag] for lag in y_lags] + [
                resid[:, times - lag] for lag in resid_lags
            ]
            return np.dstack([x[:, times], *lagged])

        if ma_lags:
            times = np.arange(max(long_ar_lags), n_obs)
            design = build_design_matrix(times, long_ar_lags, [])
            resid[:, times] = np.nan_to_num(
                y[:, times] - _fit_least_squares(design, y[:, times])(design)
            )
        times = np.arange(max(ar_lags + ma_lags, default=0), n_obs)
        predict = _fit_least_squares(
            build_design_matrix(times, ar_lags, ma_lags), y[:, times]
        )
        for t in range(n_obs, y_extended.shape[1]):
            y_extended[:, [t]] = predict(
                build_design_matrix(np.array([t]), ar_lags, ma_lags)
            )
        return y_extended[:, n_obs:]


def _nan_forecast(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.full((len(y), x.shape[1] - y.shape[1]), np.nan)


def _fit_least_squares(
    design: np.ndarray, y: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Fit OLS with an intercept for each series. The returned function predicts NaN for rank-deficient fits."""
    x_mean = design.mean(axis=1, keepdims=True)
    y_mean = y.mean(axis=1, keepdims=True)
    has_variance = np.ptp(design, axis=1, keepdims=True) > 0
    x_scale = np.where(
        has_variance, np.linalg.norm(design - x_mean, axis=1, keepdims=True), np.inf
    )
    x_scaled = np.nan_to_num((design - x_mean) / x_scale)
    gram = x_scaled.transpose(0, 2, 1) @ x_scaled
    is_full_rank = (np.linalg.eigvalsh(gram) > _SINGULARITY_TOLERANCE).all(axis=1)
    gram[~is_full_rank] = np.eye(gram.shape[1])
    coefs = np.linalg.solve(gram, x_scaled.transpose(0, 2, 1) @ (y - y_mean)[..., None])
    coefs[~is_full_rank] = np.nan
    return lambda x: y_mean + (((x - x_mean) / x_scale) @ coefs)[..., 0]


@dataclass(frozen=True)
class PerSeriesModel:
    """Fits each series separately using a model class with the statsmodels ``SARIMAX`` interface.

    Any exception from the model is treated as a failed fit for that series and origin, and is recorded in ``errors``.
    """

    model: Callable[..., Any]
    order: ArimaOrder

    def __post_init__(self) -> None:
        if not callable(self.model):
            raise TypeError(
                f"the model must be a class or function, not {self.model!r}"
            )

    def forecast(
        self, y: np.ndarray, x: np.ndarray, errors: Errors | None = None
    ) -> np.ndarray:
        order = self.order
        n_obs = y.shape[1]
        forecasts = _nan_forecast(y, x)
        kwargs = {
            "order": (order.ar, order.i, order.ma),
            "seasonal_order": (order.sar, order.si, order.sma, order.s),
        }
        for series_index, (endog, exog) in enumerate(zip(y, x)):
            try:
                fitted = self.model(endog=endog, exog=exog[:n_obs], **kwargs).fit()
                forecasts[series_index] = fitted.forecast(
                    steps=forecasts.shape[1], exog=exog[n_obs:]
                )
            except Exception as error:
                if errors is not None:
                    errors.setdefault(series_index, f"{type(error).__name__}: {error}")
        return forecasts
