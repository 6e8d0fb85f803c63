"""Jobs that analyze order demand by date and location and backtest per-product demand forecasts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count_distinct,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    sequence,
    transform,
)

from parcelshift.functions.columns import indicator, alias_columns, map_values
from parcelshift.functions.dates import is_weekend, local_date
from parcelshift.functions.geography import STATES
from parcelshift.learners.forecasting import ArimaOrder, Forecaster, LeastSquaresArima
from parcelshift.operators import backtest
from parcelshift.operators.features import one_hot, with_daily_volume, with_weekday
from parcelshift.plans.routes import with_region
from parcelshift.plans.routing import (
    get_latest_routing,
    get_latest_routing_time,
    routed_items,
)
from parcelshift.sample import SAMPLE_STUDY
from parcelshift.settings import Study
from parcelshift.sources.tables import Data, Sources

MIN_TRAIN_DAYS = 21
HORIZON_DAYS = 7

AUTOREGRESSIONS = (
    ArimaOrder(ar=1),
    ArimaOrder(ar=2),
    ArimaOrder(ar=1, sar=1),
    ArimaOrder(ar=1, i=1),
)
ARIMA_ORDERS = (
    ArimaOrder(ar=1),
    ArimaOrder(ma=1),
    ArimaOrder(ar=1, ma=1),
    ArimaOrder(i=1, ma=1),
    ArimaOrder(ar=1, sma=1),
    ArimaOrder(ma=1, sar=1),
    ArimaOrder(ma=1, si=1),
)

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def weekday_indicators(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Return each order with the local date of its latest batch, weekday indicators and that date's order volume."""
    orders = get_latest_routing_time(
        Sources.of(spark, data)["order_items"], study.clock
    )
    return with_daily_volume(
        with_weekday(orders, "batch_date"), "batch_date", "num_orders_day"
    )


def order_regions(spark: SparkSession, data: Data) -> DataFrame:
    """Map the ZIP code of each order's latest routing to its state and region. Malformed ZIP codes are not repaired."""
    sources = Sources.of(spark, data)
    orders = with_region(
        get_latest_routing(sources["order_items"], ["order_id"]), sources["routes"]
    )
    return orders.select("order_id", "zipcode", "state_code", "region")


def state_indicators(spark: SparkSession, data: Data) -> DataFrame:
    """One-hot encode each order's destination state for use as covariates."""
    return one_hot(order_regions(spark, data), "state_code", STATES, "state").drop(
        "zipcode", "state_code", "region"
    )


def approx_distinct_orders(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Estimate distinct orders and products per day, and orders per trailing week, to size a study's periods.

    Only daily HyperLogLog sketches are shuffled, and weekly counts are estimated from their union.
    """
    daily_sketches = (
        routed_items(Sources.of(spark, data)["order_items"], study.scope)
        .groupBy(local_date("batch_dttm", study.clock.zone).alias("day"))
        .agg(
            *alias_columns(
                n_rows="count(*)",
                orders=hll_sketch_agg("order_id", _SKETCH_BITS),
                products=hll_sketch_estimate(
                    hll_sketch_agg("partnumber", _SKETCH_BITS)
                ),
            )
        )
    )
    same_day_filter = "FILTER (WHERE day = batch_date)"
    return (
        daily_sketches.withColumn(
            "batch_date", explode(sequence("day", date_add("day", 6)))
        )
        .groupBy("batch_date")
        .agg(
            *alias_columns(
                n_rows=f"max(n_rows) {same_day_filter}",
                orders_day=f"max(hll_sketch_estimate(orders)) {same_day_filter}",
                products_day=f"max(products) {same_day_filter}",
                orders_week="hll_sketch_estimate(hll_union_agg(orders))",
            )
        )
        .filter("n_rows IS NOT NULL")
    )


def product_demand(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """Build a time series of distinct orders per local date for each product, with a ``weekend`` regressor."""
    daily_orders = (
        Sources.of(spark, data)["order_items"]
        .groupBy(
            "partnumber", local_date("batch_dttm", study.clock.zone).alias("batch_date")
        )
        .agg(count_distinct("order_id").alias("n_orders"))
    )
    series = backtest.build_dense_series(
        daily_orders, "partnumber", "batch_date", "n_orders"
    )
    return series.withColumn(
        "weekend", transform("dates", lambda day: indicator(is_weekend(day)))
    )


def rolling_origins(
    spark: SparkSession,
    data: Data,
    study: Study = SAMPLE_STUDY,
    min_train: int = MIN_TRAIN_DAYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Split each product's daily demand into expanding training windows, each followed by a test window."""
    return backtest.rolling_origins(
        product_demand(spark, data, study), "partnumber", min_train, horizon
    )


def forecast_search(
    spark: SparkSession,
    data: Data,
    study: Study = SAMPLE_STUDY,
    orders: Sequence[ArimaOrder] = AUTOREGRESSIONS,
    model: Callable[[ArimaOrder], Forecaster] = LeastSquaresArima,
    min_train: int = MIN_TRAIN_DAYS,
    horizon: int = HORIZON_DAYS,
    with_errors: bool = False,
) -> DataFrame:
    """Backtest candidate models (four autoregressions by default) on demand and flag the best model per product.

    ``with_errors`` adds ``first_error``, the reason for a candidate's first failed fit.
    """
    candidates = [model(order) for order in orders]
    series = product_demand(spark, data, study)
    scores = backtest.forecast_search(
        series, "partnumber", ["weekend"], candidates, min_train, horizon
    )
    return scores if with_errors else scores.drop("first_error")


def seasonal_arima_search(
    spark: SparkSession,
    data: Data,
    study: Study = SAMPLE_STUDY,
    orders: Sequence[ArimaOrder] = ARIMA_ORDERS,
    model: Callable[[ArimaOrder], Forecaster] = LeastSquaresArima,
) -> DataFrame:
    """Backtest seasonal ARIMA orders, including moving-average terms, and return each with its score and errors.

    For a likelihood-based fit, pass ``model=functools.partial(PerSeriesModel, SARIMAX)``.
    """
    scores = forecast_search(spark, data, study, orders, model, with_errors=True)
    params_by_id = {
        candidate_id: asdict(order)
        for candidate_id, order in enumerate(orders, start=1)
    }
    terms = {
        name: map_values(
            "candidate", {n: order[name] for n, order in params_by_id.items()}
        )
        for name in params_by_id[1]
    }
    return scores.select(
        *scores.columns[:2], *alias_columns(**terms), *scores.columns[2:]
    )
