"""Derive each order's routing time, batch and destination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count_distinct, desc, hour, isnotnull

from parcelshift.functions.columns import indicator
from parcelshift.functions.dates import is_at_or_after_cutover, local_date, local_time
from parcelshift.functions.text import trim_whitespace
from parcelshift.operators.joins import lookup_join
from parcelshift.operators.periods import in_local_days, in_local_hours
from parcelshift.operators.rows import keep_first, keep_latest
from parcelshift.plans.keys import ORDER_KEY, ORDER_PRODUCT_KEY
from parcelshift.settings import Clock, Period, Scope, Study


def routed_items(order_items: DataFrame, scope: Scope) -> DataFrame:
    """Return the routing records for the study's item type.

    The explicit ``order_id`` null filter stops joins from inferring it on only some branches, so all share one scan.
    """
    return order_items.filter(
        isnotnull("order_id") & (trim_whitespace("itemtype") == scope.item_type)
    ).drop("itemtype")


def with_batch_time(df: DataFrame, clock: Clock) -> DataFrame:
    """Add the local ``batch_date`` and ``batch_hour``, derived from the UTC ``batch_dttm``."""
    local_ts = local_time("batch_dttm", clock.zone)
    return df.withColumns(
        {"batch_date": local_ts.cast("date"), "batch_hour": hour(local_ts)}
    )


def with_treatment(df: DataFrame, study: Study) -> DataFrame:
    """Add ``treated``: 1 if the row's batch ran at or after the cutover, else 0."""
    is_treated = is_at_or_after_cutover(
        "batch_date", "batch_hour", study.treatment.start, study.clock.cutover_hour
    )
    return df.withColumn("treated", indicator(is_treated))


def get_latest_routing(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest routing per key, breaking ties by highest batch id, then lowest ZIP (nulls last)."""
    order_by = [desc("batch_dttm"), desc("batch_id"), asc_nulls_last("zipcode")]
    return keep_first(
        items.select(*keys, "batch_id", "batch_dttm", "zipcode"), keys, order_by
    )


def get_latest_routing_time(order_items: DataFrame, clock: Clock) -> DataFrame:
    """Return the local date and hour of each order's latest batch."""
    latest_df = order_items.groupBy("order_id").agg(
        F.max("batch_dttm").alias("batch_dttm")
    )
    return with_batch_time(latest_df, clock).drop("batch_dttm")


def latest_batch(
    items: DataFrame, periods: Sequence[Period], clock: Clock
) -> DataFrame:
    """Return each order's latest batch within each period."""
    latest_df = with_batch_time(
        get_latest_routing(
            in_local_hours(items, "batch_dttm", periods, clock), ORDER_KEY
        ),
        clock,
    )
    return latest_df.select(
        "period", "order_id", "batch_id", "batch_date", "batch_hour", "zipcode"
    )


def latest_lines(
    items: DataFrame, periods: Sequence[Period], clock: Clock
) -> DataFrame:
    """Return the latest routing per period, order and product, keeping ties. Periods are treated as whole days."""
    routings = in_local_days(items, "batch_dttm", periods, clock).select(
        *ORDER_PRODUCT_KEY, "batch_id", "zipcode", "batch_dttm"
    )
    latest_df = keep_latest(routings, ORDER_PRODUCT_KEY, "batch_dttm")
    return latest_df.withColumn(
        "batch_date", local_date("batch_dttm", clock.zone)
    ).drop("batch_dttm")


def get_batch_id_ranges(
    items: DataFrame, periods: Sequence[Period], clock: Clock
) -> list[tuple[int, int]]:
    """Return the (min, max) batch id over each period's days, omitting periods with no batches."""
    routings = in_local_days(items, "batch_dttm", periods, clock)
    ranges = routings.groupBy("period").agg(F.min("batch_id"), F.max("batch_id"))
    return [(min_id, max_id) for _, min_id, max_id in ranges.collect()]


def with_product_count(lines: DataFrame) -> DataFrame:
    """Add ``units_in_order``, the number of distinct products in the line's order."""
    counts = lines.groupBy(*ORDER_KEY).agg(
        count_distinct("partnumber").alias("units_in_order")
    )
    return lookup_join(lines, counts, ORDER_KEY)
