"""Jobs that analyze the operational change log to find eligible events, their study windows and confounders."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, least

from parcelshift.functions.columns import alias_columns
from parcelshift.functions.dates import local_time, timestamp_ntz_literal
from parcelshift.operators.joins import range_join
from parcelshift.plans import events
from parcelshift.plans.charges import priced_predictions
from parcelshift.plans.routing import routed_items
from parcelshift.sample import SAMPLE_STUDY
from parcelshift.settings import Study
from parcelshift.sources.scratch import materialize
from parcelshift.sources.tables import Data, Sources


def event_study_windows(
    spark: SparkSession,
    data: Data,
    study: Study = SAMPLE_STUDY,
    as_of: date | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Chain change events that start too close together to analyze separately, and compute their study windows.

    All windows end before ``as_of``, which defaults to ``study.reports.today``.
    """
    change_events = Sources.of(spark, data)["change_events"]
    return events.compute_study_windows(
        change_events, as_of or study.reports.today, start, end
    ).drop("event_date")


def event_chain_members(spark: SparkSession, data: Data) -> DataFrame:
    """List each change event's confounders: all intervals of the events chained to it."""
    return events.get_chain_members(Sources.of(spark, data)["change_events"])


def concurrent_events(
    spark: SparkSession, data: Data, study: Study = SAMPLE_STUDY
) -> DataFrame:
    """List potentially confounding change events that start during the study, with the routed order count for each.

    Routings are first deduplicated by order and timestamp, and event intervals are clipped to the latest routing time.
    """
    sources = Sources.of(spark, data)
    changes = materialize(
        events.filter_events_by_start(sources["change_events"], *study.dates)
    )
    routings = materialize(
        routed_items(sources["order_items"], study.scope)
        .filter(
            col("batch_dttm")
            >= timestamp_ntz_literal(study.clock.to_utc(study.control.start))
        )
        .select(
            "order_id", local_time("batch_dttm", study.clock.zone).alias("routed_at")
        )
        .distinct()
    )
    max_routed_at = routings.agg(F.max("routed_at")).first()[0] or datetime.min
    clipped_changes = changes.withColumn(
        "last", least("valid_to", timestamp_ntz_literal(max_routed_at))
    )
    order_counts = (
        range_join(
            routings,
            clipped_changes,
            "routed_at",
            "valid_from",
            "last",
            spread_by="order_id",
        )
        .filter("routed_at < valid_to")
        .groupBy(*changes.columns)
        .agg(count_distinct("order_id").alias("n_orders"))
    )
    return changes.join(order_counts, changes.columns, "left").select(
        *changes.columns,
        *alias_columns(
            open_ended=events.is_open_ended("valid_to"), n_orders="zeroifnull(n_orders)"
        ),
    )


def event_cost_comparison(
    spark: SparkSession,
    data: Data,
    study: Study = SAMPLE_STUDY,
    as_of: date | None = None,
) -> DataFrame:
    """Compare predicted package costs before and after every change event, each within its own study window.

    Predictions are pre-aggregated by day, so the cost of processing them does not grow with the number of events.
    """
    sources = Sources.of(spark, data)
    study_windows = events.compute_study_windows(
        sources["change_events"], as_of or study.reports.today
    )
    daily_totals = (
        priced_predictions(sources["predicted_costs"], study)
        .groupBy("ship_date")
        .agg(*alias_columns(n="count(*)", total="sum(cost)"))
    )
    before_filter = "FILTER (WHERE ship_date < event_date)"
    after_filter = "FILTER (WHERE ship_date >= event_date)"
    return (
        range_join(
            daily_totals,
            study_windows,
            "ship_date",
            "start_date",
            "end_date",
            keep_empty=True,
        )
        .groupBy("event_name", "event_date")
        .agg(
            *alias_columns(
                n_before=f"zeroifnull(sum(n) {before_filter})",
                n_after=f"zeroifnull(sum(n) {after_filter})",
                mean_before=f"sum(total) {before_filter} / sum(n) {before_filter}",
                mean_after=f"sum(total) {after_filter} / sum(n) {after_filter}",
            )
        )
        .withColumn("difference", expr("mean_after - mean_before"))
    )
