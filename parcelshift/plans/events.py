"""Study windows around operational change events."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    to_date,
    when,
)

from parcelshift.functions.columns import alias_columns
from parcelshift.functions.dates import timestamp_ntz_literal
from parcelshift.operators.joins import lookup_join, range_join
from parcelshift.sources.scratch import materialize

OPEN_END = datetime(2099, 12, 31)
CHAIN_DAYS = 15
MARGIN_DAYS = 7

_STEPS_PER_PASS = 6


def is_open_ended(valid_to_col: str) -> Column:
    return col(valid_to_col) == timestamp_ntz_literal(OPEN_END)


def filter_events_by_start(events: DataFrame, start: date, end: date) -> DataFrame:
    """Return distinct events that begin between 00:00 on ``start`` and 00:00 on ``end``, inclusive."""
    bounds = (
        timestamp_ntz_literal(datetime.combine(day, time())) for day in (start, end)
    )
    return events.filter(col("valid_from").between(*bounds)).distinct()


def compute_study_windows(
    events: DataFrame, as_of: date, start: date | None = None, end: date | None = None
) -> DataFrame:
    """For each event, compute the size and study window of its chain: the events too close to analyze separately.

    A chain is seeded with one event name and iteratively adds every name with a start less than ``CHAIN_DAYS`` from
    its earliest or latest start. The window begins a week before the earliest start. It ends when the last event
    ends, or a week after the latest start if any event is open-ended, capped at the day before ``as_of``. An
    explicit ``start`` or ``end`` overrides the derived value. ``event_date`` is the event's own first start date.
    """
    chains, member_starts = _build_chains(events)
    chain_stats = member_starts.groupBy("stretches").agg(
        *alias_columns(n_events="count(DISTINCT event_name)", last_end="max(last_end)")
    )
    derived_end = when(
        is_open_ended("last_end"), date_add("latest", MARGIN_DAYS)
    ).otherwise(to_date("last_end"))
    return lookup_join(chains, chain_stats, ["stretches"]).select(
        "event_name",
        "event_date",
        "n_events",
        *alias_columns(
            start_date=lit(start) if start else date_sub("earliest", MARGIN_DAYS),
            end_date=least(
                lit(end) if end else derived_end, lit(as_of - timedelta(days=1))
            ),
        ),
    )


def get_chain_members(events: DataFrame) -> DataFrame:
    """Return the distinct validity intervals of each event's chain members, as defined in ``compute_study_windows``."""
    chains, member_starts = _build_chains(events)
    members = (
        member_starts.select("stretches", "event_name")
        .distinct()
        .join(events.distinct(), "event_name")
    )
    return lookup_join(
        chains,
        members.withColumnRenamed("event_name", "member_name"),
        ["stretches"],
        "inner",
    ).selectExpr(
        "event_name",
        "member_name",
        "valid_from",
        "valid_to",
        "event_name = member_name AS is_seed",
    )


def _build_chains(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each event's expanded span with its merged intervals (``stretches``), and the event starts within them.

    Events with equivalent chains share a ``stretches`` value, so members are resolved once per distinct value.
    """
    spans = events.groupBy("event_name").agg(
        *alias_columns(
            earliest="min(valid_from)",
            latest="max(valid_from)",
            last_end="max(valid_to)",
        )
    )
    event_starts = (
        events.select("event_name", "valid_from").distinct().join(spans, "event_name")
    )
    chains = _expand_chains(
        spans, materialize(_compute_neighbor_bounds(event_starts))
    ).withColumn("stretches", _merge_anchor_intervals("anchors"))
    intervals = chains.select("stretches").distinct().select("*", inline("stretches"))
    matched_starts = range_join(
        event_starts, intervals, "valid_from", "after", "before"
    )
    return chains, matched_starts.filter("after < valid_from AND valid_from < before")


def _compute_neighbor_bounds(event_starts: DataFrame) -> DataFrame:
    """For each start time, compute the earliest and latest start across event names with a neighboring start.

    Time is bucketed into blocks of ``CHAIN_DAYS``. Neighbors fall in the same block, the end of the previous block
    or the beginning of the next, so running min/max windows find the bounds without a self-join.
    """
    microseconds = "bigint(cast(valid_from - TIMESTAMP_NTZ '0001-01-01' AS DECIMAL(20, 6)) * 1000000)"
    block_length = timedelta(days=CHAIN_DAYS) // timedelta(microseconds=1)
    replicated_starts = (
        event_starts.groupBy("valid_from")
        .agg(*alias_columns(earliest="min(earliest)", latest="max(latest)"))
        .withColumn("side", explode(lit([-1, 0, 1])))
        .selectExpr(
            "*",
            f"{microseconds} DIV {block_length} - side AS block",
            f"{microseconds} % {block_length} AS at",
        )
    )
    block_window = Window.partitionBy("block")
    windows_by_side = {
        -1: block_window.orderBy(desc("at")).rangeBetween(
            Window.unboundedPreceding, -1
        ),
        0: block_window,
        1: block_window.orderBy("at").rangeBetween(Window.unboundedPreceding, -1),
    }

    def aggregate_by_side(agg_func: str, column: str) -> list[Column]:
        return [
            expr(f"{agg_func}(if(side = {side}, {column}, NULL))").over(window)
            for side, window in windows_by_side.items()
        ]

    bounds = struct(
        *alias_columns(
            back=least(*aggregate_by_side("min", "earliest")),
            ahead=greatest(*aggregate_by_side("max", "latest")),
        )
    )
    return (
        replicated_starts.withColumn("reach", bounds)
        .filter("side = 0")
        .select("valid_from", "reach")
    )


def _expand_chains(spans: DataFrame, neighbor_bounds: DataFrame) -> DataFrame:
    """Iteratively expand each event's span to the neighbor bounds of its endpoints until all spans converge.

    Each iteration carries only the current endpoints and those visited so far (``anchors``), not the member names.
    """
    earliest_expr = "least(earliest, one.back, other.back)"
    latest_expr = "greatest(latest, one.ahead, other.ahead)"
    chains = spans.selectExpr(
        "event_name",
        "date(earliest) AS event_date",
        "earliest",
        "latest",
        "array(earliest, latest) AS anchors",
    )
    while True:
        for _ in range(_STEPS_PER_PASS):
            chains = (
                chains.join(neighbor_bounds.toDF("earliest", "one"), "earliest")
                .join(neighbor_bounds.toDF("latest", "other"), "latest")
                .selectExpr(
                    "event_name",
                    "event_date",
                    f"{earliest_expr} AS earliest",
                    f"{latest_expr} AS latest",
                    f"sort_array(array_union(anchors, array({earliest_expr}, {latest_expr}))) AS anchors",
                    f"{earliest_expr} < earliest OR {latest_expr} > latest AS moved",
                )
            )
        chains = materialize(chains)
        if chains.filter("moved").isEmpty():
            return chains


def _merge_anchor_intervals(anchors_col: str) -> Column:
    """Merge the open intervals extending ``CHAIN_DAYS`` on either side of each anchor. Anchors must be sorted."""
    radius = f"INTERVAL {CHAIN_DAYS} DAYS"

    def build_bounds_sql(sign: str) -> str:
        is_boundary = f"coalesce(abs(anchor - get({anchors_col}, i {sign} 1)) >= 2 * {radius}, true)"
        return f"transform(filter({anchors_col}, (anchor, i) -> {is_boundary}), anchor -> anchor {sign} {radius})"

    return expr(
        f"zip_with({build_bounds_sql('-')}, {build_bounds_sql('+')}, (after, before) -> struct(after, before))"
    )
