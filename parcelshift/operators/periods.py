"""Assign rows to periods.

Each function keeps the rows that fall in at least one period and adds a ``period`` column, emitting one row per
matching period. All periods therefore share one scan, with their range predicates pushed down to it.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, from_json, get, inline, lit

from parcelshift.settings import Clock, Period


def in_local_hours(
    rows: DataFrame, utc_time: str, periods: Sequence[Period], clock: Clock
) -> DataFrame:
    """Assign periods from ``clock.start_hour`` on their first date to ``clock.end_hour`` (exclusive) on their last."""
    bounds = {
        p.name: (
            clock.to_utc(p.start, clock.start_hour),
            clock.to_utc(p.end, clock.end_hour),
        )
        for p in periods
    }
    return _assign_periods(rows, utc_time, bounds)


def in_local_days(
    rows: DataFrame, utc_time: str, periods: Sequence[Period], clock: Clock
) -> DataFrame:
    """Assign periods that cover whole local days, start and end dates inclusive."""
    bounds = {
        p.name: (clock.to_utc(p.start), clock.to_utc(p.end + timedelta(days=1)))
        for p in periods
    }
    return _assign_periods(rows, utc_time, bounds)


def assign_padded_periods(
    rows: DataFrame,
    date_column: str,
    periods: Sequence[Period],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Assign whole-day periods padded by ``before`` and ``after`` days. ``date_column`` is a date or local wall time."""
    bounds = {
        p.name: (p.start - timedelta(days=before), p.end + timedelta(days=after + 1))
        for p in periods
    }
    return _assign_periods(rows, date_column, bounds)


def _assign_periods(
    rows: DataFrame, column: str, bounds: Mapping[str, tuple[date, date]]
) -> DataFrame:
    """Assign periods using a per-day index, so that each row is checked only against periods overlapping its day."""
    data_type = rows.schema[column].dataType.simpleString()
    first_day = min(start.toordinal() for start, _ in bounds.values())
    by_day: list[list[dict]] = [
        []
        for _ in range(
            first_day, max(stop.toordinal() for _, stop in bounds.values()) + 1
        )
    ]
    for name, (start, stop) in bounds.items():
        for day in range(start.toordinal(), stop.toordinal() + 1):
            by_day[day - first_day].append(
                {"period": name, "_start": str(start), "_stop": str(stop)}
            )
    format_schema = (
        "array<array<struct<period: string, _start: {0}, _stop: {0}>>>".format
    )
    calendar = from_json(lit(json.dumps(by_day)), format_schema("string")).cast(
        format_schema(data_type)
    )

    in_any_period = " OR ".join(
        f"({column} >= {data_type} '{start}' AND {column} < {data_type} '{stop}')"
        for start, stop in _merge_ranges([*bounds.values()])
    )
    return (
        rows.filter(in_any_period)
        .select(
            "*",
            inline(get(calendar, datediff(column, lit(date.fromordinal(first_day))))),
        )
        .filter(f"{column} >= _start AND {column} < _stop AND period IS NOT NULL")
        .drop("_start", "_stop")
    )


def _merge_ranges(ranges: list[tuple[date, date]]) -> list[tuple[date, date]]:
    """Merge overlapping or adjacent half-open ranges."""
    merged: list[tuple[date, date]] = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged
