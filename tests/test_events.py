import random
from datetime import date, datetime, timedelta

import pytest

from parcelshift.jobs.events import event_chain_members, event_study_windows
from parcelshift.plans.events import OPEN_END
from tests.comparing import index_rows_by
from tests.tables import make_sources

CHANGES = [
    ("A", datetime(2023, 3, 1), datetime(2023, 3, 5)),
    ("B", datetime(2023, 3, 15), datetime(2023, 3, 20)),
    ("C", datetime(2023, 3, 29), OPEN_END),
    ("D", datetime(2023, 4, 13), datetime(2023, 4, 20)),
]


def compute_windows(spark, changes, **date_overrides):
    events = [
        dict(event_name=name, valid_from=start, valid_to=end)
        for name, start, end in changes
    ]
    windows_by_event = index_rows_by(
        "event_name",
        event_study_windows(
            spark, make_sources(spark, change_events=events), **date_overrides
        ),
    )
    return {name: row[1:] for name, row in windows_by_event.items()}


def test_chain_excludes_event_exactly_fifteen_days_later(spark):
    chain_window = (3, date(2023, 2, 22), date(2023, 4, 5))
    assert compute_windows(spark, CHANGES * 2) == dict(
        A=chain_window,
        B=chain_window,
        C=chain_window,
        D=(1, date(2023, 4, 6), date(2023, 4, 20)),
    )


def test_chain_membership_includes_all_intervals_and_can_be_asymmetric(spark):
    starts = [("long", 1), ("long", 6), ("long", 12), ("short", 6), ("short", 6)]
    events = [
        dict(event_name=name, valid_from=datetime(2023, month, 1), valid_to=OPEN_END)
        for name, month in starts
    ]
    actual = event_chain_members(
        spark, make_sources(spark, change_events=events)
    ).collect()
    assert sorted(
        (row.event_name, row.member_name, row.valid_from.month, row.is_seed)
        for row in actual
    ) == [
        *(
            (seed, "long", month, seed == "long")
            for seed in ("long", "short")
            for month in (1, 6, 12)
        ),
        ("short", "short", 6, True),
    ]


def test_explicit_dates_override_derived_dates_and_windows_end_before_as_of(spark):
    start, end = date(2023, 1, 1), date(2023, 5, 1)
    assert compute_windows(spark, CHANGES, end=end)["A"] == (3, date(2023, 2, 22), end)
    assert compute_windows(spark, CHANGES, start=start, as_of=date(2023, 4, 1))[
        "A"
    ] == (3, start, date(2023, 3, 31))


def test_reused_event_name_extends_chain_and_skips_intervening_events(spark):
    starts = [
        ("reused", 0),
        ("reused", 100),
        ("between", 50),
        *((f"step {n}", 100 + 14 * n) for n in range(1, 16)),
    ]
    first_day = datetime(2020, 1, 1)
    actual = compute_windows(
        spark,
        [
            (name, first_day + timedelta(day), first_day + timedelta(day + 1))
            for name, day in starts
        ],
    )
    assert {name: window[0] for name, window in actual.items()} == {
        name: 1 if name == "between" else 16 for name, _ in starts
    }


@pytest.mark.parametrize("seed", range(3))
def test_chains_match_brute_force_on_random_events(spark, seed):
    rng = random.Random(seed)
    starts = [
        (
            f"change {rng.randrange(150)}",
            datetime(2018, 1, 1) + timedelta(days=5 * rng.randrange(250)),
        )
        for _ in range(80)
    ]

    def compute_chain_window(names):
        member_starts = [start for name, start in starts if name in names]
        bounds = min(member_starts), max(member_starts)
        neighbors = {
            name
            for name, start in starts
            for bound in bounds
            if abs(start - bound) < timedelta(days=15)
        }
        return (
            (len(names), (bounds[0] - timedelta(days=7)).date(), bounds[1].date())
            if neighbors <= names
            else compute_chain_window(names | neighbors)
        )

    actual = compute_windows(spark, [(name, start, start) for name, start in starts])
    assert actual == {name: compute_chain_window({name}) for name, _ in starts}
