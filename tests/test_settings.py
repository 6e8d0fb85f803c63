import json
from dataclasses import asdict
from datetime import date, datetime
from pathlib import Path

import pytest

from parcelshift import Clock, Estimation, Outcomes, Period, Scope, Study
from parcelshift.sample import SAMPLE_STUDY


def make_study_with_treatment_start(day):
    return Study(
        control=SAMPLE_STUDY.control,
        treatment=Period("treatment", date(2023, 9, day), date(2023, 9, 9)),
    )


def format_period_bounds(periods):
    return [
        (period.start.isoformat()[5:], period.end.isoformat()[5:]) for period in periods
    ]


def test_weeks_share_boundary_dates_and_extend_past_period_end_unless_clipped():
    period = Period("p", date(2023, 9, 2), date(2023, 9, 11))
    assert format_period_bounds(period.weeks()) == [
        ("09-02", "09-09"),
        ("09-09", "09-16"),
    ]
    assert format_period_bounds(period.weeks(clip=True)) == [
        ("09-02", "09-09"),
        ("09-09", "09-11"),
    ]


def test_months_are_full_calendar_months_starting_before_period_end():
    assert format_period_bounds(
        Period("p", date(2023, 1, 15), date(2023, 3, 1)).months()
    ) == [("01-01", "01-31"), ("02-01", "02-28")]


def test_utc_conversion_handles_daylight_saving():
    assert Clock().to_utc(date(2023, 9, 11), 6) == datetime(2023, 9, 11, 10)
    assert Clock().to_utc(date(2023, 11, 5), 6) == datetime(2023, 11, 5, 11)


@pytest.mark.parametrize(
    ("make", "message"),
    [
        (
            lambda: Period("p", date(2023, 9, 2), date(2023, 9, 2)),
            "start before it ends",
        ),
        (lambda: make_study_with_treatment_start(5), "before control ends"),
        (lambda: Scope(business_unit="core"), "business_unit"),
        (lambda: Scope(item_type="FROZEN"), "item_type"),
        (lambda: Outcomes(basis="guess"), "basis"),
        (lambda: Estimation(estimand="LATE"), "estimand"),
        (lambda: Estimation(folds=1), "two folds"),
        (lambda: Clock(start_hour=24), "hours"),
    ],
)
def test_invalid_settings_are_rejected(make, message):
    with pytest.raises(ValueError, match=message):
        make()


def test_treatment_may_start_on_the_day_control_ends():
    assert make_study_with_treatment_start(6).treatment.start.day == 6


def test_example_config_matches_sample_study():
    example_study = Study.from_toml(
        Path(__file__).parents[1] / "examples" / "study.toml"
    )
    assert json.dumps(asdict(example_study), default=str) == json.dumps(
        asdict(SAMPLE_STUDY), default=str
    )
    assert example_study.data_settings() == SAMPLE_STUDY.data_settings()


def test_study_requires_periods_and_does_not_default_to_sample_values():
    with pytest.raises(TypeError, match="control"):
        Study(event_name="mine")
    study = make_study_with_treatment_start(6)
    scope = study.scope
    assert not (
        scope.denied_sites
        or scope.forced_sites
        or scope.foreign_accounts
        or study.cost_rules.site_rates
    )
    assert study.reports.today == date.today()
