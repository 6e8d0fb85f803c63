"""Study settings. Values are validated on construction, before any table is read."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

BUSINESS_UNITS = ("Core", "Pharmacy", "Health")
COST_BASES = ("invoice", "predicted", "inspector", "inspector_estimate")
ESTIMANDS = ("ATE", "ATTE")
PROPENSITY_MODELS = ("boosted", "logistic")
TRAINERS = ("shared", "mllib")

# Supported item types, mapped to their codes in the routes table.
ROUTE_ITEM_TYPES = {"NORMAL": "N"}


def require_choice(setting: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise ValueError(
            f"{setting} must be one of {', '.join(choices)}, not {value!r}"
        )


@dataclass(frozen=True)
class Period:
    """A named date range. Each step specifies whether the bounds are whole days or apply at a given hour."""

    name: str
    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"period {self.name!r} must start before it ends, got {self.start} to {self.end}"
            )

    def weeks(self, clip: bool = False) -> tuple[Period, ...]:
        """Split the period into seven-day ranges named by start date. Each ends on the next one's start date.

        The last week may extend past the end of the period unless ``clip`` is set.
        """
        weeks = []
        for offset in range(0, (self.end - self.start).days, 7):
            start = self.start + timedelta(days=offset)
            end = start + timedelta(days=7)
            weeks.append(
                Period(start.isoformat(), start, min(end, self.end) if clip else end)
            )
        return tuple(weeks)

    def months(self) -> tuple[Period, ...]:
        """Return full calendar months, from the one containing ``start`` to the last that begins before ``end``."""
        months = []
        month_start = self.start.replace(day=1)
        while month_start < self.end:
            next_month_start = (month_start + timedelta(days=31)).replace(day=1)
            months.append(
                Period(
                    month_start.isoformat(),
                    month_start,
                    next_month_start - timedelta(days=1),
                )
            )
            month_start = next_month_start
        return tuple(months)


@dataclass(frozen=True)
class Clock:
    """The local time zone and the local hours for period start, period end and cutover."""

    zone: str = "America/New_York"
    start_hour: int = 6
    end_hour: int = 6
    cutover_hour: int = 6

    def __post_init__(self) -> None:
        ZoneInfo(self.zone)
        if not all(
            0 <= hour <= 23
            for hour in (self.start_hour, self.end_hour, self.cutover_hour)
        ):
            raise ValueError("hours must lie between 0 and 23")

    def to_utc(self, day: date, hour: int = 0) -> datetime:
        """Convert a local date and hour to a naive UTC datetime."""
        return (
            datetime.combine(day, time(hour), ZoneInfo(self.zone))
            .astimezone(UTC)
            .replace(tzinfo=None)
        )


@dataclass(frozen=True)
class Scope:
    """Source row filters. ``padding_days`` widens periods to include rows dated differently from their batch."""

    business_unit: str = "Core"
    item_type: str = "NORMAL"
    denied_sites: Collection[str] = ()
    forced_sites: Collection[str] = ()
    foreign_accounts: Collection[str] = ()
    excluded_segments: Collection[str] = ("Dropship", "Pharmacy")
    padding_days: int = 10

    def __post_init__(self) -> None:
        require_choice("business_unit", self.business_unit, BUSINESS_UNITS)
        require_choice("item_type", self.item_type, ROUTE_ITEM_TYPES)

    @property
    def route_item_type(self) -> str:
        return ROUTE_ITEM_TYPES[self.item_type]


@dataclass(frozen=True)
class CostRules:
    """Cost calculation parameters. An order is flagged if it has at least ``min_flagged_packages`` flagged packages.

    ``site_rates`` holds per-site overrides of the default variable cost, in dollars per item.
    """

    oversize_code: int = 2869
    fedex_dim_divisor: float = 166.0
    ontrac_dim_divisor: float = 1.0
    site_rates: Mapping[str, float] = field(default_factory=dict)
    default_site_rate: float = 1.10
    min_flagged_packages: int = 2


@dataclass(frozen=True)
class Outcomes:
    """Settings for computing the two cost outcomes. ``row_filter`` is a Spark SQL predicate on the order facts.

    Orders with a null in any of the ``required_columns`` (by default, all analysis columns) are dropped. Columns
    used by the models are always required.
    """

    basis: str = "invoice"
    with_variable_cost: bool = True
    packaging_cost: float = 1.3
    row_filter: str | None = None
    required_columns: Collection[str] | None = None

    def __post_init__(self) -> None:
        require_choice("basis", self.basis, COST_BASES)


@dataclass(frozen=True)
class Estimation:
    """Settings for the estimand, the covariates to control for and the nuisance models.

    The ``shared`` trainer fits all boosted models in the same passes over the orders; ``mllib`` fits each separately.
    ``covariates`` can map ``cpo`` or ``cpp`` to an explicit list that overrides the enabled covariate groups.
    """

    estimand: str = "ATE"
    propensity_model: str = "boosted"
    trainer: str = "shared"
    with_routes: bool = True
    with_inventory: bool = True
    with_states: bool = False
    dropped_covariates: Collection[str] = ("dow_weekend", "batch_hour_scaled")
    covariates: Mapping[str, Sequence[str]] = field(default_factory=dict)
    outcome_trees: int = 200
    outcome_depth: int = 4
    propensity_trees: int = 100
    folds: int = 5
    clip: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        require_choice("estimand", self.estimand, ESTIMANDS)
        require_choice("propensity_model", self.propensity_model, PROPENSITY_MODELS)
        require_choice("trainer", self.trainer, TRAINERS)
        if self.folds < 2:
            raise ValueError("cross-fitting needs at least two folds")
        if not 0 < self.clip < 0.5:
            raise ValueError("clip must lie strictly between 0 and 0.5")


@dataclass(frozen=True)
class Reports:
    """Date settings for jobs that are not limited to the two study periods.

    ``as_of`` is the reference date and defaults to today. ``costs`` and ``spend`` are the inclusive date ranges of
    the shipping cost and spend reports, and default to the study's date range.
    """

    as_of: date | None = None
    costs: Sequence[date] | None = None
    spend: Sequence[date] | None = None

    @property
    def today(self) -> date:
        return self.as_of or date.today()


@dataclass(frozen=True, kw_only=True)
class Study:
    """A before-and-after study of a single change that takes effect on the first day of the treatment period."""

    event_name: str = "change"
    control: Period
    treatment: Period
    weekly: bool = False
    clock: Clock = field(default_factory=Clock)
    scope: Scope = field(default_factory=Scope)
    cost_rules: CostRules = field(default_factory=CostRules)
    outcomes: Outcomes = field(default_factory=Outcomes)
    estimation: Estimation = field(default_factory=Estimation)
    reports: Reports = field(default_factory=Reports)

    def __post_init__(self) -> None:
        if self.treatment.start < self.control.end:
            raise ValueError(
                f"treatment starts on {self.treatment.start}, before control ends on {self.control.end}"
            )
        if self.control.name == self.treatment.name:
            raise ValueError("the two periods need different names")

    @property
    def periods(self) -> tuple[Period, Period]:
        return self.control, self.treatment

    @property
    def dates(self) -> tuple[date, date]:
        return self.control.start, self.treatment.end

    def data_settings(self) -> str:
        """Serialize all settings that affect order costs and order facts as canonical JSON, for equality checks."""
        scope = {
            name: value if isinstance(value, str | int) else sorted(value)
            for name, value in vars(self.scope).items()
        }
        settings = {
            "periods": [vars(period) for period in self.periods],
            "weekly": self.weekly,
            "clock": [self.clock.zone, self.clock.start_hour, self.clock.end_hour],
            "scope": scope,
            "cost_rules": vars(self.cost_rules)
            | {"site_rates": dict(self.cost_rules.site_rates)},
        }
        return json.dumps(settings, sort_keys=True, default=str)

    @classmethod
    def from_toml(cls, path: str | Path) -> Study:
        """Load a study from a TOML file with one table per settings group. Only the two periods are required."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        for name in config.keys() & {"control", "treatment"}:
            config[name] = Period(name, **config[name])
        for name in config.keys() & _SETTING_GROUPS.keys():
            config[name] = _SETTING_GROUPS[name](**config[name])
        return cls(**config)


_SETTING_GROUPS = {
    "clock": Clock,
    "scope": Scope,
    "cost_rules": CostRules,
    "outcomes": Outcomes,
    "estimation": Estimation,
    "reports": Reports,
}
