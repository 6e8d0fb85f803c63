"""Build the model table from order facts. All comparisons and models run on this table.

The order of the steps matters: cost basis, the caller's filter, labels and daily volume, cleaning, scaling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from parcelshift.functions.columns import indicator, alias_columns
from parcelshift.functions.dates import is_weekend
from parcelshift.functions.geography import STATES
from parcelshift.operators.features import one_hot, standardize, with_daily_volume
from parcelshift.operators.folds import hash_fold
from parcelshift.operators.profiles import any_null_condition
from parcelshift.plans.routes import with_region
from parcelshift.plans.routing import with_treatment
from parcelshift.settings import Estimation, Outcomes, Study
from parcelshift.sources.scratch import materialize

METRICS = ("cpo", "cpp")

# The fact columns that each cost basis uses in place of the invoiced ones.
BASIS_COLUMNS = {
    "invoice": {},
    "predicted": {
        "cpo": "cpo_predicted",
        "cpp": "cpp_predicted",
        "tcpo": "tcpo_pred",
        "tcpp": "tcpp_predicted",
        "upo": "upo_pred",
        "num_shipments_order": "num_shipments_order_pred",
        "num_shipments_order_fedex": "num_shipments_order_pred_fedex",
        "num_shipments_order_ontrac": "num_shipments_order_pred_ontrac",
        "max_ship_zone": "max_ship_zone_exp",
        "avg_ship_zone": "avg_ship_zone_exp",
        "ship_weight": "ship_weight_predicted",
        "actual_weight": "actual_weight_pred",
        "dim_weight": "dim_weight_pred",
    },
    "inspector": {
        "cpo": "cpo_shipment_inspector",
        "cpp": "cpp_shipment_inspector",
        "tcpo": "tcpo_shipment_inspector",
        "tcpp": "tcpp_shipment_inspector",
        "ship_weight": "ship_weight_si",
        "upo": "upo_si",
    },
    "inspector_estimate": {
        "cpo": "cpo_est_shipment_inspector",
        "cpp": "cpp_est_shipment_inspector",
        "tcpo": "tcpo_est_shipment_inspector",
        "tcpp": "tcpp_est_shipment_inspector",
    },
}

# Orders with a null in any of these are excluded from the model table, unless the study sets its own required columns.
ANALYSIS_COLUMNS = tuple("""
    period order_id batch_id batch_date batch_hour treated
    cpo cpp base_cost fuel_surch residential_surch handling_surch
    actual_weight ship_weight dim_weight oversize_flag handling_flag upo
    num_shipments_order num_shipments_order_fedex num_shipments_order_ontrac num_null_invoice num_orders_day
    max_ship_zone avg_ship_zone min_zone num_lz_fc
    num_lz_fc_assort_shipcomplete ship_complete_assort_lzfc lz_fc_assort_all_fc
    min_zone_inv num_lz_fc_inv_shipcomplete ship_complete_inv_lzfc lz_fc_inv_all_fc percent_inv_lzfc
    singles dow_weekend handling_surch_ind residential_surch_ind min_zone_has_inv
    """.split())
_ROW_COLUMNS = tuple(name for name in ANALYSIS_COLUMNS if name != "num_orders_day")
SCALED_COLUMNS = ("ship_weight", "actual_weight", "dim_weight", "upo", "batch_hour")
MODEL_COLUMNS = (
    *ANALYSIS_COLUMNS,
    *(f"{name}_scaled" for name in SCALED_COLUMNS),
    "carrier_fedex",
    "carrier_ontrac",
)

ORDER_COVARIATES = (*MODEL_COLUMNS[len(ANALYSIS_COLUMNS) :], "singles", "dow_weekend")
PACKAGE_COVARIATES = (
    "num_shipments_order",
    "num_shipments_order_fedex",
    "num_shipments_order_ontrac",
)
ROUTE_COVARIATES = ("min_zone", "num_lz_fc")
INVENTORY_COVARIATES = (
    "ship_complete_assort_lzfc",
    "num_lz_fc_assort_shipcomplete",
    "lz_fc_assort_all_fc",
    "min_zone_has_inv",
    "min_zone_inv",
    "ship_complete_inv_lzfc",
    "num_lz_fc_inv_shipcomplete",
    "lz_fc_inv_all_fc",
    "percent_inv_lzfc",
)
STATE_COVARIATES = tuple(f"state_{state.lower()}" for state in STATES)
_NON_COVARIATE_COLUMNS = (
    "period",
    "order_id",
    "batch_id",
    "batch_date",
    "treated",
    *METRICS,
)

# Exclusion rules for complete orders, in evaluation order. The last rule checks the cost including packaging.
CLEANING_RULES = {
    "no_weight": "ship_weight <= 0 OR actual_weight <= 0",
    "underweight": "ship_weight - actual_weight <= -1",
    "no_cost": "cpo <= 0",
}


def covariates(estimation: Estimation, metric: str = METRICS[0]) -> tuple[str, ...]:
    """Return the metric's configured covariates, defaulting to the enabled groups plus the package counts."""
    _require_known("outcome", estimation.covariates, METRICS)
    allowed = set(MODEL_COLUMNS + STATE_COVARIATES).difference(_NON_COVARIATE_COLUMNS)
    _require_known(
        "covariate",
        [*estimation.covariates.get(metric, ()), *estimation.dropped_covariates],
        allowed,
    )
    if metric in estimation.covariates:
        return tuple(dict.fromkeys(estimation.covariates[metric]))
    groups = (
        ORDER_COVARIATES,
        ROUTE_COVARIATES if estimation.with_routes else (),
        INVENTORY_COVARIATES if estimation.with_inventory else (),
        STATE_COVARIATES if estimation.with_states else (),
    )
    selected = [
        name
        for group in groups
        for name in group
        if name not in estimation.dropped_covariates
    ]
    return (*selected, *PACKAGE_COVARIATES)


def get_all_covariates(estimation: Estimation) -> tuple[str, ...]:
    """Return the distinct covariates across all metrics."""
    return tuple(
        dict.fromkeys(
            name for metric in METRICS for name in covariates(estimation, metric)
        )
    )


def required_columns(study: Study) -> tuple[str, ...]:
    """Return the columns that must be non-null: those the study requires plus those its models use."""
    configured = study.outcomes.required_columns
    if configured is None:
        return _ROW_COLUMNS
    _require_known("required column", configured, ANALYSIS_COLUMNS)
    model_inputs = (
        name.replace("carrier_", "num_shipments_order_")
        for name in get_all_covariates(study.estimation)
    )
    required = {
        *configured,
        *METRICS,
        *(name.removesuffix("_scaled") for name in model_inputs),
    }
    return tuple(name for name in _ROW_COLUMNS if name in required)


def _require_known(kind: str, names: Iterable[str], allowed: Iterable[str]) -> None:
    if unknown := sorted(set(names).difference(allowed)):
        raise ValueError(f"unknown {kind}: {', '.join(unknown)}")


def get_basis_substitutions(outcomes: Outcomes) -> dict[str, str]:
    """Map each column overridden by the outcome settings to the fact column that replaces it."""
    substitutions = dict(BASIS_COLUMNS[outcomes.basis])
    if outcomes.with_variable_cost:
        substitutions |= {
            metric: substitutions.get(f"t{metric}", f"t{metric}") for metric in METRICS
        }
    return substitutions


def apply_cost_basis(facts: DataFrame, outcomes: Outcomes) -> DataFrame:
    substitutions = get_basis_substitutions(outcomes)
    missing = sorted(set(substitutions.values()) - set(facts.columns))
    if missing:
        raise ValueError(
            f"the facts lack {', '.join(missing)}, which the {outcomes.basis} cost basis needs"
        )
    return facts.withColumns(
        {name: expr(source) for name, source in substitutions.items()}
    )


def label_orders(facts: DataFrame, study: Study) -> DataFrame:
    """Add each order's treatment arm and indicator flags. A flag is 0 when its inputs are null."""
    return with_treatment(facts, study).select(
        "*",
        *alias_columns(
            dow_weekend=indicator(is_weekend("batch_date")),
            handling_surch_ind=indicator("handling_surch > 0"),
            residential_surch_ind=indicator("residential_surch > 0"),
            min_zone_has_inv=indicator("min_zone = min_zone_inv"),
        ),
    )


def flag_invalid_orders(
    labelled_df: DataFrame, packaging_cost: float | Column, required: Sequence[str]
) -> DataFrame:
    """Add packaging cost to both metrics and set ``dropped_by`` to the first cleaning rule an order fails, if any."""
    packaging = lit(packaging_cost)
    rules = {"incomplete": any_null_condition(required), **CLEANING_RULES}
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{rule}'" for rule, condition in rules.items()
    )
    return labelled_df.withColumns(
        {
            "cpo": col("cpo") + packaging * col("num_shipments_order"),
            "cpp": col("cpp") + packaging,
        }
    ).withColumn("dropped_by", expr(f"CASE {when_clauses} END"))


def filter_valid_orders(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter("dropped_by IS NULL").drop("dropped_by")


def build_quality_report(flagged_df: DataFrame) -> DataFrame:
    """Count data quality issues per treatment arm, each among the orders that passed the preceding rules."""
    is_complete = "dropped_by IS DISTINCT FROM 'incomplete'"
    has_weight = "dropped_by IS DISTINCT FROM 'no_weight'"
    return flagged_df.groupBy("treated").agg(
        *alias_columns(
            n_orders="count(*)",
            one_uninvoiced="count_if(num_null_invoice = 1)",
            incomplete="count_if(dropped_by = 'incomplete')",
            zero_actual_weight=f"count_if({is_complete} AND actual_weight = 0)",
            zero_ship_weight=f"count_if({is_complete} AND ship_weight = 0)",
            zero_units=f"count_if({is_complete} AND {has_weight} AND upo = 0)",
            underweight="count_if(dropped_by = 'underweight')",
            zero_cost="count_if(dropped_by = 'no_cost' AND cpo = 0)",
            n_kept="count_if(dropped_by IS NULL)",
        )
    )


class ModelPlan:
    """The intermediate tables between order facts and the models.

    ``checked`` and ``clean`` are row-level transformations, so a single aggregation computes the facts only once.
    The others need several passes, so they materialize the labelled orders unless the facts are already ``saved``.
    ``routes`` loads the routes table and is called only if destination states are among the covariates.
    """

    def __init__(
        self,
        facts: DataFrame,
        study: Study,
        saved: bool = False,
        routes: Callable[[], DataFrame] | None = None,
    ) -> None:
        self.facts = facts
        self.study = study
        self.saved = saved
        self.covariates = get_all_covariates(study.estimation)
        self.with_states = not set(STATE_COVARIATES).isdisjoint(self.covariates)
        self.columns = MODEL_COLUMNS + STATE_COVARIATES * self.with_states
        self._required = required_columns(study)
        self._routes = routes

    @cached_property
    def _labelled_rows(self) -> DataFrame:
        outcomes = self.study.outcomes
        filtered_df = apply_cost_basis(self.facts, outcomes).filter(
            outcomes.row_filter or "true"
        )
        return label_orders(filtered_df, self.study).selectExpr(
            *_ROW_COLUMNS, "zipcode"
        )

    @cached_property
    def checked(self) -> DataFrame:
        return flag_invalid_orders(
            self._labelled_rows, self.study.outcomes.packaging_cost, self._required
        )

    @cached_property
    def clean(self) -> DataFrame:
        """The model table's orders, without the columns that depend on other rows."""
        return filter_valid_orders(self.checked)

    @cached_property
    def _saved_rows(self) -> DataFrame:
        return self._labelled_rows if self.saved else materialize(self._labelled_rows)

    @cached_property
    def labelled(self) -> DataFrame:
        """All selected orders with their labels and daily volume, before any cleaning."""
        return with_daily_volume(self._saved_rows, "batch_date", "num_orders_day")

    @cached_property
    def unscaled(self) -> DataFrame:
        return filter_valid_orders(
            flag_invalid_orders(
                self.labelled, self.study.outcomes.packaging_cost, self._required
            )
        ).select(
            "*",
            *alias_columns(
                carrier_fedex="int(num_shipments_order_fedex > 0)",
                carrier_ontrac="int(num_shipments_order_ontrac > 0)",
                fold=hash_fold(
                    "order_id", self.study.estimation.folds, self.study.estimation.seed
                ),
            ),
        )

    @cached_property
    def table(self) -> DataFrame:
        """The model table, materialized once: ``columns`` plus each order's ``fold`` and ``zipcode``."""
        table = standardize(self.unscaled, SCALED_COLUMNS)
        if self.with_states:
            table = one_hot(
                with_region(table, self._routes()), "state_code", STATES, "state"
            )
        return materialize(table.selectExpr(*self.columns, "fold", "zipcode"))

    def cleaning_counts(self) -> dict[str, int]:
        """Return the number of orders dropped by each cleaning rule and the number ``kept``."""
        count_exprs = {
            rule: f"count_if(dropped_by = '{rule}')"
            for rule in ("incomplete", *CLEANING_RULES)
        }
        flagged_df = flag_invalid_orders(
            self._saved_rows, self.study.outcomes.packaging_cost, self._required
        )
        return (
            flagged_df.agg(
                *alias_columns(**count_exprs, kept="count_if(dropped_by IS NULL)")
            )
            .first()
            .asDict()
        )
