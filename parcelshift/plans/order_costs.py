"""Aggregate package costs to one row per period and order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelshift.functions.columns import indicator, alias_columns
from parcelshift.plans.charges import COMPONENTS
from parcelshift.plans.keys import ORDER_KEY
from parcelshift.settings import CostRules

VARIABLE_COST_COLUMNS = (
    "vcpo",
    "vcpo_pred",
    "tcpo",
    "tcpo_pred",
    "tcpp",
    "tcpp_predicted",
)


def order_costs(
    package_costs: DataFrame, batches: DataFrame, rules: CostRules
) -> DataFrame:
    """Aggregate reconciled packages by order, keeping only orders routed in the period.

    ``cpo`` and ``cpp`` are shipping cost per order and per package, ``vcpo`` is the sites' variable cost, and
    ``tcpo`` and ``tcpp`` include both. Shipping and total costs are null for an order without an invoiced package.
    Columns marked ``pred``, ``predicted`` or ``exp`` are derived from predictions only.
    """

    def count_packages(condition: str) -> str:
        return f"sum(if({condition}, n_predictions, 0))"

    n_invoiced = count_packages("invoiced = 1")
    agg_exprs = {
        "cpo": "sum(cost)",
        "cpo_predicted": "sum(cost_pred)",
        "cpp": f"try_divide(sum(cost), {n_invoiced})",
        "cpp_predicted": "try_divide(sum(cost_pred), sum(n_priced))",
        **{name: f"sum({name})" for name in COMPONENTS},
        "num_shipments_order": n_invoiced,
        "num_shipments_order_pred": "sum(n_priced)",
        "num_shipments_order_fedex": count_packages("carrier = 'fedex'"),
        "num_shipments_order_ontrac": count_packages("carrier = 'ontrac'"),
        "num_shipments_order_pred_fedex": "sum(n_priced_fedex)",
        "num_shipments_order_pred_ontrac": "sum(n_priced_ontrac)",
        "ship_weight": "sum(ship_weight)",
        "ship_weight_predicted": "sum(ship_weight_pred)",
        "actual_weight": "sum(actual_weight)",
        "actual_weight_pred": "sum(actual_weight_pred)",
        "dim_weight": "sum(dim_weight)",
        "dim_weight_pred": "sum(dim_weight_pred)",
        "max_ship_zone": "max(max_zone)",
        "max_ship_zone_exp": "max(max_zone_pred)",
        "avg_ship_zone": "sum(ship_zone) / sum(n_predictions)",
        "avg_ship_zone_exp": "sum(ship_zone_pred) / sum(n_predictions)",
        "upo": "sum(units)",
        "upo_pred": "sum(units_pred)",
        "num_null_invoice": count_packages("null_invoice = 1"),
        "ship_volume": "sum(ship_volume)",
        "oversize_flag": indicator(
            F.sum("oversize_flag") >= rules.min_flagged_packages
        ),
        "handling_flag": indicator(
            F.sum("handling_flag") >= rules.min_flagged_packages
        ),
        "vcpo": "sum(vcpu)",
        "vcpo_pred": "sum(vcpu_pred)",
        "tcpo": "sum(cost) + sum(vcpu)",
        "tcpo_pred": "sum(cost_pred) + sum(vcpu_pred)",
        "tcpp": f"try_divide(sum(cost) + sum(vcpu), {n_invoiced})",
        "tcpp_predicted": "try_divide(sum(cost_pred) + sum(vcpu_pred), sum(n_priced))",
    }
    totals = package_costs.groupBy(*ORDER_KEY).agg(*alias_columns(**agg_exprs))
    return batches.join(totals.hint("merge"), ORDER_KEY).selectExpr(
        *batches.columns, *agg_exprs
    )
