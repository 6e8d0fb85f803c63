"""Build packages from shipment lines and reconcile their invoiced and predicted costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from parcelshift.functions.amounts import site_rate, volume
from parcelshift.functions.carriers import SERVICES, carrier_family
from parcelshift.functions.columns import alias_columns
from parcelshift.operators.periods import assign_padded_periods
from parcelshift.operators.rows import filter_by_value_lists, stack
from parcelshift.plans.charges import COMPONENTS, build_invoice_rank_struct
from parcelshift.plans.keys import PACKAGE_KEY
from parcelshift.plans.sites import SiteNetwork
from parcelshift.settings import CostRules, Period, Scope, Study


def filter_lines_in_scope(
    lines: DataFrame, sites: SiteNetwork, scope: Scope
) -> DataFrame:
    """Return the business unit's tracked, cartonized shipment lines from eligible sites."""
    tracked_lines = lines.withColumnRenamed(
        "shipment_tracking_number", "tracking_number"
    ).filter("tracking_number IS NOT NULL AND cartonization_flag")
    scoped_lines = filter_by_value_lists(
        tracked_lines, allow={"product_company_description": [scope.business_unit]}
    )
    return sites.keep_eligible(scoped_lines, "ffmcenter_name")


def shipment_details(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join shipment lines to products and add each line's volume."""
    line_volume = volume("product_length", "product_width", "product_height") * col(
        "shipment_quantity"
    )
    return lines.join(products, "product_part_number").withColumn(
        "line_volume", line_volume
    )


def aggregate_packages(
    details: DataFrame, periods: Sequence[Period], scope: Scope
) -> DataFrame:
    """Aggregate lines to one row per period and package, for orders placed in or shortly before the period.

    If a package's lines conflict, use the first line sorted by order, site, service and weight.
    """
    first_line = """min(struct(
        order_id, site,
        carrier_code IS NULL, carrier_code,
        shipment_planned_weight IS NULL, shipment_planned_weight AS planned_weight))"""
    return (
        assign_padded_periods(
            details, "order_placed_dttm", periods, before=scope.padding_days
        )
        .groupBy(*PACKAGE_KEY)
        .agg(*alias_columns(line=first_line, item_count="sum(shipment_quantity)"))
        .select(
            *PACKAGE_KEY,
            "line.order_id",
            "line.site",
            "line.carrier_code",
            "line.planned_weight",
            "item_count",
        )
    )


def select_main_invoice_lines(
    charges: DataFrame, shipments: DataFrame, periods: Sequence[Period], scope: Scope
) -> DataFrame:
    """Return one row per period and tracking number, with a column for each carrier's main invoice line.

    Carriers are pivoted to columns so the result is co-partitioned with the packages and joins without a shuffle.
    USPS lines have no date, so they are deduplicated once and assigned only to the periods in which their package
    appears in ``shipments``.
    """
    padding = scope.padding_days
    lines = charges.filter("tracking_number IS NOT NULL").withColumn(
        "line", build_invoice_rank_struct()
    )
    dated_lines = assign_padded_periods(
        lines.filter("carrier != 'usps'"), "charge_date", periods, padding, padding
    )
    usps_shipments = shipments.filter(col("carrier_code").isin(*SERVICES["usps"]))
    usps_lines = (
        stack(
            lines.filter("carrier = 'usps'").select("tracking_number", "line"),
            assign_padded_periods(
                usps_shipments, "order_placed_dttm", periods, before=padding
            ).select(*PACKAGE_KEY),
        )
        .groupBy("tracking_number")
        .agg(*alias_columns(line="max(line)", periods="collect_set(period)"))
        .selectExpr(
            "tracking_number", "explode(periods) AS period", "'usps' AS carrier", "line"
        )
    )
    return (
        stack(dated_lines.select(*usps_lines.columns), usps_lines)
        .groupBy(*PACKAGE_KEY)
        .agg(
            *alias_columns(
                **{
                    carrier: f"max(if(carrier = '{carrier}', line, NULL))"
                    for carrier in SERVICES
                }
            )
        )
    )


def join_invoices(packages: DataFrame, main_lines: DataFrame) -> DataFrame:
    """Add ``shipper`` (the carrier of the package's service) and ``invoice`` (that carrier's main line, if any)."""
    when_clauses = " ".join(f"WHEN '{carrier}' THEN {carrier}" for carrier in SERVICES)
    return (
        packages.withColumn("shipper", carrier_family("carrier_code"))
        .join(main_lines.hint("merge"), PACKAGE_KEY, "left")
        .withColumn("invoice", expr(f"CASE shipper {when_clauses} END"))
        .drop(*SERVICES)
    )


def compute_prediction_measures(
    predictions: DataFrame, periods: Sequence[Period], study: Study
) -> DataFrame:
    """Return one row per period and prediction, with measures that can be aggregated by package."""
    padding = study.scope.padding_days
    rules = study.cost_rules
    tracked_predictions = predictions.filter("tracking_number IS NOT NULL")
    return assign_padded_periods(
        tracked_predictions, "ship_date", periods, padding, padding
    ).select(
        *PACKAGE_KEY,
        "ship_volume",
        "oversize_flag",
        "handling_flag",
        *alias_columns(
            **{
                f"{name}_pred": name
                for name in ("cost", "dim_weight", "ship_zone", *COMPONENTS)
            },
            carrier_pred="if(cost IS NULL, NULL, carrier)",
            max_zone_pred="ship_zone",
            ship_weight_pred="bill_weight",
            known_weight_pred="actual_weight",
            site_rate_pred=site_rate("site", rules.site_rates, rules.default_site_rate),
            n_predictions="1",
            n_unweighed="int(actual_weight IS NULL)",
            n_priced="int(cost IS NOT NULL)",
            n_priced_fedex="int(cost IS NOT NULL AND carrier = 'fedex')",
            n_priced_ontrac="int(cost IS NOT NULL AND carrier = 'ontrac')",
        ),
    )


def aggregate_predictions(measures: DataFrame) -> DataFrame:
    """Aggregate each package's predictions into one row.

    A package counts once per prediction, so pre-aggregating leaves order totals unchanged. Skewed tracking
    numbers with many predictions are partially aggregated before the shuffle.
    """
    sum_exprs = {
        name: f"sum({name})"
        for name in measures.columns
        if name not in (*PACKAGE_KEY, "carrier_pred")
    }
    return measures.groupBy(*PACKAGE_KEY).agg(
        *alias_columns(**{**sum_exprs, "max_zone_pred": "max(max_zone_pred)"})
    )


def join_predictions(packages: DataFrame, measures: DataFrame) -> DataFrame:
    """Join packages to their individual or aggregated predictions, dropping packages without a prediction.

    Fall back to the planned weight when a prediction has no actual weight.
    """
    imputed_weight = "planned_weight * nullifzero(n_unweighed)"
    return measures.join(packages, PACKAGE_KEY).select(
        "*",
        *alias_columns(
            units_pred="item_count * n_predictions",
            vcpu_pred="item_count * site_rate_pred",
            actual_weight_pred=f"coalesce(known_weight_pred + {imputed_weight}, known_weight_pred, {imputed_weight})",
        ),
    )


def reconcile_package_measures(packages: DataFrame, rules: CostRules) -> DataFrame:
    """Choose the invoiced value, the predicted value or zero for each measure of a package.

    A package is invoiced when its invoice cost is non-null. Uninvoiced packages do not contribute to cost, units,
    weights or zone, but their cost components fall back to the predicted amounts.
    """

    def invoice_total(measure: str) -> str:
        return f"invoice.{measure} * n_predictions"

    def if_invoiced(value: str, otherwise: str = "0") -> str:
        return f"if(invoice.cost IS NOT NULL, {value}, {otherwise})"

    return packages.select(
        "*",
        *alias_columns(
            invoiced=if_invoiced("1"),
            null_invoice="int(invoice.base_cost IS NULL)",
            carrier=if_invoiced("shipper", "NULL"),
            cost=invoice_total("cost"),
            vcpu=expr(if_invoiced("units_pred"))
            * site_rate("site", rules.site_rates, rules.default_site_rate),
            units=if_invoiced("units_pred"),
            ship_weight=if_invoiced(invoice_total("bill_weight")),
            actual_weight=if_invoiced(
                f"if(shipper = 'fedex', {invoice_total('actual_weight')}, actual_weight_pred)"
            ),
            dim_weight=if_invoiced(
                f"if(shipper = 'usps', dim_weight_pred, {invoice_total('dim_weight')})"
            ),
            ship_zone=if_invoiced("ship_zone_pred"),
            max_zone=if_invoiced("max_zone_pred"),
            **{
                name: f"zeroifnull({if_invoiced(invoice_total(name), f'{name}_pred')})"
                for name in COMPONENTS
            },
        ),
    )
