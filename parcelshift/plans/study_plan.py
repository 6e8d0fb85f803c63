"""Assemble the pipeline from source tables to order facts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelshift.functions.columns import any_of
from parcelshift.operators.joins import lookup_join
from parcelshift.plans import charges, facts, packages, routes, routing, supply
from parcelshift.plans.keys import ORDER_KEY
from parcelshift.plans.order_costs import order_costs
from parcelshift.plans.sites import SiteNetwork
from parcelshift.session import use_small_tasks
from parcelshift.settings import Period, Study
from parcelshift.sources.tables import Data, Sources

INVOICE_TABLES = ("fedex_invoices", "ontrac_invoices", "usps_invoices")
COST_TABLES = (
    "locations",
    "products",
    "order_items",
    "shipment_lines",
    *INVOICE_TABLES,
    "predicted_costs",
)
NETWORK_TABLES = ("routes", "assortment", "batch_inventory")

_PACKAGES_PER_TASK = 150_000


class StudyPlan:
    """The intermediate tables of a study as lazy DataFrames. Accessing one opens only the sources it depends on.

    All ``periods`` are computed together. They default to the study's two periods.
    """

    def __init__(
        self, sources: Sources, study: Study, periods: Sequence[Period] | None = None
    ) -> None:
        self.sources = sources
        self.study = study
        self.periods = periods or study.periods

    @classmethod
    def of(cls, spark: SparkSession, data: Data, study: Study) -> StudyPlan:
        return cls(Sources.of(spark, data), study)

    @cached_property
    def _in_periods(self) -> StudyPlan:
        """The plan for period-scoped steps. Its sources may be pruned to the data those periods need."""
        load_sources = self.sources.load_for_study
        return (
            StudyPlan(load_sources(self.study), self.study, self.periods)
            if load_sources
            else self
        )

    def open(self, *tables: str) -> None:
        """Open and validate the given tables from the period-scoped sources."""
        self._in_periods.sources.open(*tables)

    def sized_tasks(self) -> AbstractContextManager[None]:
        """Return a context manager that scales the task count with packages and periods to keep task size bounded."""
        predictions = packages.compute_prediction_measures(
            self._in_periods.predicted_charges, self.periods, self.study
        )
        return use_small_tasks(
            predictions.sparkSession,
            math.ceil(predictions.count() / _PACKAGES_PER_TASK),
        )

    def _spread(self, df: DataFrame, date_col: str) -> DataFrame:
        """Rebalance partitions before rows are exploded into many periods.

        Padded weeks overlap, and the task that explodes the rows also partially aggregates them by package. Directly
        after a scan, it would hold several copies of an entire Parquet row group.
        """
        return (
            df.hint("rebalance", "tracking_number", date_col)
            if len(self.periods) > len(self.study.periods)
            else df
        )

    @cached_property
    def sites(self) -> SiteNetwork:
        return SiteNetwork(self.sources["locations"], self.study.scope)

    @cached_property
    def routed_items(self) -> DataFrame:
        return routing.routed_items(self.sources["order_items"], self.study.scope)

    @cached_property
    def latest_batch(self) -> DataFrame:
        return routing.latest_batch(
            self._in_periods.routed_items, self.periods, self.study.clock
        )

    @cached_property
    def latest_lines(self) -> DataFrame:
        return routing.latest_lines(
            self._in_periods.routed_items, self.periods, self.study.clock
        )

    @cached_property
    def shipment_lines(self) -> DataFrame:
        return packages.filter_lines_in_scope(
            self.sources["shipment_lines"], self.sites, self.study.scope
        )

    @cached_property
    def shipment_details(self) -> DataFrame:
        return packages.shipment_details(self.shipment_lines, self.sources["products"])

    @cached_property
    def packages(self) -> DataFrame:
        """Packages of the orders placed in or shortly before each period, whether or not they were routed in it."""
        details = self._spread(self._in_periods.shipment_details, "order_placed_dttm")
        return packages.aggregate_packages(details, self.periods, self.study.scope)

    @cached_property
    def carrier_charges(self) -> DataFrame:
        return charges.carrier_charges(self.sources, self.study)

    @cached_property
    def predicted_charges(self) -> DataFrame:
        return charges.predicted_charges(
            self.sources["predicted_costs"], self.study.scope
        )

    @cached_property
    def invoiced_packages(self) -> DataFrame:
        carrier_charges = self._spread(self._in_periods.carrier_charges, "charge_date")
        shipments = self._in_periods.shipment_lines
        main_lines = packages.select_main_invoice_lines(
            carrier_charges, shipments, self.periods, self.study.scope
        )
        return packages.join_invoices(self.packages, main_lines)

    @cached_property
    def predictions(self) -> DataFrame:
        predicted_charges = self._spread(
            self._in_periods.predicted_charges, "ship_date"
        )
        return packages.compute_prediction_measures(
            predicted_charges, self.periods, self.study
        )

    def with_batch(self, packages_df: DataFrame) -> DataFrame:
        """Filter to packages whose order was routed in the period and add that order's latest batch."""
        return lookup_join(packages_df, self.latest_batch, ORDER_KEY, "inner")

    @cached_property
    def package_costs(self) -> DataFrame:
        """One reconciled row per routed package and prediction."""
        joined_df = packages.join_predictions(
            self.with_batch(self.invoiced_packages), self.predictions
        )
        return packages.reconcile_package_measures(joined_df, self.study.cost_rules)

    @cached_property
    def order_costs(self) -> DataFrame:
        """Order costs. Lines, invoices and predictions each shuffle once by package; batches join at order level."""
        self.open(*COST_TABLES)
        rules = self.study.cost_rules
        prediction_totals = packages.aggregate_predictions(self.predictions)
        joined_df = packages.join_predictions(
            self.invoiced_packages, prediction_totals.hint("merge")
        )
        return order_costs(
            packages.reconcile_package_measures(joined_df, rules),
            self.latest_batch,
            rules,
        )

    @cached_property
    def weekly_order_costs(self) -> DataFrame:
        return facts.label_weeks(self._by_week.order_costs, self.study)

    @cached_property
    def _by_week(self) -> StudyPlan:
        return StudyPlan(self.sources, self.study, facts.get_study_weeks(self.study))

    @cached_property
    def routes(self) -> DataFrame:
        """Eligible routes across all dates."""
        return routes.filter_eligible_routes(
            self.sources["routes"], self.sites, self.study.scope
        )

    @cached_property
    def period_routes(self) -> DataFrame:
        return self.on_period_days(self._in_periods.routes, "route_date")

    @cached_property
    def zone_rings(self) -> DataFrame:
        return routes.zone_rings(self.period_routes)

    @cached_property
    def route_features(self) -> DataFrame:
        return routes.route_features(self.zone_rings)

    @cached_property
    def listings(self) -> DataFrame:
        return supply.collect_listing_sites(
            self.on_period_days(self._in_periods.sources["assortment"], "inv_date"),
            self.sites,
        )

    @cached_property
    def inventory(self) -> DataFrame:
        """Inventory snapshots, filtered to each period's batch id range.

        This is the largest source and has no date column. The range predicates are pushed down to avoid a full scan.
        """
        sources = self._in_periods.sources
        ranges = routing.get_batch_id_ranges(
            sources["order_items"], self.periods, self.study.clock
        )
        return sources["batch_inventory"].filter(
            any_of(col("batch_id").between(*bounds) for bounds in ranges)
        )

    @cached_property
    def stock(self) -> DataFrame:
        return supply.collect_in_stock_sites(self.inventory, self.sites)

    def product_supply(
        self, listings: DataFrame | None = None, stock: DataFrame | None = None
    ) -> DataFrame:
        return supply.product_supply(
            self.latest_lines, self.zone_rings, listings, stock
        )

    @cached_property
    def order_supply(self) -> DataFrame:
        return supply.order_supply(self.product_supply(self.listings, self.stock))

    @cached_property
    def order_facts(self) -> DataFrame:
        if self.sources.saved_facts is not None:
            return self._with_inspections(self.sources.saved_facts)
        self.open(*COST_TABLES, *NETWORK_TABLES)
        return self.facts_from(
            self.weekly_order_costs if self.study.weekly else self.order_costs
        )

    def facts_from(self, costs: DataFrame) -> DataFrame:
        """Order facts from the given order costs, with the inspector's columns if the cost basis needs them.

        A weekly study takes weekly costs, and an order's later week replaces its earlier one in the same period.
        """
        if self.study.weekly:
            costs = facts.get_latest_week_costs(costs)
            order_supply = facts.get_latest_week_supply(
                facts.label_weeks(self._by_week.order_supply, self.study)
            )
        else:
            order_supply = self.order_supply
        return self._with_inspections(
            facts.order_facts(costs, self.route_features, order_supply)
        )

    def _with_inspections(self, df: DataFrame) -> DataFrame:
        if (
            self.study.outcomes.basis.startswith("inspector")
            and "cpo_shipment_inspector" not in df.columns
        ):
            return facts.with_inspections(
                df, self.packages, self.sources["inspections"]
            )
        return df

    def on_period_days(self, snapshots: DataFrame, date_col: str) -> DataFrame:
        """Filter snapshots to dates within any period, inclusive of its start and end."""
        return snapshots.filter(
            any_of(
                col(date_col).between(period.start, period.end)
                for period in self.periods
            )
        )
