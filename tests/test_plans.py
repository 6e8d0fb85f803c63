"""Test physical plan properties that timing runs on small datasets cannot reveal."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from parcelshift.jobs import audits, comparisons, demand, events, network, tuning
from parcelshift.operators.joins import lookup_join
from parcelshift.plans.packages import select_main_invoice_lines
from parcelshift.plans.study_plan import StudyPlan
from parcelshift.sample import SAMPLE_STUDY, WEEKLY_SAMPLE_STUDY
from parcelshift.session import session_settings
from parcelshift.settings import Period
from parcelshift.sources.scratch import materialize
from parcelshift.sources.tables import Sources
from tests.tables import make_sources
from tests.three_orders import TABLES, make_shipment_line

SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        comparisons.cost_rank_test,
        comparisons.bootstrap_cost_difference,
        comparisons.placebo_cutover_scan,
        network.stocked_sites,
        tuning.stratified_folds,
        events.concurrent_events,
        audits.order_shipping_context,
        demand.state_indicators,
    ],
)
def test_plan_has_no_cross_join_python_udf_forced_broadcast_or_single_partition(
    spark, small_dir, plan_of, job
):
    assert not re.findall(
        "Cartesian|Python|Pandas|Broadcast|SinglePartition",
        plan_of(job(spark, small_dir)),
    )


def test_order_costs_shuffle_each_source_once(spark, small_dir, plan_of):
    plan = plan_of(StudyPlan.of(spark, small_dir, SAMPLE_STUDY).order_costs)
    leading_keys = sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan))
    assert (
        leading_keys
        == ["order_id"] * 2 + ["product_part_number"] * 2 + ["tracking_number"] * 4
    )


def test_rows_are_rebalanced_before_exploding_into_weeks(spark, small_dir, plan_of):
    plan = plan_of(
        StudyPlan.of(spark, small_dir, WEEKLY_SAMPLE_STUDY).weekly_order_costs
    )
    rebalance_keys = set(
        re.findall(r"hashpartitioning\(tracking_number#\d+, (\w+).*REBALANCE", plan)
    )
    assert rebalance_keys >= {"order_placed_dttm", "charge_date", "ship_date"}
    pushed_filter_cols = set(re.findall(r"GreaterThanOrEqual\((\w+)", plan))
    assert pushed_filter_cols == {
        "batch_dttm",
        "order_placed_dttm",
        "invoice_date",
        "ship_date",
    }
    assert "invoice_note" not in plan and "product_name" not in plan


def test_undated_invoices_are_assigned_only_to_weeks_of_matching_packages(spark):
    undated_invoices = [
        dict(shipment_tracking_number=tracking_number, amount=5.0)
        for tracking_number in ("U", "U", "older", "oldest")
    ]
    tables = dict(
        locations=TABLES["locations"],
        shipment_lines=[make_shipment_line("U", 1, "FIRST", 1)],
        usps_invoices=undated_invoices,
    )
    plan = StudyPlan(make_sources(spark, **tables), SAMPLE_STUDY)
    weeks = Period("year", date(2023, 1, 1), date(2024, 1, 1)).weeks()
    invoice_lines_df = select_main_invoice_lines(
        plan.carrier_charges, plan.shipment_lines, weeks, SAMPLE_STUDY.scope
    )
    assert sorted(row[:2] for row in invoice_lines_df.collect()) == [
        ("U", f"2023-{day}") for day in ("08-27", "09-03", "09-10")
    ]


def test_order_lines_are_shuffled_at_most_six_times(spark, small_dir, plan_of):
    plan = plan_of(StudyPlan.of(spark, small_dir, SAMPLE_STUDY).order_supply)
    plan_above_scan = plan[: plan.index("order_items")]
    assert plan_above_scan.count("Exchange") == 6


def test_period_filters_are_pushed_down_and_long_text_columns_are_pruned(
    spark, small_dir, plan_of
):
    plan = plan_of(StudyPlan.of(spark, small_dir, SAMPLE_STUDY).order_facts)
    pushed_filter_cols = set(re.findall(r"GreaterThanOrEqual\((\w+)", plan))
    assert pushed_filter_cols == {
        "batch_dttm",
        "order_placed_dttm",
        "invoice_date",
        "ship_date",
        "route_date",
        "inv_date",
        "batch_id",
    }
    assert "invoice_note" not in plan and "product_name" not in plan


def test_lookup_on_aggregated_table_uses_skew_join_for_hot_key(spark, plan_of):
    skewed_df = spark.range(60_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS k"
    )
    lookup_df = spark.range(120_000).groupBy(expr("id DIV 2 AS k")).count()
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        joined_df = lookup_join(skewed_df, lookup_df, ["k"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_order_facts_use_skew_joins_for_hot_product_and_zipcode(
    spark, medium_dir, plan_of
):
    sources = Sources.of(spark, medium_dir)

    def inject_skew(table_name, *columns):
        df = sources[table_name]
        hot_key_row = df.dropna().first()
        skewed_cols = {
            name: when(F.hash("order_id") > 0, hot_key_row[name]).otherwise(col(name))
            for name in columns
        }
        return materialize(df.withColumns(skewed_cols).repartition(8))

    skewed_sources = sources.replacing(
        order_items=inject_skew(
            "order_items", "partnumber", "zipcode", "batch_id", "batch_dttm"
        ),
        shipment_lines=inject_skew("shipment_lines", "product_part_number"),
    )
    # Identical keys compress so well that, at this scale, a skewed partition is barely larger in bytes than the others.
    sensitive_skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, SMALL_PARTITION_SETTINGS | sensitive_skew_settings):
        facts_df = StudyPlan(
            skewed_sources,
            SAMPLE_STUDY,
            [Period("all", date(2023, 8, 1), date(2023, 10, 1))],
        ).order_facts
        assert facts_df.collect()
        skew_join_keys = " ".join(
            re.findall(r"Join\(skew=true\) \[(.*?)\]", plan_of(facts_df))
        )
    assert (
        "product_part_number" in skew_join_keys
        and skew_join_keys.count("partnumber") == skew_join_keys.count("zipcode") == 2
    )
