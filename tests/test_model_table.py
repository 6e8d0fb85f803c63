import logging
from dataclasses import replace
from datetime import date

import pytest

from parcelshift import Estimation, Outcomes
from parcelshift.jobs import preparation
from parcelshift.jobs.study_folder import StudyFolder
from parcelshift.operators.rows import create_small_dataframe
from parcelshift.plans.analysis import compare_unadjusted_costs
from parcelshift.plans.facts import with_inspections
from parcelshift.plans.model_table import ModelPlan, covariates
from parcelshift.sample import SAMPLE_STUDY
from tests.comparing import assert_same_rows, index_rows_by
from tests.facts import make_facts
from tests.tables import make_table


def make_model_plan(facts, **outcomes):
    return ModelPlan(facts, replace(SAMPLE_STUDY, outcomes=Outcomes(**outcomes)))


def test_drop_reason_is_first_failed_cleaning_rule(spark):
    plan = make_model_plan(
        make_facts(
            spark,
            dict(ship_weight=9.5, zipcode=None),
            dict(ship_weight=9.0),
            dict(ship_weight=0.0),
            dict(ship_weight=0.0, min_zone=None),
            dict(tcpo=0.0),
            dict(tcpo=-2.6),
        )
    )
    reasons = [row.dropped_by for row in plan.checked.orderBy("order_id").collect()]
    assert reasons == [None, "underweight", "no_weight", "incomplete", None, "no_cost"]
    assert plan.cleaning_counts() == dict(
        incomplete=1, no_weight=1, underweight=1, no_cost=1, kept=2
    )
    assert sorted(
        plan.table.select("ship_weight_scaled", "num_orders_day").collect()
    ) == [(-1, 6), (1, 6)]


def test_treatment_begins_at_the_cutover_hour(spark):
    times = [(10, 23), (11, 5), (11, 6), (12, 0)]
    facts_df = make_facts(
        spark,
        *(dict(batch_date=date(2023, 9, day), batch_hour=hour) for day, hour in times),
    )
    assert [
        row.treated
        for row in make_model_plan(facts_df).clean.orderBy("order_id").collect()
    ] == [0, 0, 1, 1]


@pytest.mark.parametrize(
    ("outcomes", "expected"),
    [
        ({}, (20.6, 10.3)),
        (dict(packaging_cost=0), (18, 9)),
        (dict(with_variable_cost=False), (18.6, 9.3)),
    ],
)
def test_variable_and_packaging_costs_can_be_disabled(spark, outcomes, expected):
    assert make_model_plan(make_facts(spark, {}), **outcomes).clean.select(
        "cpo", "cpp"
    ).first() == pytest.approx(expected)


@pytest.mark.parametrize("basis", ["predicted", "inspector", "inspector_estimate"])
def test_rejects_cost_basis_with_missing_columns(spark, basis):
    with pytest.raises(ValueError, match=f"the {basis} cost basis needs"):
        make_model_plan(make_facts(spark, {}), basis=basis).clean.count()


@pytest.mark.parametrize(
    ("basis", "expected"),
    [("inspector", (15.6, 7.8, 15, 3)), ("inspector_estimate", (13.6, 6.8, 12, 1))],
)
def test_inspector_cost_bases_replace_invoices_and_drop_uninspected_orders(
    spark, basis, expected
):
    columns = (
        "inspection_id",
        "tracking_number",
        "measured_cost",
        "estimated_cost",
        "measured_weight",
        "units",
    )
    inspections = [
        (1, "A", 9.0, 9.0, 9.0, 9),
        (2, "A", 5.0, 4.0, 7.0, 1),
        (3, "B", 6.0, 5.0, 8.0, 2),
    ]
    inspections = make_table(
        spark,
        "inspections",
        [dict(zip(columns, row), order_id=1) for row in inspections],
    )
    package_rows = [(0, "control", "A"), (0, "control", "B"), (1, "control", "C")]
    packages_df = create_small_dataframe(
        spark, package_rows, "order_id bigint, period string, tracking_number string"
    )
    facts_df = with_inspections(make_facts(spark, {}, {}), packages_df, inspections)
    assert make_model_plan(facts_df, basis=basis).clean.select(
        "cpo", "cpp", "ship_weight", "upo"
    ).collect() == [pytest.approx(expected)]


def test_savings_scale_by_daily_volume_and_package_count(spark):
    orders_df = make_model_plan(
        make_facts(
            spark, {}, {}, {}, dict(batch_date=date(2023, 9, 12), tcpo=17.0, tcpp=8.0)
        )
    ).clean
    with_inferred_days, with_explicit_days = (
        index_rows_by("metric", compare_unadjusted_costs(orders_df, days))
        for days in (None, 1)
    )
    assert [
        with_inferred_days[metric].daily_change for metric in ("cpo", "cpp", "upo")
    ] == pytest.approx([-2, -4, None])
    assert with_explicit_days["cpo"].annual_change == pytest.approx(-4 * 365)


def test_covariate_groups_can_be_disabled_but_package_count_is_retained():
    covariate_counts = [
        len(covariates(Estimation(with_routes=routes, with_inventory=inventory)))
        for inventory in (False, True)
        for routes in (False, True)
    ]
    assert covariate_counts == [10, 12, 19, 21]
    assert {"dow_weekend", "num_shipments_order"} <= set(
        covariates(Estimation(dropped_covariates=["num_shipments_order"]))
    )


def test_csv_export_matches_model_table_and_filter_is_logged(
    spark, small_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "parcelshift"):
        model_df = preparation.filtered_model_table(
            spark, small_dir, output=str(tmp_path)
        )
    export_path = StudyFolder(spark, SAMPLE_STUDY, str(tmp_path)).results("model_table")
    assert_same_rows(
        spark.read.csv(
            str(export_path), model_df.schema, header=True, enforceSchema=False
        ),
        model_df,
    )
    assert (
        "the filter actual_weight < 67 keeps" in caplog.text
        and "underweight" in caplog.text
    )


def test_covariates_remain_required_with_custom_required_columns(spark):
    facts_df = make_facts(
        spark, {}, dict(min_zone_inv=None), dict(base_cost=None), dict(min_zone=None)
    )
    study = replace(
        SAMPLE_STUDY,
        outcomes=Outcomes(required_columns=["base_cost"]),
        estimation=Estimation(with_inventory=False),
    )
    assert sorted(
        row.order_id for row in ModelPlan(facts_df, study).clean.collect()
    ) == [0, 1]


@pytest.mark.parametrize(
    "settings",
    [
        dict(outcomes=Outcomes(required_columns=["colour"])),
        dict(estimation=Estimation(covariates={"cpp": ["min_zone", "colour"]})),
        dict(estimation=Estimation(covariates={"colour": []})),
    ],
)
def test_error_message_lists_unknown_columns(spark, settings):
    with pytest.raises(ValueError, match="unknown .*: colour"):
        ModelPlan(make_facts(spark, {}), replace(SAMPLE_STUDY, **settings))
