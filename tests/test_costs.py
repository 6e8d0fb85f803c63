import logging
from dataclasses import replace
from datetime import date

import pytest
from parcelshift.jobs import packages
from parcelshift.jobs.study_folder import StudyFolder
from parcelshift.plans.study_plan import StudyPlan
from parcelshift.sample import SAMPLE_STUDY
from tests.comparing import index_rows_by
from tests.tables import make_sources
from tests.three_orders import TABLES


@pytest.fixture(scope="module")
def sources(spark):
    return make_sources(spark, **TABLES)


@pytest.fixture(scope="module")
def orders(sources):
    return index_rows_by("order_id", StudyPlan(sources, SAMPLE_STUDY).order_costs)


@pytest.mark.parametrize(
    "expected",
    [
        dict(
            cpo=16, cpp=16, vcpo=2.1, tcpo=18.1, tcpp=18.1, num_shipments_order=1, upo=2
        ),
        dict(
            cpo_predicted=17.5,
            cpp_predicted=8.75,
            vcpo_pred=5.25,
            tcpo_pred=22.75,
            tcpp_predicted=11.375,
            upo_pred=5,
        ),
        dict(base_cost=16, fuel_surch=1.5, residential_surch=2, handling_surch=1),
        dict(ship_weight=12, actual_weight=10, actual_weight_pred=13, dim_weight=6),
        dict(
            max_ship_zone=4,
            avg_ship_zone=2,
            avg_ship_zone_exp=3,
            num_null_invoice=1,
            oversize_flag=0,
            batch_hour=12,
        ),
    ],
    ids=["invoiced", "predicted", "components", "weights", "other"],
)
def test_order_metrics_match_hand_calculated_values(orders, expected):
    assert {name: orders[1][name] for name in expected} == pytest.approx(expected)


def test_package_with_multiple_predictions_is_counted_per_prediction_and_reported(
    spark, sources, orders, tmp_path, caplog
):
    assert (
        orders[3].cpo,
        orders[3].cpp,
        orders[3].cpo_predicted,
        orders[3].num_shipments_order,
    ) == (14, 7, 14, 2)
    packages.package_predictions(spark, sources, output=str(tmp_path))
    assert "1 packages have more than one prediction" in caplog.text
    report_path = StudyFolder(spark, SAMPLE_STUDY, str(tmp_path)).results(
        "repeated_predictions"
    )
    assert spark.read.parquet(str(report_path)).collect() == [("control", "O3", 2)]
