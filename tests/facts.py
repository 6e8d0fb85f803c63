"""Synthetic order facts for tests."""

from datetime import date

from parcelshift.plans.model_table import ANALYSIS_COLUMNS

DERIVED_COLUMNS = (
    "treated",
    "num_orders_day",
    "dow_weekend",
    "handling_surch_ind",
    "residential_surch_ind",
    "min_zone_has_inv",
)
VALID_ORDER = {
    name: 1 for name in ANALYSIS_COLUMNS if name not in DERIVED_COLUMNS
} | dict(
    period="control",
    batch_date=date(2023, 9, 3),
    zipcode="00501",
    num_shipments_order=2,
    cpo=16.0,
    cpp=8.0,
    vcpo=2.0,
    tcpo=18.0,
    tcpp=9.0,
    actual_weight=10.0,
    ship_weight=12.0,
)


def make_facts(spark, *row_overrides):
    return spark.createDataFrame(
        [
            {**VALID_ORDER, "order_id": order_id, **overrides}
            for order_id, overrides in enumerate(row_overrides)
        ]
    )
