"""Test audits and reports on a few synthetic orders against hand-computed results."""

from datetime import date, datetime

import pytest

from parcelshift.jobs import audits, comparisons, spend
from tests.comparing import index_rows_by
from tests.facts import make_facts
from tests.tables import make_sources
from tests.three_orders import TABLES, make_ontrac_line, prediction, make_shipment_line

DAY = date(2023, 9, 3)
TREATED_DAY = date(2023, 9, 12)


def routing(order_id, batch_id, day, part=1):
    routed_at = datetime(2023, 9, day, 16)
    return dict(
        order_id=order_id,
        batch_id=batch_id,
        batch_dttm=routed_at,
        itemtype="NORMAL",
        partnumber=part,
        zipcode="00501",
    )


# In addition to the three base orders: 4 is invoiced but has no prediction, 5 is treated and complete, 6 never ships.
PACKAGE_DIMENSIONS = dict(package_length=4.0, package_width=4.0, package_height=3.0)
EXTRA_ROWS = dict(
    order_items=[
        routing(4, 9, 3),
        routing(5, 11, 12),
        routing(6, 9, 3),
        routing(6, 10, 4),
        routing(6, 10, 4, part=2),
    ],
    shipment_lines=[
        make_shipment_line("O4", 4, "ONTRGD", 1),
        make_shipment_line("O5", 5, "ONTRGD", 2) | dict(actual_transit_days=3),
    ],
    ontrac_invoices=[
        make_ontrac_line("O4", 9.0),
        make_ontrac_line("O5", 5.0) | dict(weight=2.0, **PACKAGE_DIMENSIONS),
    ],
    predicted_costs=[
        prediction(
            "O5", "ONTRGD", base_rate=4.0, actual_weight=2.0, **PACKAGE_DIMENSIONS
        )
    ],
    routes=[
        dict(
            route_date=TREATED_DAY,
            zip5="00501",
            fcname="DGWD1",
            ship_zone=2,
            itemtype="N",
            state_code="NY",
        )
    ],
    batch_inventory=[
        dict(batch_id=11, fc_name="DGWD1", partnumber=1, quantity_available=1)
    ],
)


@pytest.fixture(scope="module")
def sources(spark):
    tables = {
        name: TABLES.get(name, []) + EXTRA_ROWS.get(name, [])
        for name in TABLES | EXTRA_ROWS
    }
    product = dict(
        product_part_number=1, product_length=1.0, product_width=2.0, product_height=3.0
    )
    return make_sources(spark, **tables | {"products": [product]})


@pytest.fixture(scope="module")
def alike_orders(spark, sources):
    """Return sources with 20 control orders (20.60 with packaging) and 20 treated orders (base cost -2, fuel +1)."""
    treated_overrides = dict(
        period="treatment",
        batch_date=TREATED_DAY,
        tcpo=17.0,
        base_cost=-1,
        fuel_surch=2,
    )
    return sources.with_facts(make_facts(spark, *[{}] * 20, *[treated_overrides] * 20))


def test_invoice_coverage(spark, sources):
    assert sorted(audits.invoice_coverage(spark, sources).collect()) == [
        ("control", DAY, "fedex", 1, 1, 1, 0, 1.0),
        ("control", DAY, "ontrac", 4, 3, 3, 1, 0.75),
        ("treatment", TREATED_DAY, "ontrac", 1, 1, 1, 0, 1.0),
    ]


def test_prediction_accuracy(spark, sources):
    actual = index_rows_by(
        ("period", "carrier"), audits.prediction_accuracy(spark, sources)
    )
    assert actual["control", "fedex"][2:] == (4, 1, 16, -6, 6, 36, None)
    assert actual["control", "ontrac"][2:] == pytest.approx(
        (0, 3, 7, -1 / 3, 1, 1, None)
    )


def test_repeated_invoice_audit(spark, sources):
    assert audits.repeated_invoice_audit(spark, sources).collect() == [
        ("F", 3, 2, 3, 118, 99, 19)
    ]


def test_recurring_unshipped_orders(spark, sources):
    first_routed_at = datetime(2023, 9, 3, 16)
    last_routed_at = datetime(2023, 9, 4, 16)
    assert audits.recurring_unshipped_orders(spark, sources).collect() == [
        (6, 2, 2, 2, first_routed_at, last_routed_at)
    ]


def test_order_attrition(spark, sources):
    assert sorted(audits.order_attrition(spark, sources).collect()) == [
        ("control", DAY, 4, 4, 3, 3, 0, 0, 0),
        ("control", date(2023, 9, 4), 1, 0, 0, 0, 0, 0, 0),
        ("treatment", TREATED_DAY, 1, 1, 1, 1, 1, 1, 1),
    ]


def test_package_fill_rates(spark, sources):
    actual = index_rows_by("tracking_number", audits.package_fill_rates(spark, sources))
    assert (actual["O5"][1:], actual["O1"][1:]) == (
        (1, 0, 12, 48, 0.25),
        (1, 0, 18, None, None),
    )


def test_site_rank_tests(spark, sources):
    ontrac = index_rows_by("carrier", comparisons.site_rank_tests(spark, sources))[
        "ontrac"
    ]
    variance = 3 / 12 * (5 - (2**3 - 2) / (4 * 3))
    assert (ontrac.n_treated, ontrac.n_control, ontrac.u) == (1, 3, 0)
    assert (ontrac.difference, ontrac.z) == pytest.approx(
        (5 - 23 / 3, (0 - 1.5 + 0.5) / variance**0.5)
    )


def test_delivery_speed_shift(spark, sources):
    assert sorted(comparisons.delivery_speed_shift(spark, sources).collect()) == [
        ("ground_share", 2, 1, 0, 1, None, None),
        ("max_transit_days", 2, 1, 0, 3, None, None),
    ]


def test_monthly_predicted_spend(spark, sources):
    month_and_site = (date(2023, 9, 1), date(2023, 9, 30), "DGWD1")
    assert sorted(spend.monthly_predicted_spend(spark, sources).collect()) == [
        (*month_and_site, "fedex", 1, 1, 10, 10),
        (*month_and_site, "ontrac", 5, 5, 31.5, 6.3),
    ]


def test_cost_component_shift(spark, alike_orders):
    actual = {
        row.component: row.difference
        for row in comparisons.cost_component_shift(spark, alike_orders).collect()
    }
    unchanged = dict.fromkeys(
        ["residential_surch", "handling_surch", "packaging", "other"], 0
    )
    assert actual == pytest.approx(dict(base_cost=-2, fuel_surch=1, **unchanged))
