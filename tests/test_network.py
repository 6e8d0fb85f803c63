from dataclasses import replace
from datetime import date, datetime

import pytest

from parcelshift import Scope
from parcelshift.jobs import network, packages
from parcelshift.plans.study_plan import StudyPlan
from parcelshift.sample import SAMPLE_STUDY
from tests.comparing import index_rows_by
from tests.tables import make_eligible_locations, make_sources

DAYS = {1: date(2023, 9, 3), 2: date(2023, 9, 4)}


def line(order_id, part_number, batch=1, zipcode="00501"):
    routed_at = datetime(2023, 9, DAYS[batch].day, 16)
    return dict(
        order_id=order_id,
        partnumber=part_number,
        batch_id=batch,
        batch_dttm=routed_at,
        zipcode=zipcode,
        itemtype="NORMAL",
    )


def make_network_tables(zones, listed, stocked):
    """Build the same route, assortment and inventory records for both days."""
    return dict(
        routes=[
            dict(
                route_date=day, zip5=zipcode, fcname=site, ship_zone=zone, itemtype="N"
            )
            for day in DAYS.values()
            for zipcode, zone_by_site in zones.items()
            for site, zone in zone_by_site.items()
        ],
        assortment=[
            dict(
                inv_date=day,
                location_code=f"{site}\t",
                product_part_number=part,
                discontinued=False,
            )
            for day in DAYS.values()
            for site, parts in listed.items()
            for part in parts
        ],
        batch_inventory=[
            dict(
                batch_id=batch,
                fc_name=f" {site}",
                partnumber=part,
                quantity_available=5,
            )
            for batch in DAYS
            for site, parts in stocked.items()
            for part in parts
        ],
    )


TABLES = make_network_tables(
    zones={"00501": {"A": 2, "B": 2, "C": 4}, "99950": {"B": 5, "C": 2}},
    listed={"A": [1, 3, 3], "B": [2, 3], "C": [1, 2, 3]},
    stocked={"A": [1], "C": [1, 2, 3, 3], "outside": [4]},
)
ORDERS = [
    *(line(1, 1), line(1, 2), line(2, 3), line(3, 4), line(4, 1, zipcode=None)),
    *(line(5, 1), line(5, 1, zipcode="99950")),
    *(line(6, 1), line(6, 2), line(6, 2, batch=2)),
]
EXTRA_SITE_CASES = {
    "three sites": [],
    "repeated records": ["A"] * 5000,
    "idle sites": [f"A{n}" for n in range(5000)],
}


@pytest.fixture(scope="module", params=EXTRA_SITE_CASES)
def sources(spark, request):
    locations = make_eligible_locations("A", "B", "C", *EXTRA_SITE_CASES[request.param])
    return make_sources(spark, locations=locations, order_items=ORDERS, **TABLES)


@pytest.fixture(scope="module")
def supply(sources):
    return index_rows_by("order_id", StudyPlan(sources, SAMPLE_STUDY).order_supply)


@pytest.mark.parametrize(
    ("order", "assortment", "inventory"),
    [
        pytest.param(
            1, (0, 0, 1), (2, 0, 0, 1, 0.5, 2, 2), id="near sites list it only together"
        ),
        pytest.param(2, (2, 1, 1), (4, 1, 1, 1, 1.0, 1, 1), id="stock only far away"),
        pytest.param(3, (0, 0, 0), None, id="stock only outside the network"),
        pytest.param(4, None, None, id="no route"),
        pytest.param(
            5, (2, 1, 1), (2, 2, 1, 1, 1.0, 1, 1), id="tied routings to two ZIPs"
        ),
        pytest.param(
            6,
            (0, 0, 1),
            (4, 0, 0, 0, 0.5, 1, 2),
            id="one product routed again the next day",
        ),
    ],
)
def test_supply_features_match_hand_computed_values(
    supply, order, assortment, inventory
):
    assert (supply[order].assortment, supply[order].inventory) == (
        assortment,
        inventory,
    )


def test_stocked_sites_keeps_unrouted_pairs_and_uses_min_zone_for_tied_lines(
    spark, sources
):
    pairs_df = (
        network.stocked_sites(spark, sources)
        .filter("order_id IN (4, 5)")
        .select("order_id", "site", "ship_zone")
    )
    assert sorted(pairs_df.collect()) == [
        (4, "A", None),
        (4, "C", None),
        (5, "A", 2),
        (5, "C", 2),
    ]


def test_assortment_gaps_and_stockout_penalties_per_product(spark):
    sources = make_sources(
        spark,
        locations=make_eligible_locations("A", "B", "C"),
        order_items=ORDERS,
        **TABLES,
    )
    gaps, penalties = (
        {row.partnumber: row[2:] for row in job(spark, sources).collect()}
        for job in (network.assortment_gaps, network.stockout_zone_penalty)
    )
    assert gaps == {
        1: (3, 0, 0, 4 / 3),
        2: (2, 0, 2, 1),
        3: (1, 0, 1, 2),
        4: (1, 1, 0, 0),
    }
    assert penalties == {
        1: (3, 0, 0, 0),
        2: (2, 0, 2, 2),
        3: (1, 0, 1, 2),
        4: (1, 1, 0, None),
    }


def test_forced_sites_override_all_rules_and_denied_sites_are_excluded(spark):
    locations = [
        *make_eligible_locations("A ", "B", None),
        dict(location_key=9, location_code="\tC"),
    ]
    study = replace(
        SAMPLE_STUDY, scope=Scope(denied_sites=["B", "C"], forced_sites=["C"])
    )
    sites_df = packages.eligible_sites(
        spark, make_sources(spark, locations=locations), study
    )
    assert sorted(sites_df.collect()) == [(0, "A"), (9, "C")]


def test_stock_extract_rerun_overwrites_only_requested_day(spark, tmp_path):
    sources = make_sources(
        spark, locations=make_eligible_locations("A"), order_items=ORDERS, **TABLES
    )
    network.study_stock_extract(spark, sources, output=str(tmp_path))
    updated_sources = sources.replacing(
        batch_inventory=sources["batch_inventory"].replace(5, 0, "quantity_available")
    )
    extract_df = network.study_stock_extract(
        spark, updated_sources, output=str(tmp_path), days=[DAYS[2]]
    )
    assert sorted(extract_df.collect()) == [
        (DAYS[1], 1, "A", 1, 5),
        (DAYS[2], 2, "A", 1, 0),
    ]
