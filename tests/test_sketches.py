from datetime import timedelta

import pytest

from parcelshift.definitions import build_query
from parcelshift.jobs.demand import approx_distinct_orders
from parcelshift.jobs.spend import COST_QUANTILES, approx_cost_quantiles
from tests.comparing import index_rows_by, run_sql


def test_approx_quantiles_are_within_rank_error_bound(spark, dirty_dir):
    actual = index_rows_by(
        ("ship_date", "carrier"), approx_cost_quantiles(spark, dirty_dir)
    )
    groups = (
        run_sql(build_query("priced_predictions"), dirty_dir)
        .to_pandas()
        .groupby(["ship_date", "carrier"])
        .cost
    )
    assert len(actual) == groups.ngroups
    for key, costs in groups:
        row = actual[key]
        assert (row.n_rows, row.min_cost, row.max_cost) == pytest.approx(
            (len(costs), costs.min(), costs.max())
        )
        for name, probability in COST_QUANTILES.items():
            assert (costs < row[name] - 1e-9).sum() <= (probability + 0.001) * len(
                costs
            ) + 1
            assert (costs <= row[name] + 1e-9).sum() >= (probability - 0.001) * len(
                costs
            ) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, dirty_dir):
    actual = index_rows_by("batch_date", approx_distinct_orders(spark, dirty_dir))
    items = run_sql(
        f"SELECT * FROM ({build_query('local_items')}) WHERE is_normal", dirty_dir
    ).to_pandas()
    assert set(actual) == set(items.batch_date)
    for day, daily_items in items.groupby("batch_date"):
        trailing_week_items = items[items.batch_date.between(day - timedelta(6), day)]
        exact_counts = (
            daily_items.order_id.nunique(),
            daily_items.partnumber.nunique(),
            trailing_week_items.order_id.nunique(),
        )
        assert actual[day].n_rows == len(daily_items)
        assert actual[day][2:] == pytest.approx(exact_counts, rel=0.05, abs=2)
