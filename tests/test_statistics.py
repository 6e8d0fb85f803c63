import hashlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from parcelshift.operators.comparison import bootstrap_difference, mann_whitney
from parcelshift.operators.folds import with_stratified_fold
from parcelshift.operators.profiles import describe
from parcelshift.operators.rows import create_small_dataframe
from parcelshift.operators.selection import cross_validate_linear_fit
from tests.comparing import assert_same_rows, index_rows_by

VALUES = st.lists(
    st.one_of(
        st.integers(-3, 3).map(float),
        st.integers(-(10**10), 10**10).map(lambda n: n / 1000),
    ),
    max_size=40,
)
PREDICTIONS_SCHEMA = (
    "metric string, fold int, treated int, y double, g0 double, g1 double, m double"
)
SIX_ORDERS = [
    (1, 10, 11, 10, 0.5),
    (1, 12, 12, 11, 0.8),
    (1, 9, 10, 9.5, 0.25),
    (0, 14, 13, 12, 0.5),
    (0, 11, 12, 11, 0.2),
    (0, 8, 8, 7.5, 0.001),
]


def run_rank_test(spark, treated, control):
    rows = [["all", 1, value] for value in treated] + [
        ["all", 0, value] for value in control
    ]
    return mann_whitney(
        create_small_dataframe(spark, rows, "g string, treated int, y double"),
        "y",
        ["g"],
    ).first()


def test_mann_whitney_with_ties_matches_hand_computed_values(spark):
    result = run_rank_test(
        spark, [1, 2, 2, 4, 5, 5, 6, 7, 9, None], [2, 3, 5, 6, 7, 8, 8, 10, 11]
    )
    assert (result.n_treated, result.u, result.z, result.p_value) == pytest.approx(
        (9, 23, -1.509730, 0.065556), abs=1e-6
    )


@given(VALUES, VALUES.filter(len))
@example(
    [0.065535, 0.065536, 4294.967295, -0.000001], [0.065536, 0.065535, 4294.967296, 0.0]
)
def test_u_statistic_matches_pairwise_count(spark, treated, control):
    assert run_rank_test(spark, treated, control).u == sum(
        (a > b) + (a == b) / 2 for a in treated for b in control
    )


@pytest.mark.parametrize(
    ("treated", "control", "u"), [([], [1, 2], 0), ([0.1 + 0.2], [0.3, 0.3], 1)]
)
def test_p_value_is_null_for_empty_arm_or_all_ties(spark, treated, control, u):
    result = run_rank_test(spark, treated, control)
    assert (result.u, result.z, result.p_value) == (u, None, None)


@given(VALUES.filter(lambda values: len(values) > 1))
def test_describe_matches_numpy(spark, values):
    df = create_small_dataframe(
        spark, [[value] for value in (*values, None, float("nan"))], "x double"
    )
    expected = (
        "x",
        len(values),
        np.mean(values),
        np.std(values, ddof=1),
        *np.percentile(values, [0, 25, 50, 75, 100]),
    )
    assert describe(df, ["x"]).first() == pytest.approx(expected, abs=1e-6)


def test_describe_handles_single_value_and_all_null_columns(spark):
    stats_by_column = index_rows_by(
        "column_name",
        describe(
            create_small_dataframe(spark, [[2, None]], "one int, none int"),
            ["one", "none"],
        ),
    )
    assert stats_by_column == {
        "one": ("one", 1, 2, None, 2, 2, 2, 2, 2),
        "none": ("none", 0, *[None] * 7),
    }


def test_stratified_folds_are_assigned_round_robin_per_label_in_hash_order(spark):
    df = spark.range(3000, numPartitions=5).selectExpr("id", "int(id % 7 = 0) AS label")
    fold_by_id = dict(
        with_stratified_fold(df, "id", "label", folds=4, seed=3)
        .select("id", "fold")
        .collect()
    )
    for label in (False, True):
        keys = [key for key in range(3000) if (key % 7 == 0) == label]
        keys.sort(key=lambda key: hashlib.md5(f"3:{key}".encode()).hexdigest())
        assert [fold_by_id[key] for key in keys] == [
            rank % 4 for rank in range(len(keys))
        ]


def test_bootstrap_matches_analytic_estimates_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(1)
    orders_pdf = pd.DataFrame(
        {
            "id": range(1500),
            "treated": (rng.random(1500) < 0.3) * 1,
            "y": rng.gamma(2, 5, 1500),
        }
    )
    arms = orders_pdf.groupby("treated").y
    difference = arms.mean().diff()[1]
    std_error = np.sqrt((arms.var(ddof=0) / arms.size()).sum())
    orders_df = spark.createDataFrame(orders_pdf)
    result_df = bootstrap_difference(orders_df, ["y"], ["id"])
    actual = result_df.first()
    assert (actual.n_resamples, actual.difference) == pytest.approx((500, difference))
    assert actual.boot_std_error == pytest.approx(std_error, rel=0.12)
    assert (actual.ci_low, actual.ci_high) == pytest.approx(
        (difference - 1.96 * std_error, difference + 1.96 * std_error),
        abs=0.5 * std_error,
    )
    assert_same_rows(
        bootstrap_difference(orders_df.repartition(3), ["y"], ["id"]), result_df
    )
    assert (
        bootstrap_difference(orders_df.filter("treated = 0"), ["y"], ["id"]).first()[2:]
        == (None,) * 4
    )


def test_linear_fit_requires_two_distinct_x_values_in_training_folds(spark):
    df = create_small_dataframe(
        spark,
        [[0, 1, 2], [0, 3, 6], [1, 0.1, 5], [1, 0.1, 5]],
        "fold int, x double, y double",
    )
    results_by_fold = index_rows_by("fold", cross_validate_linear_fit(df, "x", "y"))
    assert results_by_fold[0] == pytest.approx(
        (0, 2, None, None, None, None, 4.8**2, None)
    )
    assert results_by_fold[1] == pytest.approx((1, 2, 0, 2, 4.8**2, None, 4.8**2, None))
