import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import avg, col, var_pop

from parcelshift.functions import (
    amounts,
    carriers,
    dates,
    distributions,
    geography,
    text,
)
from parcelshift.functions.columns import clip
from parcelshift.operators.rows import create_small_dataframe


@pytest.fixture
def apply(spark):
    def evaluate(column, values, data_type):
        return [
            row[0]
            for row in create_small_dataframe(
                spark, [[value] for value in values], f"x {data_type}"
            )
            .select(column)
            .collect()
        ]

    return evaluate


def test_trim_removes_only_leading_and_trailing_ascii_whitespace(apply):
    codes = ["A B", " \tA B\r\n", " A", "", " ", None]
    assert apply(text.trim_whitespace("x"), codes, "string") == [
        "A B",
        "A B",
        " A",
        "",
        "",
        None,
    ]
    assert apply(text.is_padded("x"), codes, "string") == [
        False,
        True,
        False,
        False,
        True,
        None,
    ]


def test_fingerprint_is_the_md5_of_seed_and_key(apply):
    assert (
        int(apply(text.fingerprint("x", seed=42), [7], "bigint")[0][:8], 16)
        == 1409445407
    )


def test_rounds_half_away_from_zero(apply):
    values = [0.125, -0.125, 1.005, 0.1 + 0.2, 0.124999, None]
    assert apply(amounts.cents("x"), values, "double") == [13, -13, 101, 30, 12, None]
    assert apply(
        amounts.dim_weight(col("x"), 166), [960.0, 415.0, 414.9, None], "double"
    ) == [6, 3, 2, None]


def test_null_base_charge_propagates_and_null_fees_count_as_zero(apply):
    assert apply(
        amounts.total_charge("x", "2D", "double(NULL)"), [1.0, None], "double"
    ) == [3, None]
    assert apply(amounts.sum_of_fees("x", "2D"), [1.0, None], "double") == [3, 2]


def test_unmapped_sites_use_default_rate(apply):
    rate = amounts.site_rate("x", {"A": 1, "B": 1.05}, 1.1)
    assert apply(rate, ["A", "B", "C", None], "string") == [1, 1.05, 1.1, 1.1]
    assert apply(amounts.site_rate("x", {}, 1.1), ["A"], "string") == [1.1]


def test_service_codes_require_exact_match(apply):
    codes = ["FDX2D", "ONTRGD", "FIRST", "fdxgd", None]
    assert apply(carriers.carrier_family("x"), codes, "string") == [
        "fedex",
        "ontrac",
        "usps",
        "unknown",
        "unknown",
    ]
    assert apply(carriers.ground_mode("x"), codes[:3], "string") == [0, 1, 1]


def test_territories_have_no_region(apply):
    assert len(set(geography.STATES)) == 51
    assert apply(geography.region("x"), ["DC", "TX", "PR", None], "string") == [
        "South",
        "Southwest",
        None,
        None,
    ]


def test_weekend_starts_on_friday(apply):
    days = [date(2023, 9, day) for day in (14, 15, 17, 18)]
    assert apply(dates.day_name("x"), days, "date") == [
        "Thursday",
        "Friday",
        "Sunday",
        "Monday",
    ]
    assert apply(dates.is_weekend("x"), days, "date") == [False, True, True, False]


def test_business_date_rolls_over_at_local_start_hour(apply):
    utc_times = [
        datetime(2023, 9, 11, 9, 59, 59),
        datetime(2023, 9, 11, 10),
        datetime(2023, 11, 5, 10, 30),
    ]
    actual = apply(
        dates.business_date("x", "America/New_York", 6), utc_times, "timestamp_ntz"
    )
    assert actual == [date(2023, 9, 10), date(2023, 9, 11), date(2023, 11, 4)]


def test_normal_cdf_is_accurate_in_the_tails(apply):
    z_scores = [-30.0, -8.0, -1.0, 0.0, 2.5, 50.0]
    expected = [
        pytest.approx(math.erfc(-z / math.sqrt(2)) / 2, rel=1e-10, abs=0)
        for z in z_scores
    ]
    assert apply(distributions.normal_cdf("x"), [*z_scores, None], "double") == [
        *expected,
        None,
    ]


def test_poisson_draws_have_unit_mean_and_variance(spark):
    draws_df = spark.range(200_000).select(
        distributions.poisson_draw("xxhash64(id)").alias("k")
    )
    assert tuple(draws_df.agg(avg("k"), var_pop("k")).first()) == pytest.approx(
        (1, 1), abs=0.015
    )


def test_clip_preserves_nulls(apply):
    assert apply(clip("x", 0.01, 0.99), [0.001, 0.5, 1.0, None], "double") == [
        0.01,
        0.5,
        0.99,
        None,
    ]
