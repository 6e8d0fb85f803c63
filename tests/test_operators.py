from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, collect_list, count, sort_array

from parcelshift import Clock, Period
from parcelshift.operators import features, joins, periods, profiles, rows
from parcelshift.operators.rows import create_small_dataframe
from parcelshift.operators.staged_sql import run_stages
from tests.comparing import assert_same_rows, index_rows_by

FIRST = Period("first", date(2023, 9, 2), date(2023, 9, 6))
SECOND_PERIOD = Period("second", date(2023, 9, 6), date(2023, 9, 8))


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_allowlists_and_denylists_exclude_nulls(spark):
    df = create_small_dataframe(spark, [["a"], ["b"], [None]], "x string")
    assert collect_sorted_tuples(
        rows.filter_by_value_lists(df, allow={"x": ["a"]})
    ) == [("a",)]
    assert collect_sorted_tuples(rows.filter_by_value_lists(df, deny={"x": ["a"]})) == [
        ("b",)
    ]
    assert collect_sorted_tuples(rows.filter_by_value_lists(df, deny={"x": []})) == [
        ("a",),
        ("b",),
    ]


def test_keep_latest_retains_ties_and_drops_exact_duplicates(spark):
    df = create_small_dataframe(
        spark,
        [[1, 5, "a"], [1, 5, "a"], [1, 5, None], [1, 4, "c"]],
        "k int, t int, v string",
    )
    assert collect_sorted_tuples(rows.keep_latest(df, ["k"], "t")) == [
        (1, 5, "a"),
        (1, 5, None),
    ]


def test_deduplicates_only_keys_with_consistent_values(spark):
    values = {
        "same": [3, None, 3],
        "differ": [3, 4],
        "null last": [3, None],
        "all null": [None, None],
        "alone": [None],
    }
    df = create_small_dataframe(
        spark,
        [[k, week, v] for k in values for week, v in enumerate(values[k])],
        "k string, week int, v int",
    )
    deduplicated_df = rows.deduplicate_if_consistent(df, "k", col("v"), "week").select(
        "k", "week", "n_extracts", "conflict"
    )
    assert collect_sorted_tuples(deduplicated_df) == [
        ("all null", 0, 2, 1),
        ("all null", 1, 2, 1),
        ("alone", 0, 1, 0),
        ("differ", 0, 2, 1),
        ("differ", 1, 2, 1),
        ("null last", 1, 2, 0),
        ("same", 2, 3, 0),
    ]


def test_stack_unions_by_column_name(spark):
    wide_df = create_small_dataframe(spark, [[1, 2]], "a int, b int")
    narrow_df = create_small_dataframe(spark, [[2]], "b int")
    assert collect_sorted_tuples(rows.stack(wide_df, narrow_df, narrow_df)) == [
        (1, 2),
        (None, 2),
        (None, 2),
    ]
    assert collect_sorted_tuples(
        rows.stack(wide_df, narrow_df, narrow_df, distinct=True)
    ) == [(1, 2), (None, 2)]


def test_hourly_periods_are_half_open_and_daily_periods_share_boundary_date(spark):
    utc_times = [
        (2, 3, 59),
        (2, 9, 59),
        (2, 10, 0),
        (6, 9, 59),
        (6, 10, 0),
        (9, 3, 59),
        (9, 4, 0),
    ]
    df = create_small_dataframe(
        spark,
        [[n, datetime(2023, 9, *utc_time)] for n, utc_time in enumerate(utc_times)],
        "n int, at timestamp_ntz",
    )

    def collect_ids_by_period(assign_periods):
        ids_by_period_df = (
            assign_periods(df, "at", [FIRST, SECOND_PERIOD], Clock())
            .groupBy("period")
            .agg(sort_array(collect_list("n")))
        )
        return dict(ids_by_period_df.collect())

    assert collect_ids_by_period(periods.in_local_hours) == {
        "first": [2, 3],
        "second": [4],
    }
    assert collect_ids_by_period(periods.in_local_days) == {
        "first": [1, 2, 3, 4],
        "second": [3, 4, 5],
    }


def test_padded_periods_include_both_bounds_and_exclude_null_dates(spark):
    days = [
        date(2023, 8, 30),
        date(2023, 8, 31),
        date(2023, 9, 7),
        date(2023, 9, 8),
        None,
    ]
    df = create_small_dataframe(spark, list(enumerate(days)), "n int, day date")
    padded_df = periods.assign_padded_periods(df, "day", [FIRST], before=2, after=1)
    assert collect_sorted_tuples(padded_df.select("n")) == [(1,), (2,)]


def test_null_join_keys_never_match_and_duplicate_keys_do_not_fan_out(spark):
    left_df = create_small_dataframe(spark, [[1], [1], [2], [None]], "k int")
    right_df = create_small_dataframe(
        spark, [[1, "one"], [None, "none"]], "k int, v string"
    )
    assert collect_sorted_tuples(joins.lookup_join(left_df, right_df, ["k"])) == [
        (1, "one"),
        (1, "one"),
        (2, None),
        (None, None),
    ]
    assert collect_sorted_tuples(joins.semi_join(right_df, left_df, ["k"])) == [
        (1, "one")
    ]
    with pytest.raises(TypeError, match="different types"):
        joins.lookup_join(left_df, spark.range(2).toDF("k"), ["k"])


def test_broadcast_hint_is_applied_only_within_row_limit(spark):
    df = spark.range(10)
    assert joins.broadcast_if_small(df, max_rows=9) is df
    assert_same_rows(joins.broadcast_if_small(df, max_rows=10), df)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = spark.range(200).selectExpr("id", "id % 4 AS k")
    right_df = spark.range(3).selectExpr("id AS k", "-id AS v")
    assert_same_rows(
        joins.stream_lookup_join(
            left_df, right_df, ["k"], "id", how, max_broadcast_rows=0
        ),
        left_df.join(right_df, "k", how),
    )


def test_range_join_matches_each_pair_once_across_buckets(spark):
    days = [date(2023, 1, day) for day in range(1, 29)]
    range_rows = [
        ["long", days[1], days[20]],
        ["one day", days[4], days[4]],
        ["backwards", days[20], days[1]],
    ]
    points_df = create_small_dataframe(spark, [[day] for day in days], "day date")
    ranges_df = create_small_dataframe(spark, range_rows, "r string, a date, b date")

    def count_matches_by_range(**options):
        joined_df = joins.range_join(
            points_df, ranges_df, "day", "a", "b", bucket_days=3, **options
        )
        return dict(joined_df.groupBy("r").agg(count("day")).collect())

    assert count_matches_by_range() == {"long": 20, "one day": 1}
    assert count_matches_by_range(keep_empty=True) == {
        "long": 20,
        "one day": 1,
        "backwards": 0,
    }


def test_standardize_uses_population_stddev_and_zeroes_constant_columns(spark):
    scaled_df = features.standardize(
        create_small_dataframe(spark, [[1, 0.1], [3, 0.1]], "x int, c double"),
        ["x", "c"],
    )
    assert collect_sorted_tuples(scaled_df.select("x_scaled", "c_scaled")) == [
        (-1.0, 0.0),
        (1.0, 0.0),
    ]


def test_null_profile_counts_each_incomplete_row_once(spark):
    profile = index_rows_by(
        "column_name",
        profiles.profile_nulls(
            create_small_dataframe(
                spark, [[None, None], [0, None], [0, 0]], "a int, b int"
            )
        ),
    )
    assert {name: row.n_missing for name, row in profile.items()} == {
        "a": 1,
        "b": 2,
        "*": 2,
    }


def test_stages_reference_earlier_stages_and_bind_parameters_as_literals(spark):
    script = "-- stage: big\nSELECT id FROM {numbers} WHERE id > :low\n"
    script += "-- stage: total\nSELECT sum(id), :note FROM {big}"
    # A dummy SQL injection payload that would break the query if interpolated.
    note = "x'; DROP TABLE numbers; -- {big}"
    assert collect_sorted_tuples(
        run_stages(spark, script, {"numbers": spark.range(5)}, {"low": 2, "note": note})
    ) == [(7, note)]


def test_braces_that_are_not_table_placeholders_are_preserved(spark):
    script = "-- stage: pairs\nSELECT id, '{other} }{' FROM {numbers} WHERE string(id) RLIKE '^[0-9]{2}$'"
    assert collect_sorted_tuples(
        run_stages(spark, script, {"numbers": spark.range(11)}, {})
    ) == [(10, "{other} }{")]


def test_rejects_scripts_with_no_stages_or_duplicate_stage_names(spark):
    with pytest.raises(ValueError, match="no line"):
        run_stages(spark, "SELECT 1", {}, {})
    with pytest.raises(ValueError, match="already taken"):
        run_stages(spark, "-- stage: a\nSELECT 1\n-- stage: a\nSELECT 2", {}, {})
