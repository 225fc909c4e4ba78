"""Test that skew-aware windows and salted joins match standard ones while distributing hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, row_number, spark_partition_id

from keyfold.operators.skew import SkewAwareWindow, salted_join
from tests.model.data import assert_rows_equal, collect_rows

ROW_COUNT = 30_000


def plain():
    return Window.partitionBy("team", "`user.id`").orderBy("cursor", "_raw_id")


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: two thirds of the rows share a key, and most of those have the same or a null cursor."""
    return spark.range(ROW_COUNT).selectExpr(
        "IF(id % 3 > 0, 'hot', CAST(id % 7 AS STRING)) AS team",
        "IF(id % 3 > 0, 0, id % 500) AS `user.id`",
        "CASE id % 5 WHEN 0 THEN hash(id) % 100 WHEN 1 THEN NULL ELSE 7 END AS cursor",
        "md5(CAST(id AS STRING)) AS _raw_id",
        "hash(id, 1) AS value",
    )


@pytest.fixture(scope="module")
def order(rows):
    return SkewAwareWindow(rows, ["team", "user.id"], ["cursor", "_raw_id"])


@pytest.fixture
def shuffles_as_planned(configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def get_max_partition_fraction(df):
    partition_sizes = (
        df.select(spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
    )
    return max(partition_sizes.field("counts").to_pylist()) / ROW_COUNT


def test_row_number_and_count_match_standard_window(rows, order):
    total = count("*").over(Window.partitionBy("team", "`user.id`"))
    assert_rows_equal(
        order.with_number("n", "total"),
        collect_rows(rows.select("*", row_number().over(plain()), total)),
    )


def test_lag_and_lead_match_standard_window(rows, order):
    value = col("value")
    assert_rows_equal(
        order.with_previous("other", value),
        collect_rows(rows.select("*", lag(value).over(plain()))),
    )
    assert_rows_equal(
        order.with_next("other", value),
        collect_rows(rows.select("*", lead(value).over(plain()))),
    )


def test_preceding_max_matches_standard_window(rows, order):
    expected = F.max("value").over(plain().rowsBetween(Window.unboundedPreceding, -1))
    assert_rows_equal(
        order.with_greatest_before("best", col("value")),
        collect_rows(rows.select("*", expected)),
    )


def test_window_handles_empty_and_unskewed_input(rows):
    assert (
        SkewAwareWindow(rows.filter("false"), ["team"], ["_raw_id"])
        .with_number("n", "total")
        .count()
        == 0
    )
    numbered_df = SkewAwareWindow(rows, ["_raw_id"], ["value"]).with_number(
        "n", "total"
    )
    assert_rows_equal(numbered_df.groupBy("n", "total").count(), [(1, 1, ROW_COUNT)])


def test_window_distributes_hot_key_across_partitions(order, shuffles_as_planned):
    assert get_max_partition_fraction(order.with_number("n", "total")) < 0.25


def test_salted_join_matches_standard_join_and_limits_skew(rows, shuffles_as_planned):
    max_by_key_df = (
        rows.groupBy("team", "`user.id`")
        .agg(F.max("value").alias("best"))
        .filter("team != '3'")
    )
    joined_df = salted_join(rows, max_by_key_df, ["team", "user.id"])
    assert_rows_equal(
        joined_df, collect_rows(rows.join(max_by_key_df, ["team", "user.id"]))
    )
    assert get_max_partition_fraction(joined_df) < 0.25
