import random
import statistics

import pandas as pd
import pytest
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from tablecast.operators.ordering import (
    RANGE_COLUMN,
    OrderedGroups,
    add_row_numbers,
    top_per_group,
)
from tablecast.operators.quantiles import exact_medians, values_at_ranks
from tablecast.operators.skew import attach, deduplicate_hot_keys
from tablecast.plans.sales.covariates import store_feature_medians_approx
from tests.support import query_duckdb_pandas, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_on_a_cluster, how):
    df = spark.range(600).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS key"
    )
    lookup = spark.range(40).selectExpr("int(id) AS key", "-id AS value")
    assert collect_sorted_rows(attach(df, lookup, ["key"], how)) == collect_sorted_rows(
        df.join(lookup, "key", how)
    )


def test_hot_key_is_spread_across_partitions(spark, as_on_a_cluster):
    df = spark.range(6000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    joined = attach(df, df.groupBy("key").count(), ["key"])
    partition_sizes = joined.groupBy(spark_partition_id()).agg(count("count")).collect()
    assert max(size for _, size in partition_sizes) < 1000


def test_only_hot_keys_are_deduplicated(spark, as_on_a_cluster):
    df = spark.range(900).selectExpr(
        "IF(id < 300, -1, id div 2) AS key", "IF(id < 300, id % 3, 0) AS day"
    )
    deduplicated = collect_sorted_rows(deduplicate_hot_keys(df, ["key"]))
    assert deduplicated == [
        (-1, 0),
        (-1, 1),
        (-1, 2),
        *((i // 2, 0) for i in range(300, 900)),
    ]


def test_only_small_lookups_are_broadcast(spark):
    df = spark.range(10**7).withColumnRenamed("id", "key")
    assert "BroadcastHashJoin" in get_physical_plan(attach(df, df.limit(5), ["key"]))
    assert "Broadcast" not in get_physical_plan(
        attach(df, df.withColumn("value", lit(1)), ["key"])
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [desc("id")], 2
    )
    assert collect_sorted_rows(top_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]
    assert "Partial" in get_physical_plan(top_df)


def test_row_numbers_are_consecutive_across_range_partitions(frame, as_on_a_cluster):
    words = [f"w{number}" for number in random.Random(1).sample(range(10**6), 300)]
    numbered = add_row_numbers(
        frame("word STRING", zip(words)), ["word"], "number", start=1
    )
    assert collect_sorted_rows(numbered) == [
        (word, number) for number, word in enumerate(sorted(words), start=1)
    ]


def test_running_totals_and_lead_values_span_range_partitions(frame, as_on_a_cluster):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaabc"), position, rng.randrange(9)) for position in range(200)
    ]
    groups = OrderedGroups(["key"], col("position"))
    partitioned = groups.cut(frame("key STRING, position INT, amount INT", rows))
    assert partitioned.where("key = 'a'").select(RANGE_COLUMN).distinct().count() > 2

    result = groups.with_running_totals(
        groups.with_next(partitioned, "next", col("amount")), {"sum": "amount"}
    )
    result = result.toPandas().sort_values("position")
    amounts = result.groupby("key").amount
    expected = pd.DataFrame(
        {
            "sum": amounts.cumsum(),
            "sum_total": amounts.transform("sum"),
            "next": amounts.shift(-1),
        }
    )
    pd.testing.assert_frame_equal(result[list(expected)], expected, check_dtype=False)


def test_exact_medians_average_middle_values_and_ignore_missing(frame):
    rows = [
        (1, 5.0, None),
        (2, float("nan"), None),
        (3, 7.0, None),
        (10, 9.0, None),
        (None, float("inf"), None),
    ]
    assert exact_medians(frame("a INT, b DOUBLE, c DOUBLE", rows), "abc") == {
        "a": 2.5,
        "b": 7.0,
        "c": None,
    }


def test_exact_median_between_two_heavily_duplicated_values(spark):
    df = spark.range(40_000).selectExpr(
        "IF(id % 2 = 0, 1D, 1e300) AS x", "pow(1.001, id % 9973) AS y"
    )
    expected = {
        "x": 5e299,
        "y": statistics.median(1.001 ** (i % 9973) for i in range(40_000)),
    }
    assert exact_medians(df, "xy") == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("value", ["xxhash64(id)", "IF(id % 3 = 0, 0.5D, sin(id))"])
def test_values_at_ranks_refines_oversized_brackets(spark, value):
    df = spark.range(60_000).selectExpr("int(id % 2) AS group", f"{value} AS value")
    sorted_values = {
        group: sorted(group_pdf.value)
        for group, group_pdf in df.toPandas().groupby("group")
    }
    target_ranks = [
        (group, rank)
        for group in sorted_values
        for rank in (1, 77, 15_000, 18_500, 30_000)
    ]
    actual = values_at_ranks(df, lambda sizes: target_ranks, max_bracket_rows=10)
    assert actual == {
        (group, rank): sorted_values[group][rank - 1] for group, rank in target_ranks
    }


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approximate_medians_are_within_rank_tolerance(run, request, folder):
    data_dir = request.getfixturevalue(folder)
    features = query_duckdb_pandas(data_dir, "SELECT DISTINCT * FROM store_features")
    result = run(store_feature_medians_approx, data_dir)
    assert list(result.column_name) == [
        "temperature",
        "fuel_price",
        "cpi",
        "unemployment",
    ]
    for column, valid_count, missing_count, median in result.itertuples(index=False):
        values = features[column][features[column].abs() < float("inf")]
        assert (valid_count, missing_count, pd.isna(median)) == (
            len(values),
            len(features) - len(values),
            values.empty,
        )
        assert (
            max((values < median).sum(), (values > median).sum()) <= 0.505 * valid_count
        )
