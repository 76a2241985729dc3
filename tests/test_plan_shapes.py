"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from tablecast.plans.exams.regression import exam_random_split
from tablecast.plans.loans.rules import credit_rule_report
from tablecast.plans.sales import baselines, features, structure
from tablecast.plans.sales.covariates import StoreContext
from tablecast.plans.sales.panel import SalesPaths
from tablecast.sources.catalog import FORECAST_REQUESTS
from tests.support import get_physical_plan


def extract_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning keys of each shuffle, in reverse execution order."""
    return re.findall(
        r"\bExchange \w+\(?(.*?)(?:, \d+\))?, [A-Z_]+, \[", re.sub(r"#\d+L?", "", plan)
    )


@pytest.mark.parametrize(
    "query",
    [
        features.lag_features,
        features.rolling_features,
        features.ema_features,
        features.history_future_features,
        structure.weekly_grid_interpolation,
        structure.sales_seasonal_decomposition,
        baselines.baseline_forecast_errors,
        baselines.baseline_model_selection,
    ],
    ids=lambda query: query.__name__,
)
def test_series_queries_shuffle_once_without_python_udfs_or_joins(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert extract_shuffle_keys(plan) == ["store_id, dept_id"]
    assert not re.search("Python|Arrow|Join", plan)


@pytest.mark.parametrize("broadcast_bytes", ["1g", -1])
def test_model_features_partition_by_series_only_in_final_shuffle(
    spark, medium_dir, setting, broadcast_bytes
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    context = StoreContext.read(spark, SalesPaths.in_folder(medium_dir))
    for requests in (None, FORECAST_REQUESTS.load(spark, medium_dir)):
        last, *earlier = extract_shuffle_keys(
            get_physical_plan(features.model_rows(context, requests))
        )
        assert last == "store_id, dept_id"
        assert sorted(earlier) == (
            []
            if broadcast_bytes == "1g"
            else ["store_id"] * 2 + ["store_id, week_date"] * 2
        )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    assert "EqualTo(dept_id" in get_physical_plan(
        structure.longest_series_history(spark, small_dir)
    )
    assert "is_holiday" not in get_physical_plan(
        features.lag_features(spark, small_dir)
    )
    read_schema = "struct<loan_id:bigint,credit_score:int,loan_status:string>"
    assert read_schema in get_physical_plan(credit_rule_report(spark, small_dir))


def test_random_split_does_not_shuffle(spark, small_dir):
    assert (
        extract_shuffle_keys(get_physical_plan(exam_random_split(spark, small_dir)))
        == []
    )
