"""Tests that task memory, shuffles and scratch files stay bounded as tables grow."""

import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tablecast import runtime
from tablecast.operators import binning, skew
from tablecast.operators.recommend import score_movies, top_unseen
from tablecast.plans.sales import corrections, features, structure
from tablecast.plans.sales.panel import SalesPaths
from tablecast.sources.catalog import SALES_HISTORY
from tablecast.sources.store import publish_csv
from tests.support import get_physical_plan, collect_sorted_rows


def test_training_table_does_not_checkpoint_features(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(features, "materialize", pytest.fail)
    assert features.run_training_table(
        spark, SalesPaths.in_folder(odd_dir), str(tmp_path)
    ).count()
    assert not list(
        Path(urlparse(runtime.get_checkpoint_root(spark)).path).glob("work-*/scratch-*")
    )


@pytest.mark.parametrize(
    "query",
    [
        features.history_future_features,
        features.ema_features,
        structure.sales_seasonal_decomposition,
    ],
    ids=lambda query: query.__name__,
)
def test_series_partition_count_scales_with_row_count(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(skew, "TASK_ROWS", 2)
    [num_partitions] = re.findall(
        r"Exchange hashpartitioning\(.*?, (\d+)\)",
        get_physical_plan(query(spark, odd_dir)),
    )
    assert int(num_partitions) > SALES_HISTORY.load(spark, odd_dir).count() / 3


def test_history_table_deduplicates_in_bounded_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 50)
    columns = (
        "id DIV 2 store_id",
        "1L dept_id",
        "DATE '2021-01-01' week_date",
        "1D weekly_sales",
        "false is_holiday",
    )
    history_table = corrections.SalesHistoryTable(spark, str(tmp_path))
    history_table.create(runtime.materialize(spark.range(1000).selectExpr(*columns)))
    rows_per_file = [
        count
        for _, count in history_table.table.read()
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 500 and max(rows_per_file) <= 50


def test_refresh_shuffles_stored_lags_once(
    spark, odd_dir, tmp_path, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(corrections, "materialize", lambda df: df)
    history_df = SALES_HISTORY.load(spark, odd_dir)
    lag_table = corrections.LagFeatureTable(spark, str(tmp_path))
    lag_table.create(history_df)
    assert (
        get_physical_plan(lag_table.apply(history_df.filter("store_id = -77"))).count(
            "Exchange"
        )
        == 1
    )


def test_csv_export_sorts_in_bounded_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 50)
    output_dir = publish_csv(
        spark.range(1000).selectExpr("999 - id AS id"), str(tmp_path), ["id"]
    )
    ids_by_file = [
        path.read_text().split()[1:]
        for path in sorted(Path(urlparse(output_dir).path).glob("*.csv"))
    ]
    assert (
        sum(ids_by_file, []) == list(map(str, range(1000)))
        and max(map(len, ids_by_file)) <= 100
    )


def test_bloom_filter_keeps_matching_keys_with_few_false_positives(spark):
    df = spark.range(10_000).selectExpr("id % 100 AS a", "id DIV 100 AS b")
    filtered_rows = collect_sorted_rows(
        skew.apply_bloom_filter(df, df.filter("a = b"), ["a", "b"])
    )
    assert {(key, key) for key in range(100)} <= set(filtered_rows) and len(
        filtered_rows
    ) < 110


def test_movie_scores_are_aggregated_and_ranked_with_one_shuffle(spark):
    ratings_df = spark.range(99).selectExpr(
        "id % 9 AS user_id", "id AS movie_id", "4D AS rating"
    )
    neighbors_df = spark.range(9).selectExpr(
        "id AS user_id", "8 - id AS neighbor_id", "1D AS similarity"
    )
    post_union_plan = get_physical_plan(
        top_unseen(score_movies(neighbors_df, ratings_df))
    ).split("Union")[0]
    assert post_union_plan.count("Exchange") == 1


def list_checkpoint_paths(spark, pattern: str) -> set[Path]:
    return set(Path(urlparse(runtime.get_checkpoint_root(spark)).path).glob(pattern))


def test_iterative_fit_retains_one_checkpoint_and_cleans_up_on_exit(spark, monkeypatch):
    monkeypatch.setattr(binning, "UPDATES_PER_CHECKPOINT", 1)
    existing_checkpoints = list_checkpoint_paths(spark, "rdd-*")
    examples_df = spark.range(0, 9, numPartitions=1).selectExpr(
        "array(double(id)) AS values", "id AS label", "id AS draw"
    )
    with binning.BinnedRows(
        binning.Examples(examples_df, 9, [np.zeros(1)])
    ) as binned_rows:
        for _ in range(3):
            binned_rows.update(lambda block: block)
            assert binned_rows.total(
                lambda blocks: {0: sum(labels[0].sum() for *_, labels in blocks)}
            ) == {0: 36}
            assert (
                len(list_checkpoint_paths(spark, "rdd-*") - existing_checkpoints) == 1
            )
    assert list_checkpoint_paths(spark, "rdd-*") <= existing_checkpoints
