"""Tests for sales input validation and corrections, including out-of-order and replayed batches."""

import sys

import pandas as pd
import pytest

from tablecast.plans.sales import sql
from tablecast.plans.sales.corrections import (
    LagFeatureTable,
    SalesHistoryTable,
    run_corrections,
)
from tablecast.plans.sales.panel import SalesPaths
from tablecast.plans.sales.validation import run_input_validation
from tablecast.sources.catalog import SALES_HISTORY
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    query_duckdb_arrow,
    read_published,
    collect_sorted_rows,
    write_table,
    write_tables,
)


def test_validation_reports_failing_keys(spark, odd_dir, tmp_path):
    run_input_validation(spark, SalesPaths.in_folder(odd_dir), str(tmp_path))
    failures = read_published(spark, tmp_path, "failing_keys")
    failed_checks = set(failures.check_name[failures.store_id == 77])
    assert failed_checks == {
        "not_friday",
        "unknown_store",
        "no_covariates",
        "no_history",
    }


def test_corrections_are_idempotent_and_independent_of_batching_and_order(
    spark, odd_dir, tmp_path
):
    reports = odd_tables.ROWS["sales_reports"]
    output_dir = str(tmp_path / "out")
    for index, batch in enumerate([reports[7:], reports[:1], reports[1:7], reports]):
        write_table(tmp_path / f"{index}.parquet", "sales_reports", batch)
        changes = run_corrections(
            spark,
            SALES_HISTORY.path_in(odd_dir),
            f"{tmp_path}/{index}.parquet",
            output_dir,
        )
    assert changes.isEmpty()

    history = SalesHistoryTable(spark, output_dir)
    assert_matches_sql(
        history.table.read().drop("reported_at"), odd_dir, sql.SALES_REPORTS_UPSERT_SQL
    )
    assert [row[0] for row in collect_sorted_rows(history.quarantine.read())] == [
        11,
        12,
    ]
    merged = query_duckdb_arrow(odd_dir, sql.SALES_REPORTS_UPSERT_SQL).select(
        list(SALES_HISTORY.columns)
    )
    rebuilt_dir = write_tables(
        tmp_path / "rebuilt", sales_history=(row.values() for row in merged.to_pylist())
    )
    expected_sql = f"SELECT * EXCLUDE (is_complete) FROM ({sql.LAG_FEATURES_SQL})"
    assert_matches_sql(
        LagFeatureTable(spark, output_dir).table.read(), rebuilt_dir, expected_sql
    )
