"""Incrementally update the stored history and its lag features from corrections and late-arriving reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, max_by, struct

from tablecast.functions.numeric import finite_or_default
from tablecast.operators.ordering import latest_per_key
from tablecast.operators.series import (
    LAG_FEATURES,
    LAGS,
    WHOLE_SERIES_FRAME,
    add_lags,
    with_expressions,
)
from tablecast.operators.skew import deduplicate_hot_keys, can_broadcast, spread_by
from tablecast.plans.sales.panel import KEY, SALES, SERIES, get_observations
from tablecast.runtime import materialize, run_concurrently, new_temp_dir
from tablecast.sources.catalog import SALES_HISTORY, SALES_REPORTS
from tablecast.sources.store import DELETED, StoredTable

# When several reports share a key, the one that sorts highest on these columns takes precedence.
REPORT_PRECEDENCE = ("reported_at", "report_id")


def has_complete_key() -> Column:
    """Check that a report's store, department and week are all non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in KEY))


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each complete key, with non-finite sales values replaced by null."""
    valid_reports = reports.filter(has_complete_key()).withColumn(
        SALES.value, finite_or_default(SALES.value)
    )
    return latest_per_key(valid_reports, KEY, REPORT_PRECEDENCE)


class SalesHistoryTable:
    """The stored history, one row per key, and a quarantine table for reports with incomplete keys.

    Each row records its source report, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.table = StoredTable(spark, f"{output}/history", KEY)
        self.quarantine = StoredTable(spark, f"{output}/quarantine", SALES_REPORTS.key)

    def create(self, history: DataFrame) -> None:
        """Create the history table if it does not exist."""
        if not self.table.exists():
            by_series = spread_by(deduplicate_hot_keys(history, SERIES), SERIES)
            deduplicated = SALES_HISTORY.without_copies(by_series).withColumn(
                SALES.value, finite_or_default(SALES.value)
            )
            audit_exprs = (
                "bigint(NULL) AS report_id",
                "'kept' AS action",
                "CAST(NULL AS TIMESTAMP_NTZ) AS reported_at",
            )
            self.table.replace(deduplicated.selectExpr("*", *audit_exprs))

    def merge(self, reports: DataFrame) -> None:
        """Upsert reports that are newer than the stored row for their key, and quarantine those with incomplete keys."""
        stored, latest_reports = self.table.read(), get_latest_reports(reports)
        if not can_broadcast(latest_reports.select(KEY)):
            stored = spread_by(stored, KEY, self.table.written_rows())
        precedence = struct(*REPORT_PRECEDENCE)
        matched = stored.join(latest_reports, KEY, "left_semi").select(
            *KEY, "action", precedence.alias("to_beat")
        )
        newer = latest_reports.join(matched, KEY, "left").filter(
            col("to_beat").isNull() | (precedence > col("to_beat"))
        )
        changes = newer.withColumn(
            "action", expr("IF(action IN ('kept', 'updated'), 'updated', 'inserted')")
        )
        run_concurrently(
            reports.sparkSession,
            lambda: self.table.upsert(changes.select(stored.columns)),
            lambda: self.quarantine.upsert(
                SALES_REPORTS.without_copies(reports.filter(~has_complete_key()))
            ),
        )


class LagFeatureTable:
    """A stored table of sales values and their lags. Updates recompute only the affected series."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = StoredTable(spark, f"{output}/lag_features", KEY)

    def create(self, history: DataFrame) -> None:
        """Create the feature table if it does not exist."""
        if not self.table.exists():
            self.table.replace(
                add_lags(get_observations(history).select(*KEY, SALES.value), SALES)
            )

    def apply(self, updates: DataFrame) -> DataFrame:
        """Upsert one sales value per key and return the changed feature rows. A null value deletes the key."""
        value_cols = [SALES.value, *LAG_FEATURES]
        stored = self.table.read()
        affected_series = updates.select(SERIES)
        # If there are too many series to broadcast, filter after the shuffle by series to avoid a second shuffle.
        if can_broadcast(affected_series):
            stored = stored.join(broadcast(affected_series), SERIES, "left_semi")
        old = stored.selectExpr(
            *KEY,
            f"struct({', '.join(value_cols)}) AS old",
            SALES.value,
            "false AS is_new",
        )
        combined = old.unionByName(
            updates.selectExpr(*KEY, SALES.value, "true AS is_new"),
            allowMissingColumns=True,
        )
        merged = (
            spread_by(combined, SERIES, self.table.written_rows())
            .groupBy(KEY)
            .agg(F.max("old"), max_by(SALES.value, "is_new"), F.max("is_new"))
            .toDF(*KEY, "old", SALES.value, "is_new")
            .withColumn(
                "is_touched", expr(f"max(is_new) {SALES.over(WHOLE_SERIES_FRAME)}")
            )
            .filter("is_touched")
        )
        lag_exprs = {
            name: f"IF({SALES.value} IS NULL, NULL, lag({SALES.value}, {lag}) IGNORE NULLS {SALES.over()})"
            for name, lag in zip(LAG_FEATURES, LAGS)
        }
        change_type = f"CASE WHEN old IS NULL THEN 'insert' WHEN {SALES.value} IS NULL THEN 'delete' ELSE 'update' END"
        changes = materialize(
            with_expressions(merged, lag_exprs)
            .filter(" OR ".join(f"NOT old.{name} <=> {name}" for name in value_cols))
            .selectExpr(*KEY, f"{change_type} AS change", *value_cols)
        )
        self.table.upsert(
            changes.withColumn(DELETED, expr("change = 'delete'")).drop("change")
        )
        return changes


def run_corrections(
    spark: SparkSession, history_path: str, reports_path: str, output: str
) -> DataFrame:
    """Merge a batch of reports into the stored history, refresh the lag features and return the changed feature rows.

    The first run initializes both tables from ``history_path``.
    """
    history_table = SalesHistoryTable(spark, output)
    lag_table = LagFeatureTable(spark, output)
    history = SALES_HISTORY.read(spark, history_path)
    reports = SALES_REPORTS.read(spark, reports_path)
    run_concurrently(
        spark, lambda: history_table.create(history), lambda: lag_table.create(history)
    )
    history_table.merge(reports)
    return lag_table.apply(
        history_table.table.read().join(
            reports.select(KEY).distinct(), KEY, "left_semi"
        )
    )


def sales_reports_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all reports and return the stored history with the action taken for each key."""
    history_table = SalesHistoryTable(spark, new_temp_dir(spark, "ledger"))
    history_table.create(SALES_HISTORY.load(spark, data_dir))
    history_table.merge(SALES_REPORTS.load(spark, data_dir))
    return history_table.table.read().drop("reported_at")


def lag_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag feature rows inserted, updated or deleted by the reports."""
    lag_table = LagFeatureTable(spark, new_temp_dir(spark, "lags"))
    lag_table.create(SALES_HISTORY.load(spark, data_dir))
    return lag_table.apply(get_latest_reports(SALES_REPORTS.load(spark, data_dir)))
