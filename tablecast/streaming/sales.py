"""Sales tables updated incrementally from the streams of reports and weekly sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from tablecast.functions.measures import error_measures
from tablecast.functions.numeric import finite_or_default, is_finite
from tablecast.operators.recursion import (
    DAYS_PER_STEP,
    RECENT,
    add_state_features,
    smoothed,
)
from tablecast.operators.series import EMA_SPANS
from tablecast.operators.skew import attach, apply_bloom_filter
from tablecast.plans.sales.corrections import REPORT_PRECEDENCE, has_complete_key
from tablecast.plans.sales.panel import KEY, SALES, SERIES
from tablecast.runtime import materialize, run_concurrently, new_temp_dir
from tablecast.sources.catalog import SALES_HISTORY, SALES_REPORTS, STORES
from tablecast.sources.store import NUM_BUCKETS, DELETED, BucketSpec, StoredTable
from tablecast.streaming.rollup import LatestRollup
from tablecast.streaming.runner import run_foreach_batch, replay

# The same weekday of the same week one year earlier.
SEASONAL_LAG_DAYS = 364


def follow_latest_reports(
    reports: DataFrame, stores: DataFrame, output: str
) -> DataFrame:
    """Upsert the latest report per key into ``latest_reports``; reports with incomplete keys go to ``quarantine``."""
    spark = reports.sparkSession
    latest_table = StoredTable(spark, f"{output}/latest_reports", KEY)
    quarantine_table = StoredTable(spark, f"{output}/quarantine", SALES_REPORTS.key)
    latest_report = F.max(struct(*REPORT_PRECEDENCE, SALES.value, "is_holiday"))
    # Each report with an incomplete key gets its own group, so that a single query feeds both tables.
    aggregated = (
        SALES_REPORTS.without_copies(reports)
        .groupBy(*KEY, when(~has_complete_key(), col("report_id")).alias("stray_id"))
        .agg(latest_report.alias("winner"), count("*").alias("versions"))
        .select(*KEY, "winner.*", "versions")
    )

    def upsert_batch(batch: DataFrame) -> None:
        batch = materialize(batch)
        amount = finite_or_default(SALES.value).alias(SALES.value)
        valid_reports = batch.filter(has_complete_key()).select(
            *KEY, "report_id", amount, "versions"
        )
        run_concurrently(
            spark,
            lambda: latest_table.upsert(attach(valid_reports, stores, STORES.key)),
            lambda: quarantine_table.upsert(
                batch.filter(~has_complete_key()).select(*SALES_REPORTS.columns)
            ),
        )

    run_foreach_batch(aggregated, output, "update", upsert_batch)
    return latest_table.read()


def follow_series_state(history: DataFrame, output: str) -> DataFrame:
    """Maintain ``series_state``, the features for the next week of each series.

    Late data can fall anywhere in a series, so the state holds its full history, at most one amount per calendar day.
    """
    table = StoredTable(history.sparkSession, f"{output}/series_state", SERIES)
    weeks_desc = expr(
        f"sort_array(collect_set(struct({SALES.date}, {SALES.value})), false) AS weeks"
    )
    states = history.filter(is_finite(SALES.value)).groupBy(SERIES).agg(weeks_desc)
    features = add_state_features(
        states.withColumn(RECENT, col(f"weeks.{SALES.value}"))
    ).selectExpr(
        *SERIES,
        "bigint(size(weeks)) AS observations",
        f"date_add(weeks[0].{SALES.date}, {DAYS_PER_STEP}) AS next_date",
        "lag_1",
        "lag_52",
        "roll_mean_4",
        "roll_std_4",
        *(
            f"aggregate(reverse({RECENT}), double(NULL), (ema, x) -> {smoothed('ema', 'x', span)}) AS ema_{span}"
            for span in EMA_SPANS
        ),
    )
    run_foreach_batch(features, output, "update", table.upsert)
    return table.read()


def follow_forecast_errors(
    reports: DataFrame, history: DataFrame, output: str, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Maintain ``weekly_errors``, comparing reported sales with a seasonal naive (same week last year) forecast.

    Forecasts are bucketed by week once per run, so each micro-batch reads only the buckets for its weeks. A Bloom
    filter limits the shuffle to forecasts that may match the batch's keys, and duplicate history rows are dropped
    in that shuffle.
    """
    spark = reports.sparkSession
    week_buckets = BucketSpec([SALES.date], buckets)
    forecasts = StoredTable(
        spark, new_temp_dir(spark, "forecasts"), buckets=week_buckets
    )
    forecast_date = f"date_add({SALES.date}, {SEASONAL_LAG_DAYS}) AS {SALES.date}"
    observed = history.filter(is_finite(SALES.value))
    forecasts.replace(
        observed.selectExpr(*SERIES, forecast_date, f"{SALES.value} AS forecast")
    )

    def join_forecasts(batch: DataFrame, bucket_ids: Sequence[int]) -> DataFrame:
        candidates = forecasts.read(bucket_ids)
        join_keys = batch.select(
            *(
                col(name).try_cast(candidates.schema[name].dataType).alias(name)
                for name in KEY
            )
        )
        return batch.join(
            apply_bloom_filter(candidates, join_keys, KEY).dropDuplicates(KEY), KEY
        )

    def aggregate_errors(latest_actuals: DataFrame) -> DataFrame:
        metrics = error_measures(
            "actual", "forecast", "n", "zero_actuals", "mae", "rmse", "mape"
        )
        return (
            latest_actuals.groupBy(SALES.date)
            .agg(*metrics)
            .withColumn(DELETED, col("n") == 0)
        )

    actuals = reports.select(
        *KEY, *REPORT_PRECEDENCE, finite_or_default(SALES.value).alias("actual")
    )
    return LatestRollup(
        StoredTable(spark, f"{output}/actuals", KEY, week_buckets),
        REPORT_PRECEDENCE,
        StoredTable(spark, f"{output}/weekly_errors", [SALES.date]),
        aggregate_errors,
        join_forecasts,
    ).follow(actuals, output)


def stream_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reports and return the latest one for each store, department and week."""
    reports = replay(spark, SALES_REPORTS, data_dir)
    return follow_latest_reports(
        reports, STORES.load(spark, data_dir), new_temp_dir(spark, "latest-reports")
    )


def stream_series_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full sales history and return the features for the next week of each series."""
    return follow_series_state(
        replay(spark, SALES_HISTORY, data_dir), new_temp_dir(spark, "series-state")
    )


def stream_weekly_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reports and return the weekly errors of a seasonal naive (same week last year) forecast."""
    reports = replay(spark, SALES_REPORTS, data_dir)
    return follow_forecast_errors(
        reports,
        SALES_HISTORY.load(spark, data_dir),
        new_temp_dir(spark, "forecast-errors"),
    )
