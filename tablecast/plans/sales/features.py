"""Feature tables for the sales models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecast.functions.dates import CALENDAR_FEATURES, calendar_columns
from tablecast.operators import series
from tablecast.operators.recursion import add_state_features, series_state
from tablecast.operators.scaling import Scaler
from tablecast.plans.sales.covariates import COVARIATES, StoreContext
from tablecast.plans.sales.panel import (
    KEY,
    SALES,
    SERIES,
    SalesPaths,
    combine_history_and_requests,
    load_observations,
    get_observations,
)
from tablecast.runtime import (
    HIGH_COMPRESSION_CODEC,
    materialize,
    scratch_tables,
    new_temp_dir,
)
from tablecast.sources.catalog import FORECAST_REQUESTS, SALES_HISTORY
from tablecast.sources.store import publish

MODEL_FEATURES = (
    *SERIES,
    "is_holiday_x",
    *COVARIATES,
    "is_holiday_y",
    "store_size",
    "type_code",
    *CALENDAR_FEATURES,
    *series.SERIES_FEATURES,
)


def add_model_features(enriched: DataFrame) -> DataFrame:
    """Add the remaining :data:`MODEL_FEATURES` to enriched rows. No feature leaks its own row's target."""
    return series.add_series_features(enriched, SALES, change_delay=1).withColumns(
        calendar_columns(SALES.date)
    )


def model_rows(context: StoreContext, requests: DataFrame | None = None) -> DataFrame:
    """Build features for observed and any requested weeks, partitioned for training with a single shuffle by series."""
    if requests is None:
        return add_model_features(get_observations(context.history, context.arrange))
    return add_model_features(
        combine_history_and_requests(context.history, requests, context.arrange)
    )


def build_forecast_state(observed: DataFrame, context: StoreContext) -> DataFrame:
    """Build each series' initial forecast state, carrying covariates and flags forward from its last observation."""
    return materialize(
        context.enrich(series_state(observed, SALES, carry=["is_holiday"]))
    )


def add_next_model_features(state: DataFrame) -> DataFrame:
    """Add the remaining :data:`MODEL_FEATURES` to forecast states dated at the week to predict."""
    return add_state_features(state).withColumns(calendar_columns(SALES.date))


def run_training_table(
    spark: SparkSession, paths: SalesPaths, output: str
) -> DataFrame:
    """Publish and return key, target and standardized features for all observed and requested weeks.

    The scaler is fitted on the observed weeks. Missing features stay null, and the scaled id columns end in ``_scaled``.
    """
    requests = FORECAST_REQUESTS.read(spark, paths.requests)
    context = StoreContext.read(spark, paths)
    df = model_rows(context, requests)
    feature_cols = [
        f"{name}_scaled" if name in SERIES else name for name in MODEL_FEATURES
    ]
    feature_exprs = (
        f"{source} AS {name}" for source, name in zip(MODEL_FEATURES, feature_cols)
    )
    with scratch_tables(spark, HIGH_COMPRESSION_CODEC) as write_scratch:
        table = write_scratch(
            df.selectExpr(*KEY, "is_future", SALES.value, *feature_exprs)
        )
        return publish(
            Scaler.fit(table.filter("NOT is_future"), feature_cols).transform(table),
            f"{output}/training_table",
        )


def sales_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table with all 58 standardized features."""
    return run_training_table(
        spark, SalesPaths.in_folder(data_dir), new_temp_dir(spark, "training")
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute date parts, period boundaries and holiday seasons for every history and request key."""
    keys = (
        SALES_HISTORY.load(spark, data_dir)
        .select(KEY)
        .union(FORECAST_REQUESTS.load(spark, data_dir).select(KEY))
    )
    return keys.distinct().withColumns(calendar_columns(SALES.date))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged sales for each observation and flag whether all lags are present."""
    lagged = series.add_lags(
        load_observations(spark, data_dir).select(*KEY, SALES.value), SALES
    )
    return lagged.withColumn("is_complete", col(f"lag_{max(series.LAGS)}").isNotNull())


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, standard deviation, minimum and maximum of the sales preceding each observation."""
    return series.add_rolling(load_observations(spark, data_dir), SALES).drop(
        SALES.value, "is_holiday"
    )


def pct_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's relative change from earlier sales values."""
    return series.add_changes(load_observations(spark, data_dir), SALES).drop(
        "is_holiday"
    )


def ema_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of all sales preceding each observation."""
    return series.add_emas(load_observations(spark, data_dir), SALES).drop(
        SALES.value, "is_holiday"
    )


def history_future_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all series features over observed and requested weeks together, so future weeks also get features."""
    df = combine_history_and_requests(
        SALES_HISTORY.load(spark, data_dir), FORECAST_REQUESTS.load(spark, data_dir)
    )
    return series.add_series_features(df.select(*KEY, "is_future", SALES.value), SALES)
