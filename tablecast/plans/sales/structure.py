"""Sales time series structure: summaries, weekly resampling, seasonal decomposition and time-based splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, weekday, when

from tablecast.functions.dates import FRIDAY
from tablecast.functions.numeric import finite_or_default
from tablecast.operators import series
from tablecast.operators.decomposition import decompose, interpolate, weekly_grid
from tablecast.operators.series import LAGS, Panel
from tablecast.operators.splits import DateSplitter, series_folds, series_holdout
from tablecast.plans.sales.panel import KEY, SALES, load_observations
from tablecast.runtime import materialize
from tablecast.sources.catalog import SALES_HISTORY


def decompose_sales(observations: DataFrame) -> DataFrame:
    """Decompose each series into trend, yearly seasonality and residual.

    Each series is first interpolated onto a weekly grid between its first and last observed Friday.
    """
    grid = weekly_grid(observations.filter(weekday(SALES.date) == FRIDAY), SALES)
    return decompose(
        interpolate(grid, SALES, "observed").drop(SALES.value),
        Panel(SALES.keys, SALES.date, "observed"),
    )


def sales_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additive decomposition of each series. Series shorter than two years get null components."""
    return decompose_sales(load_observations(spark, data_dir))


def weekly_grid_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to a complete Friday grid, returning both observed and interpolated sales."""
    history = series.deduplicate_by_date(SALES_HISTORY.load(spark, data_dir), SALES)
    grid = weekly_grid(
        history.withColumn(SALES.value, finite_or_default(SALES.value)), SALES
    )
    return interpolate(grid, SALES, "filled").withColumnRenamed(SALES.value, "observed")


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' length, date range, latest observation and number of rows with complete lags."""
    last_value_cols = {"last_sales": SALES.value, "last_is_holiday": "is_holiday"}
    summary = series.summarize_series(
        load_observations(spark, data_dir), SALES, last_value_cols
    )
    return summary.withColumn(
        "model_rows", expr(f"greatest(observations - {max(LAGS)}, 0)")
    )


def longest_series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series with the most observations, with rows numbered in date order."""
    observations = load_observations(spark, data_dir)
    return series.filter_series(
        observations, SALES, series.find_longest_series(observations, SALES)
    ).selectExpr(
        *KEY,
        f"row_number() {SALES.over()} AS position",
        SALES.value,
        "int(is_holiday) AS is_holiday",
    )


def _load_keys_with_complete_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    lagged = series.add_lags(load_observations(spark, data_dir), SALES, [max(LAGS)])
    return series.drop_incomplete_lags(lagged).select(KEY)


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign expanding-window validation folds to rows with complete lags, per series and by panel-wide dates."""
    keys = materialize(
        _load_keys_with_complete_lags(spark, data_dir).withColumn(
            "series_fold", series_folds(SALES)
        )
    )
    return keys.withColumn("panel_fold", DateSplitter.of(keys, SALES.date).fold())


def chronological_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows with complete lags as train or holdout, per series and by a panel-wide cutoff date."""
    keys = materialize(
        _load_keys_with_complete_lags(spark, data_dir).withColumn(
            "series_split", series_holdout(SALES)
        )
    )
    is_train = DateSplitter.of(keys, SALES.date).training_part().covers()
    return keys.withColumn("panel_split", when(is_train, "train").otherwise("holdout"))
