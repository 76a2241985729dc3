"""Baseline forecasts for benchmarking trained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablecast.functions.measures import error_measures
from tablecast.operators.evaluation import summarize_folds
from tablecast.operators.least_squares import fit_linear
from tablecast.operators.recursion import (
    FORECAST,
    HORIZON,
    forecast_recursively,
    recent_mean,
    series_state,
    timeline,
)
from tablecast.operators.series import (
    PRECEDING_ROWS_FRAME,
    LAG_FEATURES,
    add_lags,
    add_rolling,
    drop_incomplete_lags,
)
from tablecast.operators.splits import DateSplitter, series_folds
from tablecast.plans.sales.exchange import (
    read_forecast_csv,
    with_line_numbers,
    write_forecast_csv,
)
from tablecast.plans.sales.panel import (
    KEY,
    SALES,
    SERIES,
    combine_history_and_requests,
    load_observations,
)
from tablecast.runtime import materialize, create_local_dataframe, new_temp_dir
from tablecast.sources.catalog import FORECAST_REQUESTS, SALES_HISTORY

BASELINE_LAGS = (1, 52)
MOVING_AVERAGE_ROWS = 4
# Each baseline uses the feature column of the same name as its prediction. Ties go to the first one listed.
BASELINES = (
    *(f"lag_{lag}" for lag in BASELINE_LAGS),
    f"roll_mean_{MOVING_AVERAGE_ROWS}",
)


def _with_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    lagged = add_lags(load_observations(spark, data_dir), SALES, BASELINE_LAGS)
    return add_rolling(lagged, SALES, [MOVING_AVERAGE_ROWS])


def _unpivot_baselines(df: DataFrame, *extra_cols: str) -> DataFrame:
    stack_args = ", ".join(f"'{name}', {name}" for name in BASELINES)
    return df.selectExpr(
        *SERIES,
        *extra_cols,
        SALES.value,
        f"stack({len(BASELINES)}, {stack_args}) AS (model, predicted)",
    )


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-step-ahead error metrics for each baseline and series."""
    predictions = _unpivot_baselines(_with_baselines(spark, data_dir)).filter(
        "predicted IS NOT NULL"
    )
    return predictions.groupBy(*SERIES, "model").agg(
        *error_measures(SALES.value, "predicted")
    )


def baseline_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each baseline's RMSE over five time-based folds per series and flag the best baseline."""
    with_folds = drop_incomplete_lags(_with_baselines(spark, data_dir)).withColumn(
        "fold", series_folds(SALES)
    )
    predictions = _unpivot_baselines(with_folds.filter("fold > 0"), "fold")
    scores = predictions.groupBy(*SERIES, "model", "fold").agg(
        *error_measures(SALES.value, "predicted", "rmse")
    )
    return summarize_folds(scores, BASELINES, SERIES)


def baseline_recursive_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series followed by a twelve-week recursive moving-average forecast."""
    observed = load_observations(spark, data_dir)
    moving_average = expr(recent_mean(MOVING_AVERAGE_ROWS))
    state = series_state(observed, SALES, depth=MOVING_AVERAGE_ROWS, spans=())
    forecasts = forecast_recursively(
        state,
        SALES,
        lambda df: df.withColumn(FORECAST, moving_average),
        steps_per_checkpoint=HORIZON,
    )
    return timeline(observed, forecasts, SALES)


def sales_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one least-squares model on the seven lags across all series and evaluate it on the latest 20% of dates."""
    lagged = add_lags(load_observations(spark, data_dir), SALES).select(
        SALES.date, SALES.value, *LAG_FEATURES
    )
    df = materialize(drop_incomplete_lags(lagged))
    is_train = DateSplitter.of(df, SALES.date).training_part().covers()
    terms = []
    if model := fit_linear(df.filter(is_train), LAG_FEATURES, SALES.value):
        holdout = df.filter(~is_train).withColumn("predicted", model.prediction())
        metrics = holdout.agg(
            *error_measures(SALES.value, "predicted", "n", "rmse")
        ).first()
        coefficients = zip(
            ("intercept", *LAG_FEATURES), (model.intercept, *model.coefficients)
        )
        terms = [
            (*coefficient, model.training_rows, *metrics)
            for coefficient in coefficients
        ]
    return create_local_dataframe(
        spark,
        terms,
        "term STRING, coefficient DOUBLE, train_rows BIGINT, holdout_rows BIGINT, holdout_rmse DOUBLE",
    )


def get_last_known_sales(history: DataFrame, requests: DataFrame) -> DataFrame:
    """For each distinct request, return the latest sales value of its series before the requested week."""
    last_sales_expr = (
        f"last({SALES.value}, true) {SALES.over(PRECEDING_ROWS_FRAME)} AS {SALES.value}"
    )
    df = combine_history_and_requests(history, requests).selectExpr(
        *KEY, last_sales_expr, "is_requested"
    )
    return df.filter("is_requested").drop("is_requested")


def naive_forecast_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the last known sales as the forecast CSV, then read it back with line numbers."""
    forecasts = get_last_known_sales(
        SALES_HISTORY.load(spark, data_dir), FORECAST_REQUESTS.load(spark, data_dir)
    )
    csv_dir = write_forecast_csv(forecasts, new_temp_dir(spark, "naive-forecast"))
    return with_line_numbers(read_forecast_csv(spark, csv_dir))
