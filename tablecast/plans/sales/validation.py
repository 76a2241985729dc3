"""Data quality checks for the sales forecasting inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tablecast.functions.dates import FRIDAY
from tablecast.functions.numeric import is_finite
from tablecast.operators.skew import attach
from tablecast.plans.sales.panel import KEY, SALES, SERIES, SalesPaths
from tablecast.runtime import run_concurrently, create_local_dataframe, new_temp_dir
from tablecast.sources.catalog import (
    FORECAST_REQUESTS,
    SALES_HISTORY,
    STORE_FEATURES,
    STORES,
)
from tablecast.sources.store import publish


def _build_shared_checks(table: str) -> dict[str, str]:
    return {
        "repeated_row": f"{table}_rows - 1",
        "not_friday": f"weekday(week_date) != {FRIDAY}",
        "unknown_store": "store_is_listed IS NULL",
        "no_covariates": "covariate_holiday IS NULL",
        "holiday_mismatch": f"covariate_holiday != {table}_holiday",
    }


_HISTORY = SALES_HISTORY.name
_REQUESTS = FORECAST_REQUESTS.name
# Table name -> check name -> SQL expression that evaluates to a failure flag or failure count per key.
CHECKS = {
    _HISTORY: {**_build_shared_checks(_HISTORY), "missing_amount": "NOT has_amount"},
    _REQUESTS: {
        **_build_shared_checks(_REQUESTS),
        "already_known": f"{_HISTORY}_rows > 0",
        "no_history": "has_history IS NULL",
    },
}


def failing_keys(
    history: DataFrame, requests: DataFrame, covariates: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return one ``(key, table_name, check_name, failed_rows)`` row per key and failed check."""
    combined = history.select(
        *KEY,
        "is_holiday",
        lit(_HISTORY).alias("side"),
        is_finite(SALES.value).alias("has_amount"),
    )
    combined = combined.union(
        requests.select(*KEY, "is_holiday", lit(_REQUESTS), lit(False))
    )
    keys = combined.groupBy(KEY).agg(
        F.max("has_amount").alias("has_amount"),
        *(expr(f"count_if(side = '{table}') AS {table}_rows") for table in CHECKS),
        *(
            expr(f"max(is_holiday) FILTER (WHERE side = '{table}') AS {table}_holiday")
            for table in CHECKS
        ),
    )
    holidays = covariates.selectExpr(
        *STORE_FEATURES.key, "is_holiday AS covariate_holiday"
    ).distinct()
    keys = attach(
        keys,
        stores.selectExpr("store_id", "true AS store_is_listed"),
        STORES.key,
        source=combined,
    )
    keys = attach(keys, holidays, STORE_FEATURES.key, source=combined)
    keys = keys.join(
        history.select(SERIES).distinct().withColumn("has_history", lit(True)),
        SERIES,
        "left",
    )

    check_exprs = [
        f"'{table}', '{check}', IF({table}_rows > 0, bigint({failure_expr}), 0L)"
        for table, checks in CHECKS.items()
        for check, failure_expr in checks.items()
    ]
    stack_expr = f"stack({len(check_exprs)}, {', '.join(check_exprs)}) AS (table_name, check_name, failed_rows)"
    return keys.selectExpr(*KEY, stack_expr).filter("failed_rows > 0")


def run_input_validation(
    spark: SparkSession, paths: SalesPaths, output_dir: str
) -> DataFrame:
    """Publish the result of :func:`failing_keys` and return the failed and total row counts for each check."""
    history = SALES_HISTORY.read(spark, paths.history)
    requests = FORECAST_REQUESTS.read(spark, paths.requests)
    covariates = STORE_FEATURES.read(spark, paths.covariates)
    stores = STORES.read(spark, paths.stores)
    failures = failing_keys(history, requests, covariates, stores)
    published_failures, *row_counts = run_concurrently(
        spark,
        lambda: publish(failures, f"{output_dir}/failing_keys"),
        history.count,
        requests.count,
    )
    all_checks = create_local_dataframe(
        spark,
        [
            (table, check, 0, total)
            for (table, checks), total in zip(CHECKS.items(), row_counts)
            for check in checks
        ],
        "table_name STRING, check_name STRING, failed_rows BIGINT, total_rows BIGINT",
    )
    return (
        all_checks.unionByName(published_failures.drop(*KEY), allowMissingColumns=True)
        .groupBy("table_name", "check_name")
        .agg(
            F.sum("failed_rows").alias("failed_rows"),
            F.max("total_rows").alias("total_rows"),
        )
    )


def sales_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history and request rows with duplicate keys, non-Friday dates, unknown stores or missing covariates."""
    return run_input_validation(
        spark, SalesPaths.in_folder(data_dir), new_temp_dir(spark, "validation")
    )
