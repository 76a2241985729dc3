"""The sales panel definition, input paths and loading helpers."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by

from tablecast.functions.numeric import is_finite
from tablecast.functions.sqltext import quoted
from tablecast.operators.series import PreShuffleTransform, Panel, deduplicate_by_date
from tablecast.operators.skew import deduplicate_hot_keys, spread_by
from tablecast.sources.catalog import (
    FORECAST_REQUESTS,
    SALES_HISTORY,
    STORE_FEATURES,
    STORES,
)

SALES = Panel(keys=("store_id", "dept_id"), date="week_date", value="weekly_sales")
SERIES = list(SALES.keys)
KEY = list(SALES.row_key)


@dataclass(frozen=True)
class SalesPaths:
    """Paths to the sales inputs, each either Parquet or CSV with a header. Not every job needs the requests."""

    history: str
    covariates: str
    stores: str
    requests: str | None = None

    @classmethod
    def in_folder(cls, data_dir: str) -> Self:
        return cls(
            *(
                table.path_in(data_dir)
                for table in (SALES_HISTORY, STORE_FEATURES, STORES, FORECAST_REQUESTS)
            )
        )


def spread_series(rows: DataFrame) -> DataFrame:
    """Repartition by series so that partition size does not grow with the table."""
    return spread_by(rows, SERIES)


def get_observations(
    history: DataFrame, partition_fn: PreShuffleTransform = spread_series
) -> DataFrame:
    """Return deduplicated history rows with finite sales. ``partition_fn`` is passed to :func:`deduplicate_by_date`."""
    return deduplicate_by_date(
        history.filter(is_finite(SALES.value)), SALES, partition_fn
    )


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_observations(SALES_HISTORY.load(spark, data_dir))


def combine_history_and_requests(
    history: DataFrame,
    requests: DataFrame,
    partition_fn: PreShuffleTransform = spread_series,
) -> DataFrame:
    """Return one row per observed or requested key, with ``is_future`` (no sales value) and ``is_requested`` flags."""
    observed = history.filter(is_finite(SALES.value)).withColumn(
        "is_requested", lit(False)
    )
    combined = observed.unionByName(
        requests.withColumn("is_requested", lit(True)), allowMissingColumns=True
    )
    by_series = partition_fn(deduplicate_hot_keys(combined, SERIES))
    value_cols = [
        name for name in by_series.columns if name not in (*KEY, "is_requested")
    ]
    return by_series.groupBy(KEY).agg(
        F.min("is_requested").alias("is_future"),
        *(min_by(quoted(name), "is_requested").alias(name) for name in value_cols),
        F.max("is_requested").alias("is_requested"),
    )
