"""Clean and encode weekly store covariates and store attributes, and join them to sales rows."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_date

from tablecast.functions.numeric import finite_or_default
from tablecast.functions.sqltext import quoted
from tablecast.operators.columns import infer_feature_columns
from tablecast.operators.encoding import Vocabulary
from tablecast.operators.quantiles import approximate_medians, exact_medians
from tablecast.operators.scaling import Scaler, fill_missing
from tablecast.operators.skew import attach
from tablecast.operators.training import partition_for_training
from tablecast.plans.sales.panel import KEY, SALES, SERIES, SalesPaths
from tablecast.runtime import materialize, run_concurrently
from tablecast.sources.catalog import (
    FORECAST_REQUESTS,
    SALES_HISTORY,
    STORE_FEATURES,
    STORES,
)

COVARIATES = tuple(
    name for name, data_type in STORE_FEATURES.columns.items() if data_type == "DOUBLE"
)
# Columns whose name contains this (case-insensitive) hold spend on price cuts, where a missing value means zero.
MARKDOWN = "markdown"


def clean_covariates(covariates: DataFrame) -> DataFrame:
    """Deduplicate, impute missing markdowns with 0 and other numeric columns with their median, and cast flags to 0/1."""
    df = materialize(STORE_FEATURES.without_copies(covariates))
    numeric_cols = infer_feature_columns(df, exclude=STORE_FEATURES.key).numeric
    medians = exact_medians(
        df, [name for name in numeric_cols if MARKDOWN not in name.lower()]
    )
    fill_values = dict.fromkeys(numeric_cols, 0.0) | medians
    flags = {
        name: col(quoted(name)).cast("int")
        for name, data_type in df.dtypes
        if data_type == "boolean"
    }
    return fill_missing(df, fill_values).withColumns(flags)


def enrich(
    df: DataFrame, cleaned_covariates: DataFrame, stores: DataFrame, history: DataFrame
) -> DataFrame:
    """Join covariates and store attributes. The holiday flags are suffixed ``_x`` (``df``) and ``_y`` (covariates).

    The raw ``history`` is used to detect skewed stores that need to be split across several tasks.
    """
    sales = df.withColumn(
        "is_holiday", col("is_holiday").cast("int")
    ).withColumnRenamed("is_holiday", "is_holiday_x")
    covariates = cleaned_covariates.withColumnRenamed("is_holiday", "is_holiday_y")
    enriched = attach(sales, stores, STORES.key, source=history)
    enriched = attach(enriched, covariates, STORE_FEATURES.key, source=history)
    return enriched.select(
        *map(
            quoted,
            dict.fromkeys([*sales.columns, *covariates.columns, *stores.columns]),
        )
    )


def encode_store_types(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``type_code`` to the stores, fitting the vocabulary only on stores that have history."""
    stores_with_history = stores.join(
        history.select("store_id").distinct(), "store_id", "left_semi"
    )
    return Vocabulary.fit(stores_with_history, ["store_type"]).encode(
        stores, {"store_type": "type_code"}
    )


def build_store_type_report(
    history: DataFrame, requests: DataFrame, encoded_stores: DataFrame
) -> DataFrame:
    """Classify the type of each store with history or requests as 'known', 'unseen' or 'missing'."""
    active_stores = (
        history.select("store_id").union(requests.select("store_id")).distinct()
    )
    status = "CASE WHEN store_type IS NULL THEN 'missing' WHEN type_code IS NULL THEN 'unseen' ELSE 'known' END"
    return active_stores.join(encoded_stores, "store_id", "left").selectExpr(
        "store_id", "store_type", "type_code", f"{status} AS status"
    )


@dataclass(frozen=True)
class StoreContext:
    """The raw history, with the cleaned covariates and encoded store attributes used to enrich model inputs."""

    history: DataFrame
    covariates: DataFrame
    stores: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, paths: SalesPaths) -> Self:
        history = SALES_HISTORY.read(spark, paths.history)
        covariates = STORE_FEATURES.read(spark, paths.covariates)
        return cls.of(history, covariates, STORES.read(spark, paths.stores))

    @classmethod
    def of(cls, history: DataFrame, covariates: DataFrame, stores: DataFrame) -> Self:
        steps = lambda: clean_covariates(covariates), lambda: encode_store_types(
            history, stores
        )
        return cls(history, *run_concurrently(history.sparkSession, *steps))

    def enrich(self, df: DataFrame) -> DataFrame:
        return enrich(df, self.covariates, self.stores.drop("store_type"), self.history)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Enrich raw rows and repartition by series, so deduplication, windows and training share one shuffle."""
        return partition_for_training(self.enrich(df), self.history.count(), *SERIES)


def store_features_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly store covariates with missing values imputed."""
    return clean_covariates(STORE_FEATURES.load(spark, data_dir))


def store_feature_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-pass estimates of the medians used to impute missing covariates."""
    df = STORE_FEATURES.without_copies(STORE_FEATURES.load(spark, data_dir))
    return approximate_medians(
        df, [name for name in COVARIATES if MARKDOWN not in name]
    )


def store_features_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the covariates, fitting the scaler on the weeks up to the end of the sales history."""
    last_day = (
        SALES_HISTORY.load(spark, data_dir).agg(F.max(unix_date(SALES.date))).first()[0]
    )
    is_train = coalesce(unix_date(SALES.date) <= last_day, lit(False))
    df = STORE_FEATURES.without_copies(STORE_FEATURES.load(spark, data_dir))
    numeric_cols = [finite_or_default(name).alias(name) for name in COVARIATES]
    df = df.select(*STORE_FEATURES.key, is_train.alias("is_train"), *numeric_cols)
    return Scaler.fit(df.filter("is_train"), COVARIATES).transform(df)


def store_type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active store's type code and whether its type appears in the history."""
    history = SALES_HISTORY.load(spark, data_dir)
    stores = encode_store_types(history, STORES.load(spark, data_dir))
    return build_store_type_report(
        history, FORECAST_REQUESTS.load(spark, data_dir), stores
    )


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deduplicated history and request rows to their cleaned covariates and store attributes."""
    history = SALES_HISTORY.load(spark, data_dir).selectExpr("'history' AS source", "*")
    requests = FORECAST_REQUESTS.load(spark, data_dir).selectExpr(
        "'request' AS source", "*"
    )
    df = history.unionByName(requests, allowMissingColumns=True).dropDuplicates(
        ["source", *KEY]
    )
    df = df.withColumn(SALES.value, finite_or_default(SALES.value))
    return enrich(
        df,
        store_features_cleaned(spark, data_dir),
        STORES.load(spark, data_dir),
        history,
    )
