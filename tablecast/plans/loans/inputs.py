"""Feature preparation for loan applications. Transforms are fitted on labeled rows and applied to all rows."""

from pyspark.sql import DataFrame, SparkSession

from tablecast.operators.encoding import Vocabulary
from tablecast.operators.preparation import Preparation
from tablecast.operators.quantiles import exact_medians
from tablecast.operators.scaling import fill_missing
from tablecast.plans.loans.applications import (
    LOAN_FEATURES,
    LOAN_ID,
    filter_labeled,
    load_applications,
)
from tablecast.runtime import materialize, run_concurrently


def loan_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the median and missing categorical values with the mode."""
    df = materialize(load_applications(spark, data_dir))
    medians, vocabulary = run_concurrently(
        spark,
        lambda: exact_medians(filter_labeled(df), LOAN_FEATURES.numeric),
        lambda: Vocabulary.fit(filter_labeled(df), LOAN_FEATURES.categorical),
    )
    return vocabulary.fill_with_modes(fill_missing(df, medians)).drop("label")


def loan_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot vector size and active index, if any, for each application and categorical column."""
    columns = LOAN_FEATURES.categorical
    df = load_applications(spark, data_dir, *columns)
    vocabulary = Vocabulary.fit(filter_labeled(df), columns)
    stack_args = ", ".join(
        f"'{name}', {name}, {vocabulary.widths[name]}, {name}_slot" for name in columns
    )
    return vocabulary.encode(df, {name: f"{name}_slot" for name in columns}).selectExpr(
        LOAN_ID,
        f"stack({len(columns)}, {stack_args}) AS (column_name, category, width, slot)",
    )


def loan_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's feature vector in long format: scaled numeric features and active one-hot features."""
    df = materialize(load_applications(spark, data_dir))
    preprocessor = Preparation.fit(filter_labeled(df), LOAN_FEATURES)
    return preprocessor.feature_entries(preprocessor.transform(df), LOAN_ID)
