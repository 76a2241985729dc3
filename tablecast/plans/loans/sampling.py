"""Stratified splits, class weights and oversampling for labeled loan applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tablecast.operators import balancing
from tablecast.operators.balancing import NEIGHBOR_SLACK, ClassSizes
from tablecast.operators.preparation import Preparation
from tablecast.operators.scaling import fill_missing
from tablecast.operators.splits import random_split, stratified_folds
from tablecast.plans.loans.applications import (
    LOAN_FEATURES,
    LOAN_ID,
    filter_labeled,
    load_applications,
    load_labels,
)
from tablecast.runtime import materialize, run_concurrently, new_temp_dir
from tablecast.sources.store import publish


def loan_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labeled applications to a stratified 80/20 train/test split with exact sizes."""
    df = materialize(load_labels(spark, data_dir))
    return df.withColumn("split", random_split(df, LOAN_ID, "label"))


def loan_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labeled applications to five shuffled, evenly sized stratified folds."""
    df = materialize(load_labels(spark, data_dir))
    return df.withColumn("fold", stratified_folds(df, LOAN_ID, "label"))


def loan_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that give both classes the same total weight."""
    df = load_labels(spark, data_dir)
    sizes = ClassSizes.of(df)
    return df.withColumns({"class_rows": sizes.class_rows(), "weight": sizes.weight()})


def _prepare(applications: DataFrame) -> tuple[DataFrame, Preparation, ClassSizes]:
    df = materialize(filter_labeled(applications))
    return df, *run_concurrently(
        df.sparkSession,
        lambda: Preparation.fit(df, LOAN_FEATURES),
        lambda: ClassSizes.of(df),
    )


def loan_minority_neighbors(
    spark: SparkSession, data_dir: str, slack: float = 0.0
) -> DataFrame:
    """Find the five nearest same-class neighbors of each minority-class application."""
    df, preprocessor, sizes = _prepare(load_applications(spark, data_dir))
    return balancing.minority_neighbors(
        df, LOAN_ID, preprocessor, sizes, slack
    ).withColumnRenamed("id", LOAN_ID)


def loan_minority_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`loan_minority_neighbors` by pruning cells that could only hold marginally closer neighbors."""
    return loan_minority_neighbors(spark, data_dir, NEIGHBOR_SLACK)


def balance_classes(applications: DataFrame, output_dir: str) -> DataFrame:
    """Publish real and synthetic feature vectors as ``balanced``; return the synthetic rows in original units."""
    df, preprocessor, sizes = _prepare(applications)
    draws = balancing.draw_synthetic_rows(
        balancing.minority_neighbors(df, LOAN_ID, preprocessor, sizes), sizes
    )
    publish(
        balancing.oversample(df, LOAN_ID, preprocessor, sizes, draws),
        f"{output_dir}/balanced",
    )

    minority_df = fill_missing(
        df.filter(col("label") == sizes.minority_label), preprocessor.medians
    )
    synthetic_df = balancing.interpolate_draws(
        draws, minority_df.select(LOAN_ID, array(*LOAN_FEATURES.numeric))
    )
    numeric_exprs = [
        f"values[{index}] AS {name}" for index, name in enumerate(LOAN_FEATURES.numeric)
    ]
    return synthetic_df.selectExpr(*draws.columns, *numeric_exprs)


def loan_smote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate SMOTE samples to balance the classes, each interpolated between a minority row and a near neighbor."""
    return balance_classes(
        load_applications(spark, data_dir), new_temp_dir(spark, "oversampling")
    )
