"""Linear and quadratic regression of exam score on study hours."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)

from tablecast.functions.measures import error_measures
from tablecast.functions.numeric import finite_or_default, is_finite
from tablecast.operators.columns import profile_columns
from tablecast.operators.least_squares import (
    PolynomialFit,
    fit_polynomials,
    polynomial_terms,
)
from tablecast.operators.splits import random_split
from tablecast.runtime import materialize, create_local_dataframe, new_temp_dir
from tablecast.sources.catalog import EXAM_RESULTS
from tablecast.sources.store import publish_all

RESULT_ID, HOURS, SCORE = EXAM_RESULTS.columns
MODEL_DEGREES = {"linear": 1, "quadratic": 2}
MAX_DEGREE = max(MODEL_DEGREES.values())

_METRICS = ("mae", "mse", "rmse", "r2")
_MODEL_SCHEMA = ", ".join(
    f"{name} DOUBLE" for name in ("intercept", "coef_hours", "coef_hours_sq", *_METRICS)
)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read exam results, generating surrogate IDs from row position if the input has no ID column."""
    results = EXAM_RESULTS.read(spark, path)
    if RESULT_ID in results.columns:
        return results
    return materialize(
        results.select(monotonically_increasing_id().alias(RESULT_ID), "*")
    )


def is_complete() -> Column:
    """Return a predicate matching results with finite study hours and a non-null score."""
    return is_finite(HOURS) & col(SCORE).isNotNull()


def _with_split(results: DataFrame) -> DataFrame:
    split = when(
        is_complete(), random_split(results.filter(is_complete()), RESULT_ID)
    ).otherwise("unlabelled")
    return results.filter(is_finite(HOURS)).withColumn("split", split)


def _fit(train_df: DataFrame) -> dict[str, PolynomialFit]:
    fits = fit_polynomials(train_df, HOURS, SCORE, MAX_DEGREE)
    return {
        model: fits[degree] for model, degree in MODEL_DEGREES.items() if degree in fits
    }


def _with_predictions(df: DataFrame, fits: Mapping[str, PolynomialFit]) -> DataFrame:
    null_value = lit(None).cast("double")
    return df.withColumns(
        {
            f"predicted_{model}": (
                fits[model].prediction() if model in fits else null_value
            )
            for model in MODEL_DEGREES
        }
    )


def _evaluate(predictions: DataFrame, fits: Mapping[str, PolynomialFit]) -> list[tuple]:
    """Return one tuple per model with its name, scored row count, coefficients and error metrics."""
    if not fits:
        return []
    metric_exprs = [
        struct(*error_measures(SCORE, f"predicted_{model}", "n", *_METRICS))
        for model in fits
    ]
    return [
        (model, count, *fits[model].coefficients(MAX_DEGREE), *metrics)
        for model, (count, *metrics) in zip(
            fits, predictions.agg(*metric_exprs).first()
        )
    ]


def run_regression_report(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Fit both models on a random 80% split and return holdout metrics, or no rows if either cannot be fitted.

    Publishes the input's ``column_profile`` and the ``holdout_predictions``.
    """
    results = read_results(spark, path)
    split_df = _with_split(results)
    fits = _fit(split_df.filter("split = 'train'"))
    tables = {
        "column_profile": profile_columns(results, EXAM_RESULTS.name),
        "holdout_predictions": _with_predictions(
            split_df.filter("split = 'test'").drop("split"), fits
        ),
    }
    holdout_df = publish_all(output_dir, tables)["holdout_predictions"]
    evaluations = _evaluate(holdout_df, fits) if len(fits) == len(MODEL_DEGREES) else ()
    report = [
        (model, fits[model].centred.training_rows, *values)
        for model, *values in evaluations
    ]
    return create_local_dataframe(
        spark,
        report,
        f"model STRING, train_rows BIGINT, test_rows BIGINT, {_MODEL_SCHEMA}",
    )


def exam_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and holdout metrics of the linear and quadratic models."""
    return run_regression_report(
        spark, EXAM_RESULTS.path_in(data_dir), new_temp_dir(spark, "exams")
    )


def exam_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both least-squares models on all complete results and return their coefficients and in-sample metrics."""
    df = EXAM_RESULTS.load(spark, data_dir).filter(is_complete())
    fits = _fit(df)
    report = _evaluate(_with_predictions(df, fits), fits)
    return create_local_dataframe(
        spark, report, f"model STRING, n BIGINT, {_MODEL_SCHEMA}"
    )


def exam_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result with finite hours, its split, and predictions from models fitted on the training split."""
    split_df = _with_split(EXAM_RESULTS.load(spark, data_dir))
    return _with_predictions(split_df, _fit(split_df.filter("split = 'train'")))


def exam_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all results to a reproducible 80/20 train/test split with exact sizes."""
    results = EXAM_RESULTS.load(spark, data_dir)
    return results.withColumns(
        {HOURS: finite_or_default(HOURS), "split": random_split(results, RESULT_ID)}
    )


def exam_polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quadratic model's design matrix (bias, hours, hours squared) along with the score."""
    hours, hours_sq = polynomial_terms(HOURS, MAX_DEGREE)
    df = EXAM_RESULTS.load(spark, data_dir).filter(is_complete())
    return df.selectExpr(
        RESULT_ID, "1D AS bias", f"{hours} AS hours", f"{hours_sq} AS hours_sq", SCORE
    )


def exam_score_scatter(
    spark: SparkSession, data_dir: str, hours_per_bin: float = 0.5
) -> DataFrame:
    """Count results by score and study-hours bin, so the scatter plot data does not grow with the table."""
    df = EXAM_RESULTS.load(spark, data_dir).filter(is_complete())
    bin_start = col(HOURS) - pmod(HOURS, lit(hours_per_bin))
    return df.groupBy(bin_start.alias("hours_from"), SCORE).agg(
        F.count("*").alias("results")
    )
