import math

import numpy as np
import pytest

from tablecast.operators.least_squares import fit_linear, fit_polynomials
from tablecast.plans.exams.regression import (
    exam_actual_vs_predicted,
    exam_least_squares,
    exam_regression_report,
    run_regression_report,
)
from tablecast.plans.sales.baselines import sales_lag_regression
from tablecast.plans.sales.sql import CHRONOLOGICAL_HOLDOUT_SQL, LAG_FEATURES_SQL
from tests.support import query_duckdb_pandas, friday, read_published, write_tables


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_predictions_and_report_match_numpy_fit_on_training_split(run, request, folder):
    data_dir = request.getfixturevalue(folder)
    predictions = run(exam_actual_vs_predicted, data_dir)
    report = run(exam_regression_report, data_dir).set_index("model")
    train, test = (
        predictions[predictions.split == split] for split in ("train", "test")
    )
    assert ((predictions.split == "unlabelled") == predictions.exam_scores.isna()).all()
    assert len(test) == math.ceil((len(train) + len(test)) / 5)
    for model, degree in (("linear", 1), ("quadratic", 2)):
        polynomial = np.polynomial.Polynomial.fit(
            train.study_hours, train.exam_scores, degree
        ).convert()
        np.testing.assert_allclose(
            predictions[f"predicted_{model}"],
            polynomial(predictions.study_hours),
            atol=1e-8,
        )
        errors = test.exam_scores - polynomial(test.study_hours)
        mse = (errors**2).mean()
        metrics = (
            errors.abs().mean(),
            mse,
            mse**0.5,
            1 - mse / test.exam_scores.var(ddof=0),
        )
        coefficients = np.pad(polynomial.coef, (0, 2 - degree))
        np.testing.assert_allclose(
            report.loc[model],
            [len(train), len(test), *coefficients, *metrics],
            atol=1e-8,
        )


@pytest.mark.parametrize(
    ("hours", "models"),
    [([0.1], []), ([0.1, 0.7], ["linear"]), ([0, 1, 13], ["linear", "quadratic"])],
)
def test_fit_requires_enough_distinct_study_hours(run, tmp_path, hours, models):
    data_dir = write_tables(
        tmp_path,
        exam_results=[(index, value, 50) for index, value in enumerate(hours * 7)],
    )
    fits = run(exam_least_squares, data_dir)
    assert list(fits.model) == models
    assert (fits.r2 == 1).all()
    assert run(exam_regression_report, data_dir).empty == ("quadratic" not in models)


def test_polynomial_fit_is_numerically_stable_with_large_offset(spark):
    df = spark.range(50).selectExpr("1e6 + id AS x", "5 + 2 * id - 0.5D * id * id AS y")
    fit = fit_polynomials(df, "x", "y", max_degree=2)[2]
    assert (
        max(
            abs(y - predicted)
            for y, predicted in df.select("y", fit.prediction()).collect()
        )
        < 1e-8
    )


def test_fit_linear_returns_none_for_collinear_features(spark):
    df = spark.range(50).selectExpr(
        "sin(id) AS a", "cos(id) AS b", "3 * sin(id) - cos(id) + 1 AS c", "id AS y"
    )
    assert fit_linear(df, "ab", "y") is not None
    assert fit_linear(df, "abc", "y") is None
    assert fit_linear(df.selectExpr("*", "IF(y < 0, 0, 0.7D) AS k"), "ak", "y") is None


def test_regression_report_accepts_csv_without_ids(spark, tmp_path):
    lines = [
        "study_hours,exam_scores",
        *(f"{hours},{10 + hours * hours}" for hours in range(10)),
        "3.5,",
    ]
    (tmp_path / "results.csv").write_bytes("\r\n".join(lines).encode())
    _, quadratic = run_regression_report(
        spark, str(tmp_path / "results.csv"), str(tmp_path)
    ).collect()
    assert quadratic[1:7] == pytest.approx((8, 2, 10, 0, 1, 0), abs=1e-8)
    profile = read_published(spark, tmp_path, "column_profile").set_index("column_name")
    assert profile.loc["exam_scores", ["data_type", "missing_values"]].tolist() == [
        "int",
        1,
    ]
    assert len(read_published(spark, tmp_path, "holdout_predictions")) == 2


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_lag_regression_matches_numpy(run, request, folder):
    data_dir = request.getfixturevalue(folder)
    features = query_duckdb_pandas(data_dir, LAG_FEATURES_SQL).merge(
        query_duckdb_pandas(data_dir, CHRONOLOGICAL_HOLDOUT_SQL)
    )
    result = run(sales_lag_regression, data_dir)
    design_matrix = features.assign(intercept=1)[result.term]
    is_train = features.panel_split == "train"
    coefficients = np.linalg.lstsq(
        design_matrix[is_train], features.weekly_sales[is_train]
    )[0]
    rmse = (
        (design_matrix @ coefficients - features.weekly_sales)[~is_train] ** 2
    ).mean() ** 0.5
    assert len(result) == 8
    np.testing.assert_allclose(result.coefficient, coefficients, atol=1e-7)
    np.testing.assert_allclose(
        result.iloc[:, 2:], [[is_train.sum(), (~is_train).sum(), rmse]] * 8
    )


def test_lag_regression_is_empty_for_constant_sales(run, tmp_path):
    data_dir = write_tables(
        tmp_path, sales_history=[(1, 1, friday(week), 0.1, False) for week in range(90)]
    )
    assert run(sales_lag_regression, data_dir).empty
