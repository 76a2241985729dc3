"""Ordinary least squares from means and covariances, which Spark computes in one pass with partial aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.polynomial import Polynomial
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct

from tablecast.functions.sqltext import double_literal, quoted

# Features are treated as collinear if the smallest eigenvalue of their correlation matrix is below this value.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model with an intercept and one coefficient per term, where a term is a SQL expression."""

    terms: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    training_rows: int

    def prediction(self) -> Column:
        products = (
            f"{double_literal(weight)} * ({term})"
            for weight, term in zip(self.coefficients, self.terms)
        )
        return F.expr(" + ".join([double_literal(self.intercept), *products]))


@dataclass(frozen=True)
class _Moments:
    """The row count, means and population covariances of the terms and the target, with the target last."""

    terms: tuple[str, ...]
    count: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, terms: Sequence[str], target_col: str) -> Self:
        size = len(terms) + 1
        values_df = df.selectExpr(
            *(
                f"double({term}) AS x{i}"
                for i, term in enumerate([*terms, quoted(target_col)])
            )
        )
        # One group per matrix row keeps the aggregate narrow enough for whole-stage codegen.
        by_term = values_df.selectExpr(
            "*", f"posexplode(array({', '.join(values_df.columns)})) AS (term, x)"
        ).groupBy("term")
        covariances = F.expr(
            f"array({', '.join(f'covar_pop(x, {column})' for column in values_df.columns)})"
        )
        summary_df = by_term.agg(
            F.count("*"), avg("x"), F.expr("min(x) < max(x)"), covariances
        )
        count = 0
        means = np.zeros(size)
        covariance = np.zeros((size, size))
        for term_index, count, mean, has_variance, matrix_row in summary_df.collect():
            # Merging partial aggregates can leave a constant column with a variance just above 0.
            means[term_index], covariance[term_index] = mean, (
                matrix_row if has_variance else 0
            )
        return cls(tuple(terms), count, means, covariance)

    def solve(self, num_terms: int) -> LinearFit | None:
        """Return the fit on the first ``num_terms`` terms, or None if the solution is not unique."""
        stddev = np.sqrt(np.diag(self.covariance)[:num_terms])
        if not (stddev.all() and np.isfinite(self.covariance).all()):
            return None
        correlation = self.covariance[:num_terms, :num_terms] / np.outer(stddev, stddev)
        if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
            return None
        coefficients = (
            np.linalg.solve(correlation, self.covariance[:num_terms, -1] / stddev)
            / stddev
        )
        intercept = self.means[-1] - coefficients @ self.means[:num_terms]
        return LinearFit(
            self.terms[:num_terms],
            float(intercept),
            tuple(coefficients.tolist()),
            self.count,
        )


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearFit | None:
    """Fit OLS with an intercept on data without missing values. Return None if the solution is not unique."""
    return _Moments.of(df, [quoted(name) for name in feature_cols], target_col).solve(
        len(feature_cols)
    )


def polynomial_terms(expr: str, degree: int) -> list[str]:
    """Return SQL expressions for the powers 1 to ``degree`` of ``expr``."""
    return [" * ".join([f"({expr})"] * power) for power in range(1, degree + 1)]


@dataclass(frozen=True)
class PolynomialFit:
    """A polynomial in one feature, fitted after subtracting ``centre`` for numerical stability."""

    centre: float
    centred: LinearFit

    def prediction(self) -> Column:
        return self.centred.prediction()

    def coefficients(self, degree: int) -> list[float]:
        """Return the coefficients for the powers 0 to ``degree`` of the uncentred feature."""
        shifted = Polynomial([self.centred.intercept, *self.centred.coefficients])(
            Polynomial([-self.centre, 1])
        )
        return np.pad(shifted.coef, (0, degree + 1 - len(shifted.coef))).tolist()


def fit_polynomials(
    df: DataFrame, feature_col: str, target_col: str, max_degree: int
) -> dict[int, PolynomialFit]:
    """Fit a least-squares polynomial for each degree from 1 for which the feature has enough distinct values."""
    mean, distinct_count = df.agg(avg(feature_col), count_distinct(feature_col)).first()
    moments = _Moments.of(
        df,
        polynomial_terms(f"{quoted(feature_col)} - {double_literal(mean)}", max_degree),
        target_col,
    )
    fits = {
        degree: moments.solve(degree)
        for degree in range(1, min(max_degree + 1, distinct_count))
    }
    return {degree: PolynomialFit(mean, fit) for degree, fit in fits.items() if fit}
