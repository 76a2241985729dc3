"""Imputation and standardization of numeric columns."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, stddev_pop

from tablecast.functions.numeric import finite_or_default
from tablecast.functions.sqltext import double_literal, quoted
from tablecast.operators.quantiles import unpivot_numeric

# Round fitted statistics to this many significant digits of the stddev, so summation order does not affect a model.
_STABLE_DIGITS = 12
# Relative tolerance for equal values; scaling would amplify the rounding errors in, say, the means of a constant.
_ROUNDING_NOISE = 1e-14


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Cast the named columns to DOUBLE, replacing null, NaN and infinite values."""
    return df.withColumns(
        {
            name: finite_or_default(name, otherwise=value)
            for name, value in fill_values.items()
        }
    )


class Moments(NamedTuple):
    mean: float
    deviation: float

    def standardized(self, value: str) -> str:
        """Return SQL for a z-score. Multiplying avoids a zero-divisor check, keeping wide projections compilable."""
        return f"({value} - {double_literal(self.mean)}) * {double_literal(1 / self.deviation)}"


@dataclass(frozen=True)
class Scaler:
    """Means and population standard deviations of finite-or-null columns. Constant columns get a deviation of 1."""

    columns: tuple[str, ...]
    moments: Mapping[str, Moments]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Self:
        statistics = (
            unpivot_numeric(train_df, columns)
            .groupBy("group")
            .agg(avg("value"), stddev_pop("value"), F.min("value"), F.max("value"))
        )
        return cls._of(columns, statistics.collect())

    @classmethod
    def fit_expanding(
        cls, df: DataFrame, columns: Sequence[str], folds: Sequence[int]
    ) -> list[Self]:
        """Fit a scaler for each of ``folds`` on the rows with a lower ``fold``, all in a single scan.

        ``df`` holds the columns in one array column, ``values``. Each task emits one partial summary per fold.
        """
        partials = (
            df.select("fold", "values")
            .mapInArrow(_summarize_batches, "fold INT, summary ARRAY<DOUBLE>")
            .collect()
        )

        def fit_fold(fold: int) -> Self:
            prior_summaries = (
                np.reshape(row.summary, (-1, len(columns)))
                for row in partials
                if row.fold < fold
            )
            summary = reduce(
                _merge_summaries,
                prior_summaries,
                _compute_summary(np.empty((0, len(columns)))),
            )
            statistics = (
                (index, mean, math.sqrt(m2 / count), min_value, max_value)
                for index, (count, mean, m2, min_value, max_value) in enumerate(
                    summary.T.tolist()
                )
                if count
            )
            return cls._of(columns, statistics)

        return list(map(fit_fold, folds))

    @classmethod
    def _of(cls, columns: Sequence[str], statistics: Iterable[tuple]) -> Self:
        moments = {}
        for index, mean, stddev, min_value, max_value in statistics:
            if (
                math.isclose(min_value, max_value, rel_tol=_ROUNDING_NOISE)
                or not 0 < stddev < math.inf
            ):
                moments[columns[index]] = Moments(min_value, 1.0)
            else:
                decimals = _STABLE_DIGITS - math.ceil(math.log10(stddev))
                moments[columns[index]] = Moments(
                    round(mean, decimals), round(stddev, decimals)
                )
        return cls(tuple(columns), moments)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the columns with z-scores. Nulls are preserved, and a column without training values becomes null."""
        expressions = dict.fromkeys(self.columns, double_literal(None))
        for name, moments in self.moments.items():
            expressions[name] = moments.standardized(quoted(name))
        return df.withColumns(
            {name: expr(expression) for name, expression in expressions.items()}
        )

    def array(self) -> Column:
        """Return the standardized columns as one array, imputing missing values with the training mean."""
        expressions = dict.fromkeys(self.columns, double_literal(0))
        for name, moments in self.moments.items():
            expressions[name] = moments.standardized(
                f"coalesce({quoted(name)}, {double_literal(moments.mean)})"
            )
        return expr(f"array({', '.join(expressions.values())})")

    def matrix(self, values: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Standardize one unscaled array per row as :meth:`array` does, returning a ``(columns, rows)`` matrix."""
        flat = pc.list_flatten(values)
        shape = (len(values), len(self.columns))
        means, stddevs = np.array(
            [self.moments.get(name, (0.0, 1.0)) for name in self.columns]
        ).T
        scaled = (np.asarray(flat).reshape(shape) - means) * (1 / stddevs)
        scaled[
            np.asarray(flat.is_null()).reshape(shape)
            | [name not in self.moments for name in self.columns]
        ] = 0
        return np.ascontiguousarray(scaled.T)


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fold_summaries = {}
    for batch in filter(len, batches):
        folds = np.asarray(batch["fold"])
        values = np.asarray(batch["values"].flatten()).reshape(len(batch), -1)
        for fold in np.unique(folds):
            summary = _compute_summary(values[folds == fold])
            fold_summaries[fold] = (
                _merge_summaries(fold_summaries[fold], summary)
                if fold in fold_summaries
                else summary
            )
    for fold, summary in fold_summaries.items():
        yield pa.record_batch(
            {"fold": pa.array([fold], pa.int32()), "summary": [summary.ravel()]}
        )


def _compute_summary(values: np.ndarray) -> np.ndarray:
    """Compute the count, mean, sum of squared deviations (M2), minimum and maximum of each column's finite values."""
    finite_mask = np.isfinite(values)
    values = np.where(finite_mask, values, np.nan)
    count = finite_mask.sum(axis=0)
    mean = np.nansum(values, axis=0) / count.clip(1)
    bounds = np.fmin.reduce(values, initial=np.inf), np.fmax.reduce(
        values, initial=-np.inf
    )
    return np.array([count, mean, np.nansum(np.square(values - mean), axis=0), *bounds])


def _merge_summaries(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Merge two partial summaries, as in Chan et al., "Algorithms for Computing the Sample Variance" (1983)."""
    counts, means, m2s, minimums, maximums = np.stack((ours, theirs), axis=1)
    count = counts.sum(axis=0)
    delta = means[1] - means[0]
    weight = counts[1] / count.clip(1)
    m2 = m2s.sum(axis=0) + counts[0] * weight * delta * delta
    return np.array(
        [
            count,
            means[0] + weight * delta,
            m2,
            minimums.min(axis=0),
            maximums.max(axis=0),
        ]
    )
