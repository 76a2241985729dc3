"""Mixes sources to target weights by entropy balancing (Hainmueller, 2012).

Subject to the word count constraints, the sampling rates that minimise relative entropy to a uniform rate of 1 are
``exp(source multiplier + coefficients . features)``, capped at the repeat limit. Newton's method solves the convex
dual for the multipliers and coefficients, with one Spark aggregation per step.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tablecast.errors import InputError
from tablecast.llm.frames import column, text_or_empty, temp_column_name
from tablecast.llm.texts import WORD_PATTERN
from tablecast.runtime import SEED, scratch_tables

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

MAX_SOURCES = 1_000_000
MAX_EVALUATIONS = 200
TOLERANCE = 1e-9
_MAX_FACTOR = 50.0
_CAPPED_CURVATURE = 1e-3
_PRIORITY_BITS = 50
_BITS_PER_PASS = 10


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    means: Mapping[str, float] | None = None,
    key: str = "doc_id",
    text_col: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute the number of ``copies`` of each document for a mix of ``budget`` times the corpus word count.

    ``weights`` maps sources to weights (default 0), or computes them from the list of sources in code-point order,
    nulls last. ``means`` also constrains the word-weighted means of numeric columns in the mix, treating null and NaN
    as 0. Also adds ``size`` (word count), ``source_size``, the source's ``target`` and the unrounded sampling ``rate``.

    ``copies`` is the rate rounded up or down so that each source is within half a document of its target. Rounding is
    seeded by key and text only, so it is deterministic and rows with the same key and text are rounded together.
    Null is treated as a regular source, and documents with no words get zero copies. Text is never shuffled; the source
    table is broadcast and limited to :data:`MAX_SOURCES` rows. Infeasible constraints raise :class:`InputError`.
    """
    features = [
        nanvl(coalesce(column(name).cast("double"), lit(0.0)), lit(0.0))
        for name in means or {}
    ]
    centred = [
        feature - mean
        for feature, mean in zip(features, (means or {}).values(), strict=True)
    ]
    stats = struct(
        column(source).cast("string").alias("source"),
        regexp_count(text_or_empty(text_col), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        array(*centred).cast("array<double>").alias("features"),
        (
            (
                shiftrightunsigned(
                    xxhash64(lit(SEED), column(key), text_or_empty(text_col)), 12
                )
                + 0.5
            )
            / 2**52
        ).alias("chance"),
    )
    with scratch_tables(docs.sparkSession) as materialize:
        doc_stats = materialize(docs.select(stats.alias("facts")).select("facts.*"))
        strata = materialize(
            doc_stats.groupBy("source", "features").agg(F.sum("size").alias("size"))
        )
        sources = _Sources.of(strata)
        source_weights = (
            weights(sources.names)
            if callable(weights)
            else [weights.get(name, 0) for name in sources.names]
        )
        targets = allocate_capped_shares(
            budget * sources.sizes.sum(),
            np.array(source_weights, float),
            max_repeats * sources.sizes,
        )
        dual = _solve_dual(strata, sources, targets, len(centred), max_repeats)
        thresholds = _find_rounding_thresholds(doc_stats, sources, targets, dual)

    stats_col = temp_column_name()
    plan_col = temp_column_name()
    values = {
        "size": sources.sizes,
        "target": targets,
        "multiplier": dual.multipliers,
        "cut": thresholds,
    }
    joined = sources.attach(
        docs.withColumn(stats_col, stats), col(stats_col)["source"], plan_col, **values
    )
    size = col(stats_col)["size"]
    rate = dual.rate(col(plan_col)["multiplier"], col(stats_col)["features"])
    rounded_up = (
        _sampling_priority(rate, col(stats_col)["chance"]) < col(plan_col)["cut"]
    )
    new_columns = {
        "size": size,
        "source_size": col(plan_col)["size"],
        "target": col(plan_col)["target"],
        "rate": rate,
    }
    new_columns["copies"] = when(
        size > 0, floor(rate) + rounded_up.cast("long")
    ).otherwise(0)
    return joined.withColumns(new_columns).drop(stats_col, plan_col)


def repeat_documents(
    mixed: DataFrame, key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Explode each document into ``copies`` rows, numbered by ``copy``, in a deterministic pseudorandom order.

    The shuffle interleaves sources and separates copies, which would otherwise end up in the same training sequence.
    """
    repeated = mixed.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    shuffle_key = xxhash64(column(key), text_or_empty(text_col), "copy")
    return repeated.repartition(shuffle_key).sortWithinPartitions(shuffle_key)


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess until no share exceeds its cap."""
    if not np.all(np.isfinite(weights) & (weights >= 0)):
        raise InputError("The weights of the sources must be finite and not negative")
    capped = np.zeros(len(weights), bool)
    while True:
        shares = np.where(
            capped,
            caps,
            (total - caps[capped].sum()) * weights / (weights[~capped].sum() or 1.0),
        )
        if not (shares > caps).any():
            return shares
        capped |= shares > caps


@dataclass(frozen=True)
class _Sources:
    names: list[Source]
    sizes: np.ndarray

    @classmethod
    def of(cls, strata: DataFrame) -> "_Sources":
        sizes = dict(
            strata.groupBy("source")
            .agg(F.sum("size"))
            .orderBy("source")
            .limit(MAX_SOURCES + 1)
            .collect()
        )
        if len(sizes) > MAX_SOURCES:
            raise InputError(f"A mix can weigh at most {MAX_SOURCES} sources")
        names = sorted(sizes, key=lambda name: (name is None, name))
        return cls(names, np.array([sizes[name] for name in names], np.int64))

    def attach(
        self, rows: DataFrame, source: Column, name: str, **values: np.ndarray
    ) -> DataFrame:
        """Broadcast-join the per-source arrays in ``values`` onto ``rows`` as the struct column ``name``."""
        lookup = rows.sparkSession.createDataFrame(
            pa.table({"source": pa.array(self.names, pa.string()), **values})
        )
        return rows.join(
            broadcast(lookup.select(struct("*").alias(name))),
            source.eqNullSafe(col(name)["source"]),
        )

    def totals(self, rows: DataFrame, terms: Sequence[Column]) -> np.ndarray:
        """Sum each of ``terms`` by source, returning one row per source."""
        sums = {
            name: values
            for name, *values in rows.groupBy("source")
            .agg(*map(F.sum, terms))
            .collect()
        }
        return np.array([sums[name] for name in self.names], float).reshape(
            len(self.names), len(terms)
        )


@dataclass(frozen=True)
class _DualVariables:
    """Variables of the dual problem. Sources excluded from the mix have a multiplier of negative infinity."""

    multipliers: np.ndarray
    slopes: np.ndarray
    max_repeats: int

    def exponent(self, multiplier: Column, features: Column) -> Column:
        return sum(
            (
                features[index] * slope
                for index, slope in enumerate(self.slopes.tolist())
            ),
            multiplier,
        )

    def rate(self, multiplier: Column, features: Column) -> Column:
        return least(
            exp(self.exponent(multiplier, features)), lit(float(self.max_repeats))
        )


def _solve_dual(
    strata: DataFrame,
    sources: _Sources,
    targets: np.ndarray,
    num_features: int,
    max_repeats: int,
) -> _DualVariables:
    """Solve the dual with damped Newton steps starting from rate 1, halving each step until the objective decreases."""
    included = targets > 0
    dual = accepted = _DualVariables(
        np.where(included, 0.0, -np.inf), np.zeros(num_features), max_repeats
    )
    best_objective = np.inf
    step = np.zeros(len(targets) + num_features)
    # If the constraints are feasible, the entropy of any feasible rates bounds the dual objective from below.
    lower_bound = -sources.sizes.sum() * max_repeats * math.log(max_repeats + 1)
    for _ in range(MAX_EVALUATIONS):
        potential, moments, hessians = _compute_dual_terms(strata, sources, dual)
        size_residuals = moments[:, 0] - targets
        mean_residuals = moments[:, 1:].sum(axis=0)
        feature_scales = np.sqrt(targets.sum() * hessians.sum(axis=0).diagonal()[1:])
        if np.all(np.abs(size_residuals) <= TOLERANCE * targets) and np.all(
            np.abs(mean_residuals) <= TOLERANCE * feature_scales
        ):
            # Reduce precision so that floating-point noise from summation order cannot affect the copy counts.
            return _DualVariables(
                dual.multipliers.round(10),
                dual.slopes.astype(np.float32).astype(float),
                max_repeats,
            )
        objective = potential - dual.multipliers[included] @ targets[included]
        if objective < lower_bound:
            break
        if objective <= best_objective + 1e-12 * targets.sum():
            accepted = dual
            best_objective = objective
            step = _newton_step(size_residuals, mean_residuals, hessians)
        else:
            step = step / 2
        dual = _DualVariables(
            accepted.multipliers + step[: len(targets)],
            accepted.slopes + step[len(targets) :],
            max_repeats,
        )
    raise InputError(
        "No rates within the repeat limit give the sources their targets and the columns their means"
    )


def _compute_dual_terms(
    strata: DataFrame, sources: _Sources, dual: _DualVariables
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the dual potential and its per-source gradient and Hessian with respect to the multiplier and slopes."""
    joined = sources.attach(strata, col("source"), "plan", multiplier=dual.multipliers)
    rate_args = col("plan.multiplier"), col("features")
    log_excess = greatest(
        dual.exponent(*rate_args) - math.log(dual.max_repeats), lit(0.0)
    )
    expected_words = col("size") * dual.rate(*rate_args)
    curvature = expected_words * when(log_excess > 0, _CAPPED_CURVATURE).otherwise(1.0)
    covariates = [
        lit(1.0),
        *(col("features")[index] for index in range(len(dual.slopes))),
    ]
    terms = [
        expected_words * (1 + log_excess),
        *(expected_words * x for x in covariates),
        *(curvature * x * y for x, y in product(covariates, covariates)),
    ]
    potential, moments, hessians = np.split(
        sources.totals(joined, terms), [1, 1 + len(covariates)], axis=1
    )
    return (
        potential.sum(),
        moments,
        hessians.reshape(-1, len(covariates), len(covariates)),
    )


def _newton_step(
    size_residuals: np.ndarray, mean_residuals: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Compute a Newton step. The Hessian's source block is diagonal, so only its Schur complement is solved densely."""
    diagonal = np.where(hessians[:, 0, 0] > 0, hessians[:, 0, 0], 1.0)
    coupling = hessians[:, 0, 1:]
    schur_complement = hessians[:, 1:, 1:].sum(axis=0) - coupling.T @ (
        coupling / diagonal[:, None]
    )
    slope_step = np.linalg.pinv(schur_complement) @ (
        coupling.T @ (size_residuals / diagonal) - mean_residuals
    )
    # Apply each source's correction as a factor on its rates; adding it to the exponent would overshoot the cap.
    corrections = np.log(
        np.clip(1 - size_residuals / diagonal, 1 / _MAX_FACTOR, _MAX_FACTOR)
    )
    return np.concatenate((corrections - coupling @ slope_step / diagonal, slope_step))


def _sampling_priority(rate: Column, uniform: Column) -> Column:
    """Return the round-up priority (lowest first) by Pareto sampling (Rosén, 1997) on the rate's fractional part."""
    fraction = rate - floor(rate)
    numerator = uniform * (1 - fraction)
    return floor(
        numerator / (numerator + fraction * (1 - uniform)) * float(1 << _PRIORITY_BITS)
    )


def _find_rounding_thresholds(
    doc_stats: DataFrame, sources: _Sources, targets: np.ndarray, dual: _DualVariables
) -> np.ndarray:
    """Find each source's priority threshold, below which documents are rounded up.

    Uses radix selection: each pass sums word counts by ten more bits of the priority and narrows to the bin that
    reaches the target, so no source's documents are ever sorted or held in a single task.
    """
    rate = dual.rate(col("plan.multiplier"), col("features"))
    joined = sources.attach(
        doc_stats, col("source"), "plan", multiplier=dual.multipliers
    )
    deficits = targets - sources.totals(joined, [floor(rate) * col("size")])[:, 0]
    index_by_source = {name: index for index, name in enumerate(sources.names)}
    thresholds = np.where(deficits > 0, 1 << _PRIORITY_BITS, 0)
    prefixes = np.zeros(len(targets), np.int64)
    for shift in range(_PRIORITY_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        if not (deficits > 0).any():
            break
        values = {
            "multiplier": dual.multipliers,
            "prefix": prefixes,
            "lacking": deficits,
        }
        prioritized = sources.attach(doc_stats, col("source"), "plan", **values)
        prioritized = prioritized.withColumn(
            "draw", _sampling_priority(rate, col("chance"))
        )
        bins = (
            prioritized.filter(
                f"plan.lacking > 0 AND shiftright(draw, {shift + _BITS_PER_PASS}) = plan.prefix"
            )
            .groupBy(
                "source", "plan.lacking", shiftright("draw", shift).alias("prefix")
            )
            .agg(
                F.sum("size").alias("words"),
                (F.min("draw") == F.max("draw")).alias("single"),
            )
            .withColumn(
                "lacking",
                expr(
                    "lacking + words - sum(words) OVER (PARTITION BY source ORDER BY prefix)"
                ),
            )
        )
        deficits = np.zeros(len(targets))
        for row in bins.filter("lacking > 0 AND lacking <= words").collect():
            index = index_by_source[row.source]
            thresholds[index] = (row.prefix + (2 * row.lacking >= row.words)) << shift
            prefixes[index], deficits[index] = row.prefix, (
                0 if row.single else row.lacking
            )
    return thresholds
