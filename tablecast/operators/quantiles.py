"""Exact medians and other order statistics without a sort.

Spark's ``median`` gathers every distinct value of a column in one task. Here a quantile sketch brackets the target
rank, and a second pass counts the rows below, inside and above the bracket. A bracket that is still too large to
collect is searched recursively; each step keeps about 1/300 of the rows.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    split,
    struct,
    when,
)

from tablecast.functions.numeric import is_finite
from tablecast.functions.sqltext import quoted
from tablecast.runtime import create_local_dataframe

MAX_BRACKET_ROWS = 50_000
_GRID_STEPS = 1_000
_BRACKET_STEPS = 3
_BELOW, _AT_LOW, _INSIDE, _AT_HIGH, _ABOVE = range(5)

GroupRank = tuple[int, int]


def unpivot_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the finite values of ``columns`` to ``(group, value)`` rows, where ``group`` is the column index.

    The long format keeps aggregations within whole-stage codegen regardless of the number of columns.
    """
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    return df.selectExpr(
        f"posexplode(CAST(array({values_sql}) AS ARRAY<DOUBLE>)) AS (group, value)"
    ).filter(is_finite("value"))


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each column's finite values, or None if it has none. Even counts average the middle two."""

    def get_median_ranks(sizes: Mapping[int, int]) -> set[GroupRank]:
        return {
            (group, rank)
            for group, size in sizes.items()
            for rank in ((size + 1) // 2, size // 2 + 1)
        }

    middle_values = defaultdict(list)
    for (group, _), value in values_at_ranks(
        unpivot_numeric(df, columns), get_median_ranks
    ).items():
        middle_values[columns[group]].append(value)
    return {
        name: (
            sum(middle_values[name]) / len(middle_values[name])
            if name in middle_values
            else None
        )
        for name in columns
    }


def approximate_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Compute exact counts and a median per column in one pass, with relative rank error at most ``1 / accuracy``."""
    summaries = []
    for name in columns:
        finite_value = when(is_finite(name), col(quoted(name)).cast("double"))
        summaries.append(
            struct(
                lit(name).alias("column_name"),
                F.count(finite_value).alias("present_values"),
                count_if(finite_value.isNull()).alias("missing_values"),
                percentile_approx(finite_value, 0.5, accuracy).alias("approx_median"),
            )
        )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def values_at_ranks(
    values_df: DataFrame,
    choose_ranks: Callable[[Mapping[int, int]], Iterable[GroupRank]],
    max_bracket_rows: int = MAX_BRACKET_ROWS,
) -> dict[GroupRank, float]:
    """Compute exact order statistics of ``(group INT, value)`` rows, for a small number of groups of any size.

    ``choose_ranks`` receives the size of each group and returns the ``(group, rank)`` pairs to find. Ranks are 1-based.
    """
    sketches = _build_quantile_sketches(values_df)
    targets = sorted(
        set(choose_ranks({group: sketch.size for group, sketch in sketches.items()}))
    )
    if not targets:
        return {}
    bracketed_df = _assign_brackets(
        values_df,
        [
            (group, *_get_rank_bracket(sketches[group], rank, max_bracket_rows))
            for group, rank in targets
        ],
    )
    value_to_collect = expr(
        f"IF(part IN ({_AT_LOW}, {_AT_HIGH}) OR (part = {_INSIDE} AND is_small), value, NULL)"
    )
    counts = (
        bracketed_df.groupBy("target", "part", value_to_collect.alias("value"))
        .count()
        .collect()
    )

    resolved = {}
    unresolved = {}
    cum_counts = defaultdict(int)
    for target, part, value, count in sorted(counts):
        rank_in_part = targets[target][1] - cum_counts[target]
        cum_counts[target] += count
        if not 0 < rank_in_part <= count:
            continue
        if value is None:
            unresolved[target, rank_in_part] = f"(target = {target} AND part = {part})"
        else:
            resolved[targets[target]] = value

    if unresolved:
        remaining_df = bracketed_df.filter(" OR ".join(unresolved.values())).selectExpr(
            "target AS group", "value"
        )
        recursive_results = values_at_ranks(
            remaining_df, lambda _: unresolved, max_bracket_rows
        )
        resolved |= {
            targets[target]: value for (target, _), value in recursive_results.items()
        }
    return resolved


def _build_quantile_sketches(values_df: DataFrame) -> dict[int, Row]:
    """Return the ``size`` of each group and a ``grid`` of its approximate quantiles."""
    probabilities = ",".join(str(step / _GRID_STEPS) for step in range(_GRID_STEPS + 1))
    grid = percentile_approx(
        "value", split(lit(probabilities), ",").cast("array<double>"), 4 * _GRID_STEPS
    )
    sketches_df = values_df.groupBy("group").agg(
        F.count("*").alias("size"), grid.alias("grid")
    )
    return {row.group: row for row in sketches_df.collect()}


def _assign_brackets(values_df: DataFrame, brackets: Sequence[tuple]) -> DataFrame:
    """Join each value to its group's brackets, indexed by ``target``, and add its position relative to each as ``part``."""
    value_type = values_df.schema["value"].dataType.simpleString()
    schema = (
        f"target INT, group INT, low {value_type}, high {value_type}, is_small BOOLEAN"
    )
    brackets_df = create_local_dataframe(
        values_df.sparkSession,
        [(index, *bracket) for index, bracket in enumerate(brackets)],
        schema,
    )
    part = f"""CASE WHEN value < low THEN {_BELOW} WHEN value = low THEN {_AT_LOW} WHEN value < high THEN {_INSIDE}
                    WHEN value = high THEN {_AT_HIGH} ELSE {_ABOVE} END"""
    return values_df.join(broadcast(brackets_df), "group").selectExpr(
        "target", "value", "is_small", f"{part} AS part"
    )


def _get_rank_bracket(
    sketch: Row, rank: int, max_bracket_rows: int
) -> tuple[float, float, bool]:
    """Return the sketch values that bound a rank, and whether the bracket has few enough distinct values to collect."""
    first_step = max(rank * _GRID_STEPS // sketch.size - 1, 0)
    low = sketch.grid[first_step]
    high = sketch.grid[min(first_step + _BRACKET_STEPS, _GRID_STEPS)]
    is_small = (
        low == high or sketch.size * _BRACKET_STEPS <= max_bracket_rows * _GRID_STEPS
    )
    if isinstance(low, int):
        # Widen the bounds because the sketch stores doubles, which round large integers.
        low = max(low - int(math.ulp(low)), -(2**63))
        high = min(high + int(math.ulp(high)), 2**63 - 1)
    return low, high, is_small
