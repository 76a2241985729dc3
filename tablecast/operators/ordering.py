"""Ranks, row numbers and running totals that avoid sorting a whole table or a skewed group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tablecast.operators.skew import get_repartition_args
from tablecast.runtime import materialize

RANGE_COLUMN = "_range"
_ROW_ID_BITS = 33


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1. Spark also applies the limit before the shuffle."""
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_cols`` values. Uses map-side aggregation."""
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_winner")
    )
    return latest_df.select(
        *(name if name in key_cols else f"_winner.{name}" for name in df.columns)
    )


def add_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    start: int = 0,
    row_count: int = 0,
) -> DataFrame:
    """Add consecutive row numbers. Each range partition numbers its own rows; only partition sizes are collected.

    Pass ``row_count`` to bound the partition size.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*get_repartition_args(df, row_count), *order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                RANGE_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id() % (1 << _ROW_ID_BITS),
            }
        )
    )
    sizes = dict(partitioned_df.groupBy(RANGE_COLUMN).count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=start,
    )
    offset = expr(
        f"array({', '.join(f'{value}L' for value in offsets)})[{RANGE_COLUMN}]"
    )
    return partitioned_df.withColumn(output_col, offset + col(output_col)).drop(
        RANGE_COLUMN
    )


class OrderedGroups:
    """Ordered window calculations over groups of any size.

    Rows are range-partitioned by ``(group_cols, order)`` and materialized, so a large group spans many tasks. Each
    window runs within one partition, and a table with one row per group and partition carries values across
    partition boundaries.
    """

    def __init__(self, group_cols: Sequence[str], order: Column):
        self._groups = list(group_cols)
        self._order = order
        self._piece = [*group_cols, RANGE_COLUMN]
        self._within = Window.partitionBy(self._piece).orderBy(order)
        self._across = Window.partitionBy(self._groups).orderBy(RANGE_COLUMN)

    def cut(self, df: DataFrame) -> DataFrame:
        """Range-partition and add :data:`RANGE_COLUMN`, which the other methods need. Group keys must not be null."""
        partitioned_df = df.repartitionByRange(*self._groups, self._order)
        return materialize(
            partitioned_df.withColumn(RANGE_COLUMN, spark_partition_id())
        )

    def with_running_totals(
        self, df: DataFrame, totals: Mapping[str, str]
    ) -> DataFrame:
        """For each ``name: column``, add the running total as ``name`` and the group total as ``<name>_total``."""
        preceding_window = self._across.rowsBetween(Window.unboundedPreceding, -1)
        group_window = self._across.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        subtotals_df = df.groupBy(self._piece).agg(
            *(F.sum(column).alias(name) for name, column in totals.items())
        )
        offsets_df = subtotals_df.select(
            *self._piece,
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
                for name in totals
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in totals),
        )
        running_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.join(offsets_df, self._piece).withColumns(
            {
                name: col(name) + F.sum(column).over(running_window)
                for name, column in totals.items()
            }
        )

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the next row's ``value``, which must not be null; the last row of a group gets null."""
        first_values_df = df.groupBy(self._piece).agg(
            min_by(value, self._order).alias(output_col)
        )
        next_values_df = first_values_df.withColumn(
            output_col, lead(output_col).over(self._across)
        )
        return df.join(next_values_df, self._piece).withColumn(
            output_col, coalesce(lead(value).over(self._within), output_col)
        )
