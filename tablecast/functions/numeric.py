"""Column expressions for missing and non-finite values, safe division and seeded hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from tablecast.functions.sqltext import double_literal, quoted

# Round to this many decimals before ranking, so floating-point summation order cannot break ties.
RANKING_DECIMALS = 9
# Values further apart than this never round to the same ranking value; pruning must keep anything closer.
RANKING_MARGIN = 2 * 10.0**-RANKING_DECIMALS


def is_finite(col_name: str) -> Column:
    """Check that a value is not null, NaN or infinite. Spark sorts NaN above infinity; the range allows pushdown."""
    column = quoted(col_name)
    return expr(
        f"{column} IS NOT NULL AND {column} > double('-inf') AND {column} < double('inf')"
    )


def finite_or_default(col_name: str, otherwise: float | None = None) -> Column:
    """Cast a numeric column to DOUBLE, replacing null, NaN and infinite values with ``otherwise``."""
    value_expr = f"double({quoted(col_name)})"
    return expr(
        f"IF(abs({value_expr}) < double('inf'), {value_expr}, {double_literal(otherwise)})"
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_for_ranking(value: Column | str) -> Column:
    """Round a value to :data:`RANKING_DECIMALS` decimal places for ranking."""
    return F.round(value, RANKING_DECIMALS)


def seeded_hash(key: Column | str, seed: int, salt: str) -> Column:
    """Hash a key to a deterministic pseudo-random BIGINT that is stable across retries and repartitioning.

    Different salts give independent hashes. The hash is one-to-one on BIGINT keys, so those never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), key)


def seeded_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Scale :func:`seeded_hash` to a uniform DOUBLE in [0, 1)."""
    return shiftrightunsigned(seeded_hash(key, seed, salt), 11) / float(2**53)
