"""Quoting helpers for generated SQL expressions.

Wide projections are built as SQL strings: each string takes one JVM call, whereas every ``Column`` operator takes
several, which adds seconds to building a plan with 60 generated columns.
"""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Format a number as a full-precision SQL DOUBLE literal."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )
