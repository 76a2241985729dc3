"""Label normalization, label encoding and display formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    create_map,
    date_format,
    format_number,
    format_string,
    lit,
    lower,
    nullif,
    try_element_at,
)

from tablecast.functions.sqltext import quoted

# Inclusive ranges of code points with the Unicode White_Space property.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code) for first, last in _WHITE_SPACE_RANGES for code in range(first, last + 1)
)


def normalize_label(col_name: str) -> Column:
    """Cast a column to a trimmed, lowercase string, converting empty results to null."""
    text = col(quoted(col_name)).cast("string")
    return nullif(lower(btrim(text, lit(WHITE_SPACE))), lit(""))


def encode_binary_label(label: Column, positive: str, negative: str) -> Column:
    """Encode the positive label as 1, the negative label as 0 and anything else as null."""
    return try_element_at(
        create_map(lit(positive), lit(1), lit(negative), lit(0)), label
    )


def format_forecast_caption(
    step: Column | str, date: Column | str, amount: Column | str
) -> Column:
    """Text such as ``Week 3 (2024-07-19): $1,234.50``."""
    return format_string(
        "Week %d (%s): $%s",
        step,
        date_format(date, "yyyy-MM-dd"),
        format_number(amount, 2),
    )
