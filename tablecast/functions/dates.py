"""Calendar features derived from a date column."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tablecast.functions.sqltext import quoted

FRIDAY = 4


class Season(NamedTuple):
    """An inclusive day-of-year range, restricted to one month."""

    month: int
    first_day: int
    last_day: int


# US shopping seasons as fixed day-of-year ranges, not adjusted for leap years.
HOLIDAY_SEASONS = {
    "is_christmas": Season(month=12, first_day=355, last_day=366),
    "is_thanksgiving": Season(month=11, first_day=330, last_day=336),
    "is_superbowl": Season(month=2, first_day=40, last_day=46),
}

_PART_FUNCTIONS = {
    "year": "year",
    "month": "month",
    "weekofyear": "weekofyear",
    "dayofweek": "weekday",
    "dayofyear": "dayofyear",
    "quarter": "quarter",
}
_PERIOD_BOUNDARIES = {
    f"is_{period}_{boundary}": (period, day_offset)
    for period in ("month", "quarter", "year")
    for boundary, day_offset in (("start", 0), ("end", 1))
}

CALENDAR_FEATURES = (*_PART_FUNCTIONS, *_PERIOD_BOUNDARIES, *HOLIDAY_SEASONS)


def calendar_parts(date_col: str) -> dict[str, Column]:
    """Extract the year, month, ISO week, day of week (Monday is 0), day of year and quarter."""
    return {
        name: expr(f"{function}({quoted(date_col)})")
        for name, function in _PART_FUNCTIONS.items()
    }


def boundary_flags(date_col: str) -> dict[str, Column]:
    """Return 0/1 indicator columns for the first and last day of the month, quarter and year."""
    flags = {}
    for name, (period, day_offset) in _PERIOD_BOUNDARIES.items():
        date_expr = f"date_add({quoted(date_col)}, {day_offset})"
        flags[name] = expr(f"int({date_expr} = trunc({date_expr}, '{period}'))")
    return flags


def season_flags(
    date_col: str, seasons: Mapping[str, Season] = HOLIDAY_SEASONS
) -> dict[str, Column]:
    """Return a 0/1 indicator column for each season."""
    date_expr = quoted(date_col)
    return {
        name: expr(
            f"int(month({date_expr}) = {month} AND dayofyear({date_expr}) BETWEEN {first_day} AND {last_day})"
        )
        for name, (month, first_day, last_day) in seasons.items()
    }


def calendar_columns(date_col: str) -> dict[str, Column]:
    """Return all :data:`CALENDAR_FEATURES` as a mapping for ``DataFrame.withColumns``."""
    return calendar_parts(date_col) | boundary_flags(date_col) | season_flags(date_col)
