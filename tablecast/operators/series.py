"""Lag, rolling, percent change and exponential moving average (EMA) features for many time series at once.

Offsets count rows, not calendar weeks. All windows are partitioned by series, so any number of features costs one
shuffle. A series has one row per date, so its size is bounded by the date range however large the table grows.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, max_by

from tablecast.functions.sqltext import double_literal, quoted
from tablecast.operators.skew import deduplicate_hot_keys

# The row offsets, window lengths, change periods and smoothing spans of the standard weekly feature set.
LAGS = (1, 2, 3, 4, 5, 12, 52)
ROLLING_WINDOWS = (4, 8, 12, 26)
CHANGE_PERIODS = (1, 4, 12)
EMA_SPANS = (4, 12)

ROLLING_STATISTICS = ("mean", "std", "min", "max")
LAG_FEATURES = tuple(f"lag_{lag}" for lag in LAGS)
ROLLING_FEATURES = tuple(
    f"roll_{name}_{size}" for size in ROLLING_WINDOWS for name in ROLLING_STATISTICS
)
CHANGE_FEATURES = tuple(f"pct_change_{period}" for period in CHANGE_PERIODS)
EMA_FEATURES = tuple(f"ema_{span}" for span in EMA_SPANS)
SERIES_FEATURES = (*LAG_FEATURES, *ROLLING_FEATURES, *CHANGE_FEATURES, *EMA_FEATURES)

WHOLE_SERIES_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_MAX_WEIGHT_DIGITS = 200

PreShuffleTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Panel:
    """The series key, date and value columns of a long-format time series table."""

    keys: tuple[str, ...]
    date: str
    value: str

    @property
    def row_key(self) -> tuple[str, ...]:
        return (*self.keys, self.date)

    def over(self, frame: str = "", within: Sequence[str] = ()) -> str:
        """Return a SQL OVER clause partitioned by series and any ``within`` expressions, and ordered by date."""
        partition = ", ".join([*map(quoted, self.keys), *within])
        return f"OVER (PARTITION BY {partition} ORDER BY {quoted(self.date)} {frame})"

    def lag(self, offset: int) -> str:
        """Return SQL for the value ``offset`` rows earlier."""
        return (
            f"lag({quoted(self.value)}, {offset}) {self.over()}"
            if offset
            else quoted(self.value)
        )


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Append one column per SQL expression."""
    return df.selectExpr(
        "*",
        *(
            f"{expression} AS {quoted(name)}"
            for name, expression in expressions.items()
        ),
    )


def deduplicate_by_date(
    df: DataFrame, panel: Panel, pre_shuffle: PreShuffleTransform = lambda df: df
) -> DataFrame:
    """Keep one row per series and date, reusing the shuffle and sort that the window functions already need.

    ``pre_shuffle`` may join other tables before that shuffle, and may perform the shuffle itself.
    """
    is_first = f"NOT {quoted(panel.date)} <=> lag({quoted(panel.date)}) {panel.over()}"
    flagged = with_expressions(
        pre_shuffle(deduplicate_hot_keys(df, panel.keys)), {"_is_first": is_first}
    )
    return flagged.filter("_is_first").drop("_is_first")


def add_lags(df: DataFrame, panel: Panel, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add ``lag_k``, the value k rows earlier."""
    return with_expressions(df, {f"lag_{lag}": panel.lag(lag) for lag in lags})


def add_rolling(
    df: DataFrame, panel: Panel, windows: Sequence[int] = ROLLING_WINDOWS
) -> DataFrame:
    """Add the rolling mean, sample standard deviation (0 for fewer than two values), min and max of preceding rows."""
    value, expressions = quoted(panel.value), {}
    for size in windows:
        trailing_window = panel.over(f"ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING")
        expressions |= {
            f"roll_mean_{size}": f"avg({value}) {trailing_window}",
            f"roll_std_{size}": f"coalesce(stddev_samp({value}) {trailing_window}, 0D)",
            f"roll_min_{size}": f"min({value}) {trailing_window}",
            f"roll_max_{size}": f"max({value}) {trailing_window}",
        }
    return with_expressions(df, expressions)


def relative_change(value: str, base: str) -> str:
    """Return SQL for ``value / base - 1``, defaulting to 0 when either is null or the base is 0."""
    return f"coalesce(try_divide({value}, {base}) - 1, 0D)"


def add_changes(
    df: DataFrame, panel: Panel, periods: Sequence[int] = CHANGE_PERIODS, delay: int = 0
) -> DataFrame:
    """Add ``pct_change_k`` relative to the value k rows earlier. Models use ``delay=1`` to avoid target leakage."""
    return with_expressions(
        df,
        {
            f"pct_change_{k}": relative_change(panel.lag(delay), panel.lag(delay + k))
            for k in periods
        },
    )


def smoothing_factor(span: int) -> float:
    """Return the EMA smoothing factor (alpha) for a span."""
    if span < 2:
        raise ValueError(f"A smoothing span must be at least 2, not {span}")
    return 2 / (span + 1)


def add_emas(
    df: DataFrame, panel: Panel, spans: Sequence[int] = EMA_SPANS
) -> DataFrame:
    """Add ``ema_s``, the exponential moving average of all earlier non-null values, seeded with the first.

    The recurrence is a running sum of values weighted by ``decay ** -position``, which takes linear time. The sum
    restarts in blocks so that the weights cannot overflow, and each block carries over the previous block's final
    value; older contributions have decayed below double precision.
    """
    value = quoted(panel.value)
    df = with_expressions(
        df,
        {
            "_previous": panel.lag(1),
            "_seen": f"count({value}) {panel.over(PRECEDING_ROWS_FRAME)}",
        },
    )
    block_emas, emas = {}, {}
    for span in spans:
        alpha = smoothing_factor(span)
        decay = double_literal(1 - alpha)
        # Rounding down to a power of 8 lets similar spans share one window.
        block_size = 8 ** math.floor(
            math.log(_MAX_WEIGHT_DIGITS / -math.log10(1 - alpha), 8)
        )
        position = f"(_seen % {block_size})"
        name = f"_block_ema_{span}"
        term = f"_previous * IF(_seen = 1, 1D, {double_literal(alpha)}) * pow({decay}, -{position})"
        block_emas[name] = (
            f"pow({decay}, {position}) * sum({term}) {panel.over(CUMULATIVE_FRAME, [f'_seen div {block_size}'])}"
        )
        carryover = f"last(IF({position} = {block_size - 1}, {name}, NULL), true) {panel.over(PRECEDING_ROWS_FRAME)}"
        emas[f"ema_{span}"] = (
            f"{name} + coalesce({carryover} * pow({decay}, {position} + 1), 0D)"
        )
    df = with_expressions(with_expressions(df, block_emas), emas)
    return df.drop("_previous", "_seen", *block_emas)


def add_series_features(
    df: DataFrame, panel: Panel, change_delay: int = 0
) -> DataFrame:
    """Add all of :data:`SERIES_FEATURES`. Rows with a null value, such as weeks to forecast, count toward offsets."""
    features = add_rolling(add_lags(add_emas(df, panel), panel), panel)
    return add_changes(features, panel, delay=change_delay).selectExpr(
        *map(quoted, df.columns), *SERIES_FEATURES
    )


def drop_incomplete_lags(df: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any ``lag_*`` column, such as the first rows of each series."""
    return df.dropna(subset=[name for name in df.columns if name.startswith("lag_")])


def summarize_series(
    df: DataFrame, panel: Panel, latest_columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per series with its row count, date range and the latest value of each ``name: column``."""
    return df.groupBy(*panel.keys).agg(
        count("*").alias("observations"),
        F.min(panel.date).alias("first_date"),
        F.max(panel.date).alias("last_date"),
        *(
            max_by(column, panel.date).alias(name)
            for name, column in latest_columns.items()
        ),
    )


def find_longest_series(df: DataFrame, panel: Panel) -> tuple | None:
    """Return the key of the series with the most rows (the smallest key on ties), or None for an empty table."""
    longest = (
        df.groupBy(*panel.keys).count().orderBy(desc("count"), *panel.keys).first()
    )
    return longest and longest[:-1]


def filter_series(df: DataFrame, panel: Panel, key: Sequence | None) -> DataFrame:
    """Return the rows of one series, or no rows if ``key`` is None. The filter is pushed down to the scan."""
    if key is None:
        return df.filter(lit(False))
    for name, value in zip(panel.keys, key, strict=True):
        df = df.filter(col(name) == value)
    return df
