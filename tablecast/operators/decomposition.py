"""Weekly resampling, interpolation and additive seasonal decomposition, sharing one shuffle on the series key."""

from pyspark.sql import DataFrame

from tablecast.functions.dates import FRIDAY
from tablecast.functions.sqltext import quoted
from tablecast.operators.series import (
    CUMULATIVE_FRAME,
    WHOLE_SERIES_FRAME,
    Panel,
    with_expressions,
)

WEEKS_PER_YEAR = 52


def weekly_grid(df: DataFrame, panel: Panel, weekday: int = FRIDAY) -> DataFrame:
    """Resample each series to one row per ``weekday`` (Monday is 0) between its first and last date.

    Missing weeks get a null value, and values on other weekdays are dropped. Every row emits the grid dates up to
    the next row, so no join is needed.
    """
    keys = list(map(quoted, panel.keys))
    date = quoted(panel.date)
    value = quoted(panel.value)
    intervals_df = with_expressions(
        df,
        {
            "_from": f"date_add({date}, pmod({weekday} - weekday({date}), 7))",
            "_until": f"coalesce(date_sub(lead({date}) {panel.over()}, 1), {date})",
        },
    )
    grid_df = intervals_df.filter("_from <= _until").selectExpr(
        *keys,
        date,
        value,
        "explode(sequence(unix_date(_from), unix_date(_until), 7)) AS _day",
    )
    return grid_df.selectExpr(
        *keys,
        f"date_from_unix_date(_day) AS {date}",
        f"IF(_day = unix_date({date}), {value}, NULL) AS {value}",
    )


def interpolate(df: DataFrame, panel: Panel, output_col: str) -> DataFrame:
    """Add linearly interpolated values as ``output_col``. Trailing nulls are forward-filled; leading nulls remain."""
    value = quoted(panel.value)
    day = f"unix_date({quoted(panel.date)})"
    observed_day = f"IF({value} IS NULL, NULL, {day})"
    endpoints = {
        "_left": f"last({value}, true) {panel.over(CUMULATIVE_FRAME)}",
        "_left_day": f"last({observed_day}, true) {panel.over(CUMULATIVE_FRAME)}",
        "_right": f"lead({value}) IGNORE NULLS {panel.over()}",
        "_right_day": f"lead({observed_day}) IGNORE NULLS {panel.over()}",
    }
    interpolated = (
        f"_left + (_right - _left) * ({day} - _left_day) / (_right_day - _left_day)"
    )
    return with_expressions(
        with_expressions(df, endpoints),
        {output_col: f"coalesce({value}, {interpolated}, _left)"},
    ).drop(*endpoints)


def add_trend(df: DataFrame, panel: Panel, period: int = WEEKS_PER_YEAR) -> DataFrame:
    """Add ``trend``, the centred moving average over one period, to series without gaps.

    An even period uses one extra point and gives both endpoints half weight. The trend is null for the first and
    last half period of each series.
    """
    value = quoted(panel.value)
    half_period = period // 2
    inner_sum = f"sum({value}) {panel.over(f'ROWS BETWEEN {half_period - 1} PRECEDING AND {half_period - 1} FOLLOWING')}"
    endpoint_sum = f"({panel.lag(half_period)} + lead({value}, {half_period}) {panel.over()}) / {1 if period % 2 else 2}"
    return with_expressions(df, {"trend": f"({inner_sum} + {endpoint_sum}) / {period}"})


def _extrapolate_trend(df: DataFrame, panel: Panel, period: int) -> DataFrame:
    """Extrapolate each end of the trend with a least-squares line fitted to up to one period of its nearest values."""
    first = period // 2
    last = f"(_size - 1 - {period // 2})"
    fit_conditions = {
        "head": f"_t < least({first + period}, {last})",
        "tail": f"_t >= {last} - {period} AND _t < {last}",
    }
    regression_exprs = {
        f"_{end}_{term}": f"regr_{term}(IF({condition}, trend, NULL), _t) {panel.over(WHOLE_SERIES_FRAME)}"
        for end, condition in fit_conditions.items()
        for term in ("intercept", "slope")
    }
    fitted = f"IF(_t < {first}, _head_intercept + _head_slope * _t, _tail_intercept + _tail_slope * _t)"
    extrapolated_df = with_expressions(
        with_expressions(df, regression_exprs),
        {"_extended": f"coalesce(trend, {fitted})"},
    )
    return extrapolated_df.drop("trend", *regression_exprs)


def decompose(df: DataFrame, panel: Panel, period: int = WEEKS_PER_YEAR) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``resid``, which sum to the value, to series without gaps.

    The seasonal component is the mean detrended value at each position in the period, centred on 0. A series shorter
    than two periods gets nulls.
    """
    value = quoted(panel.value)
    index_exprs = {
        "_t": f"row_number() {panel.over()} - 1",
        "_size": f"count(*) {panel.over(WHOLE_SERIES_FRAME)}",
    }
    extrapolated_df = _extrapolate_trend(
        add_trend(with_expressions(df, index_exprs), panel, period), panel, period
    )
    trend = f"IF(_size >= {2 * period}, _extended, NULL)"
    trend_df = with_expressions(
        extrapolated_df, {"trend": trend, "_phase": f"_t % {period}"}
    )
    phase_window = panel.over(WHOLE_SERIES_FRAME, within=["_phase"])
    phase_stats_df = with_expressions(
        trend_df,
        {
            "_phase_mean": f"avg({value} - trend) {phase_window}",
            "_phase_size": f"count(*) {phase_window}",
        },
    )
    seasonal_mean = f"sum(_phase_mean / _phase_size) OVER (PARTITION BY {', '.join(map(quoted, panel.keys))}) / {period}"
    seasonal_df = with_expressions(
        phase_stats_df, {"seasonal": f"_phase_mean - {seasonal_mean}"}
    )
    return seasonal_df.selectExpr(
        *map(quoted, df.columns),
        "trend",
        "seasonal",
        f"{value} - trend - seasonal AS resid",
    )
