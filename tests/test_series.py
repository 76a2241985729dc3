import random

import numpy as np
import pandas as pd
import pytest

from tablecast.operators import series
from tablecast.operators.decomposition import decompose, interpolate, weekly_grid
from tablecast.operators.series import SERIES_FEATURES, Panel
from tablecast.plans.sales.baselines import baseline_recursive_timeline
from tablecast.plans.sales.sql import LAG_FEATURES_SQL
from tests.support import query_duckdb_pandas, friday

PANEL = Panel(("series",), "day", "y")


@pytest.fixture
def panel_of(frame):
    def make_panel_df(*series_values):
        rows = [
            (key, friday(week), y)
            for key, values in enumerate(series_values)
            for week, y in enumerate(values)
        ]
        return frame("series INT, day DATE, y DOUBLE", reversed(rows))

    return make_panel_df


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toPandas().sort_values(["series", "day"], ignore_index=True)


def test_series_features_handle_zero_denominator_and_multiple_series(panel_of):
    result = to_sorted_pandas(
        series.add_series_features(panel_of([10, 20, 0, 40, 50, 60], [100, 200]), PANEL)
    )
    expected = {
        "lag_1": [None, 10, 20, 0, 40, 50, None, 100],
        "roll_mean_4": [None, 10, 15, 10, 17.5, 27.5, None, 100],
        "roll_std_4": [0, 0, 7.071068, 10, 17.078251, 22.173558, 0, 0],
        "roll_min_4": [None, 10, 10, 0, 0, 0, None, 100],
        "roll_max_4": [None, 10, 20, 20, 40, 50, None, 100],
        "ema_4": [None, 10, 14, 8.4, 21.04, 32.624, None, 100],
        "pct_change_1": [0, 1, -1, 0, 0.25, 0.2, 0, 1],
    }
    pd.testing.assert_frame_equal(
        result[list(expected)], pd.DataFrame(expected, dtype=float), atol=1e-6
    )


def test_emas_match_pandas_on_long_series(panel_of):
    rng = random.Random(3)
    values = [
        None if rng.random() < 0.3 else rng.lognormvariate(8, 3) for _ in range(7000)
    ]
    spans = (2, 4, 12, 100)
    result = to_sorted_pandas(series.add_emas(panel_of([None, *values]), PANEL, spans))
    for span in spans:
        expected = result.y.shift().ewm(span=span, adjust=False, ignore_na=True).mean()
        np.testing.assert_allclose(result[f"ema_{span}"], expected, rtol=1e-11)


def test_target_does_not_leak_into_current_earlier_or_other_series_features(panel_of):
    values = [float(week * week % 37) for week in range(70)]
    perturbed = [*values[:60], 1e6, *values[61:]]
    before = to_sorted_pandas(
        series.add_series_features(panel_of(values, values), PANEL, change_delay=1)
    )
    after = to_sorted_pandas(
        series.add_series_features(panel_of(perturbed, values), PANEL, change_delay=1)
    )
    is_changed = (before.fillna(0) != after.fillna(0))[list(SERIES_FEATURES)].any(
        axis=1
    )
    assert list(is_changed[is_changed].index) == list(range(61, 70))


def test_interpolation_keeps_leading_nulls_and_forward_fills_trailing_nulls(panel_of):
    filled = to_sorted_pandas(
        interpolate(panel_of([None, 10, None, None, 40, None]), PANEL, "filled")
    ).filled
    np.testing.assert_allclose(filled, [np.nan, 10, 20, 30, 40, 40])


def test_weekly_grid_supports_custom_weekday(frame):
    df = frame(
        "series INT, day DATE, y DOUBLE",
        [(0, friday(0), 1), (0, friday(1, days=3), 2), (0, friday(3), 3)],
    )
    grid = sorted(weekly_grid(df, PANEL, weekday=0).collect())
    assert [row[1:] for row in grid] == [
        (friday(0, days=3), None),
        (friday(1, days=3), 2),
        (friday(2, days=3), None),
    ]


@pytest.mark.parametrize("period", [52, 7])
def test_decompose_recovers_known_trend_and_seasonality_including_endpoints(
    panel_of, period
):
    t = np.arange(3 * period)
    trend = 100 + 2.0 * t
    seasonal = t % period - (period - 1) / 2
    result = to_sorted_pandas(
        decompose(panel_of(trend + seasonal, trend[: 2 * period - 1]), PANEL, period)
    )
    components = result[["trend", "seasonal", "resid"]]
    np.testing.assert_allclose(
        components[result.series == 0], np.c_[trend, seasonal, 0 * t], atol=1e-9
    )
    assert components[result.series == 1].isna().all(axis=None)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_moving_average_timeline_matches_reference_implementation(run, request, folder):
    data_dir = request.getfixturevalue(folder)
    timelines = (
        run(baseline_recursive_timeline, data_dir)
        .sort_values("week_date")
        .groupby(["store_id", "dept_id"])
    )
    histories = (
        query_duckdb_pandas(data_dir, LAG_FEATURES_SQL)
        .sort_values("week_date")
        .groupby(["store_id", "dept_id"])
    )
    assert timelines.ngroups == histories.ngroups
    for key, history in histories:
        amounts = list(history.weekly_sales)
        dates = list(history.week_date)
        for _ in range(12):
            amounts.append(np.mean(amounts[-4:]))
            dates.append(dates[-1] + (friday(1) - friday(0)))
        timeline = timelines.get_group(key)
        np.testing.assert_allclose(timeline.amount, amounts, atol=1e-7)
        assert list(timeline.week_date) == dates
        assert list(timeline.kind) == ["history"] * len(history) + ["forecast"] * 12
        assert list(timeline.step.dropna()) == list(range(1, 13))
        assert timeline.caption.iloc[-1].startswith(f"Week 12 ({dates[-1]}): $")
