import math
from datetime import date

import pytest

from tablecast.functions.dates import Season, calendar_columns, season_flags
from tablecast.functions.numeric import finite_or_default, is_finite, seeded_uniform
from tablecast.functions.text import (
    WHITE_SPACE,
    format_forecast_caption,
    normalize_label,
)


def test_finite_checks_handle_null_nan_infinity_and_special_column_names(frame):
    df = frame(
        "x DOUBLE", [(1.5,), (None,), (math.nan,), (math.inf,), (-math.inf,)]
    ).toDF(" a.`b")
    result = df.select(
        is_finite(" a.`b"),
        finite_or_default(" a.`b"),
        finite_or_default(" a.`b", otherwise=7),
    ).collect()
    assert list(map(tuple, result)) == [(True, 1.5, 1.5), *[(False, None, 7.0)] * 4]


def test_seeded_samples_are_uniform_and_independent_across_salts(spark):
    samples_df = spark.range(20_000).select(
        *(seeded_uniform("id", 42, salt).alias(salt) for salt in "ab")
    )
    min_value, max_value, mean, correlation = samples_df.selectExpr(
        "min(a)", "max(a)", "avg(a)", "corr(a, b)"
    ).first()
    assert 0 <= min_value < max_value < 1
    assert (mean, correlation) == pytest.approx((0.5, 0), abs=0.02)


def test_normalize_label_only_lowercases_and_trims(frame):
    df = frame(
        "x STRING",
        [(f"{WHITE_SPACE}Not  Approvéd{WHITE_SPACE}",), (WHITE_SPACE,), (None,)],
    )
    assert [row[0] for row in df.select(normalize_label("x")).collect()] == [
        "not  approvéd",
        None,
        None,
    ]


def test_formats_forecast_captions(frame):
    df = frame(
        "step INT, day DATE, amount DOUBLE",
        [(3, date(2024, 7, 19), 1234.5), (12, date(2025, 1, 3), -1e6)],
    )
    assert [
        row[0]
        for row in df.select(format_forecast_caption("step", "day", "amount")).collect()
    ] == [
        "Week 3 (2024-07-19): $1,234.50",
        "Week 12 (2025-01-03): $-1,000,000.00",
    ]


def test_calendar_columns_at_year_and_season_boundaries(frame):
    expected = {
        date(2010, 1, 1): (
            53,
            4,
            1,
            {"is_month_start", "is_quarter_start", "is_year_start"},
        ),
        date(2010, 2, 12): (6, 4, 43, {"is_superbowl"}),
        date(2010, 11, 26): (47, 4, 330, {"is_thanksgiving"}),
        date(2010, 12, 31): (
            52,
            4,
            365,
            {"is_christmas", "is_month_end", "is_quarter_end", "is_year_end"},
        ),
        date(2011, 11, 25): (47, 4, 329, set()),
        date(2012, 11, 30): (48, 4, 335, {"is_thanksgiving", "is_month_end"}),
        date(2012, 12, 20): (51, 3, 355, {"is_christmas"}),
    }
    for row in (
        frame("day DATE", [(day,) for day in expected])
        .withColumns(calendar_columns("day"))
        .collect()
    ):
        flags = {
            name
            for name, value in row.asDict().items()
            if name.startswith("is_") and value
        }
        assert (row.weekofyear, row.dayofweek, row.dayofyear, flags) == expected[
            row.day
        ]


def test_season_flags_accepts_custom_seasons(frame):
    df = frame("day DATE", [(date(2023, 7, 4),), (date(2023, 7, 9),)])
    flagged_df = df.withColumns(
        season_flags("day", {"is_summer_sale": Season(7, 182, 188)})
    )
    assert [row.is_summer_sale for row in flagged_df.collect()] == [1, 0]
