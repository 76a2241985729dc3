"""Small input tables covering edge cases. All rows, including the malformed CSV text, are synthetic test data."""

import math
import random
from datetime import date, datetime, timedelta

from tests.support import friday

NAN, INF = math.nan, math.inf
NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
BYTE_ORDER_MARK = chr(0xFEFF)
# The emoji sorts after the full-width letter by code point, but before it in UTF-16.
EMOJI, FULL_WIDTH_A = chr(0x1F3E0), chr(0xFF21)

_random = random.Random(7)


def _make_series(store_id: int, dept_id: int, weeks, base_sales: float) -> list[tuple]:
    def generate_sales(week: int) -> float:
        return round(
            base_sales * (1 + math.sin(week / 8) / 4 + _random.random() / 9), 2
        )

    return [
        (store_id, dept_id, friday(week), generate_sales(week), week % 13 == 0)
        for week in weeks
    ]


def _make_timestamp(hours: int) -> datetime:
    return datetime(2024, 3, 1) + timedelta(hours=hours)


def _sales_history() -> list[tuple]:
    rows = [
        *_make_series(
            1, 1, (week for week in range(130) if week not in (10, 11, 12, 70)), 5000
        ),
        *_make_series(1, 2, range(104), 800),
        *_make_series(2, 1, range(20, 123), 20000),
        *_make_series(3, 9, range(53), 100),
        *((2, 2, friday(week), 1234.56, False) for week in range(70)),
        (1, 1, friday(10), None, False),
        (1, 1, friday(11), NAN, False),
        (1, 1, friday(12), -INF, True),
        (1, 1, friday(70, days=2), 0.0, False),
        (1, 1, friday(100, days=-1), -250.0, False),
        (4, 1, friday(5), 10.0, True),
        (4, 2, friday(5, days=1), 10.0, False),
        *(
            (4, 3, friday(week), amount, False)
            for week, amount in enumerate([None, 10.0, NAN, INF, 40.0, None])
        ),
        *((4, 4, friday(week), 0.0, False) for week in range(3)),
        (5, 1, date(2020, 12, 31), None, False),
    ]
    return rows + rows[:3] + rows[-12:] * 2


def _store_features() -> list[tuple]:
    def sample(scale: float) -> float | None:
        return _random.choice(
            [
                None,
                NAN,
                INF,
                -scale,
                *(round(scale * _random.random(), 3) for _ in range(8)),
            ]
        )

    rows = [
        (
            store_id,
            friday(week),
            sample(90),
            3.25,
            *(sample(500) for _ in range(4)),
            None,
            None,
            sample(9),
            week % 13 == 1,
        )
        for store_id in (1, 2, 6)
        for week in range(136)
        if week % 17
    ]
    return rows + rows[:40]


def _loan_applications() -> list[tuple]:
    approved_variants = [
        " Approved",
        "APPROVED\t",
        f"approved{NO_BREAK_SPACE}",
        "Approved",
    ]
    statuses = [*approved_variants, f"{WIDE_SPACE}Not Approved", None, " "]
    rows = [
        (
            loan_id,
            _random.choice([0, 1, 2, None]),
            _random.choice([0, None, 10**12, *range(20_000, 90_000, 7_000)]),
            _random.randrange(5, 50) * 1000,
            36,
            _random.choice([None, 599, 600, *range(400, 900, 50)]),
            None,
            _random.choice([None, NAN, INF, 0.0, 0.25, 0.5, 1.0, 1.5]),
            _random.choice(["Graduate", " Graduate", "graduate", "", None]),
            _random.choice(["Yes", "no ", None]),
            _random.choice(["Y", "n"]),
            _random.choice(
                ["home", "Home", EMOJI, FULL_WIDTH_A, 'it\'s, "quoted"', "", None]
            ),
            _random.choice(statuses),
        )
        for loan_id in range(1, 91)
    ]
    duplicate_feature_rows = [
        (loan_id, *rows[0][1:-1], "not approved") for loan_id in range(100, 109)
    ]
    unlabeled_rows = [
        (-5, *[None] * 12),
        (200, *rows[1][1:10], "maybe", "only pending", "withdrawn"),
    ]
    return rows + duplicate_feature_rows + unlabeled_rows + rows[:5]


def _movie_ratings() -> list[tuple]:
    rows = [
        (
            user_id,
            movie_id,
            _random.randrange(1, 11) / 2,
            _make_timestamp(_random.randrange(2000)),
        )
        for user_id in range(2, 40)
        for movie_id in _random.sample(range(1, 30), _random.randrange(1, 13))
    ]
    return [
        *rows,
        *rows[:6],
        *((user_id, 3, 4.0, _make_timestamp(5)) for user_id in range(50, 64)),
        *(
            (*row, _make_timestamp(9))
            for row in [(70, 4, 1.0), (70, 5, 2.0), (71, 4, 2.0), (71, 5, 4.0)]
        ),
        *(
            (1, 40, rating, _make_timestamp(1))
            for rating in (None, NAN, INF, 0.0, -1.0)
        ),
        (80, 99, 5.0, _make_timestamp(2100)),
        (81, 7, 2.0, _make_timestamp(2100 - 168)),
        (81, 7, 4.5, _make_timestamp(2100 - 168)),
        (81, 7, 5.0, _make_timestamp(3)),
        (81, 7, 0.0, _make_timestamp(2050)),
    ]


_HEADER = "Store,Dept,Date,Weekly_Sales,IsHoliday"
_CSV_TEXTS = [
    f"{_HEADER}\n1,2,2020-01-03,10.5,TRUE\n\n1,2,2020-01-03,10.5,TRUE\n{_HEADER}\n1,2,2020-02-29,-3,false",
    f'{BYTE_ORDER_MARK}, Date, Store,Dept,Note,IsHoliday,Weekly_Sales\r0,"2020-01-10",7,8,"a, ""b""",True,NA\r'
    '1,2020-01-17,7,8,"",False,\r',
    f"\r\n{_HEADER}\r\n1,2,2020-02-30,1,true\r\n1,2,2020-1-3,1,true\r\n1, 2,2020-01-03,1,true\r\n"
    "1,2,2020-01-03,1e3,true\r\n"
    f"1,2,2020-01-03,1.,true\r\n-1,2,2020-01-03,1,true\r\n{'9' * 19},2,2020-01-03,1,true\r\n1,2,2020-01-03,1,yes\r\n"
    f"1,2\r\n1,2,2020-01-03,1,true,\r\n \r\n{'9' * 18},002,2020-01-03,0.25,tRuE\r\n",
    "store,Dept,Date,Weekly_Sales,IsHoliday\n1,2,2020-01-03,1,true\n",
    f'"Store",{_HEADER}\n5,6,2,2020-01-03,1,true\n',
    _HEADER,
    "only\nNA\n\n",
    "\n\r\n",
    "",
    None,
]

ROWS = {
    "sales_history": _sales_history(),
    "forecast_requests": [
        *((1, 1, friday(week), False) for week in (135, 130, 131, 131, 129, 10)),
        *((1, 2, friday(week), week == 110) for week in range(104, 135)),
        (2, 1, friday(123, days=3), False),
        (4, 1, friday(5), False),
        (4, 1, friday(2), False),
        (5, 1, friday(130), True),
        (6, 1, date(2023, 12, 31), False),
        (77, 1, date(2024, 11, 25), False),
    ],
    "store_features": _store_features(),
    "stores": [
        (1, "b", 1000),
        (2, "A ", None),
        (4, None, 500),
        (5, "A", 700),
        (6, "D", 900),
        (8, "C", 100),
    ],
    "sales_reports": [
        (1, 1, 1, friday(3), 1.0, False, _make_timestamp(2)),
        (2, 1, 1, friday(3), 2.0, None, _make_timestamp(1)),
        (3, 1, 1, friday(60), 3.0, False, _make_timestamp(5)),
        (4, 1, 1, friday(60), 0.0, True, _make_timestamp(5)),
        (4, 1, 1, friday(60), 0.0, True, _make_timestamp(5)),
        (5, 1, 1, friday(10), 7.0, False, _make_timestamp(1)),
        (6, 1, 2, friday(80), 900.0, False, _make_timestamp(1)),
        (7, 1, 2, friday(80), NAN, False, _make_timestamp(9)),
        (8, 2, 2, friday(60), 1234.56, False, _make_timestamp(1)),
        (9, 9, 9, friday(1), None, None, _make_timestamp(1)),
        (10, 9, 9, friday(2), 5.0, False, _make_timestamp(1)),
        (11, None, 1, friday(3), 5.0, False, _make_timestamp(1)),
        (12, 1, None, None, 5.0, False, _make_timestamp(1)),
        (12, 1, None, None, 5.0, False, _make_timestamp(1)),
        (13, 4, 1, friday(5), INF, False, _make_timestamp(1)),
    ],
    "sales_csv_files": [
        (file_id, f"export {file_id}.csv", text)
        for file_id, text in enumerate(_CSV_TEXTS)
    ],
    "loan_applications": _loan_applications(),
    "movie_ratings": _movie_ratings(),
    "movies": [
        (1, None),
        (2, ' A, "B" '),
        *((movie_id, f"Film {movie_id % 9} {EMOJI}") for movie_id in range(6, 45)),
    ],
    "exam_results": [
        *(
            (index, index % 12 / 2, min(100, 9 * (index % 12) + _random.randrange(9)))
            for index in range(47)
        ),
        (100, None, 50),
        (101, NAN, 50),
        (102, INF, 9),
        (103, 2.0, None),
        (104, None, None),
    ],
}
