"""DuckDB SQL for the deterministic sales outputs. Queries run against views named after the input tables."""

_KEY = "store_id, dept_id, week_date"
_SERIES_WINDOWS = "WINDOW w AS (PARTITION BY store_id, dept_id ORDER BY week_date), s AS (PARTITION BY store_id, dept_id)"
_LAG_OFFSETS = (1, 2, 3, 4, 5, 12, 52)
_LAG_NAMES = ", ".join(f"lag_{k}" for k in _LAG_OFFSETS)
_MARKDOWNS = tuple(f"markdown{number}" for number in range(1, 6))
_COVARIATES = ("temperature", "fuel_price", *_MARKDOWNS, "cpi", "unemployment")

OBSERVED_CTE = (
    "observed AS (SELECT DISTINCT * FROM sales_history WHERE isfinite(weekly_sales))"
)

LATEST_REPORTS_CTE = f"""winners AS (
    SELECT * REPLACE (if(isfinite(weekly_sales), weekly_sales, NULL) AS weekly_sales),
        count(*) OVER (PARTITION BY {_KEY}) AS versions
    FROM (SELECT DISTINCT * FROM sales_reports)
    WHERE store_id IS NOT NULL AND dept_id IS NOT NULL AND week_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY reported_at DESC, report_id DESC) = 1)"""

_LAGS = ", ".join(f"lag(weekly_sales, {k}) OVER w AS lag_{k}" for k in _LAG_OFFSETS)
_ROLLING = ", ".join(
    f"""avg(weekly_sales) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS roll_mean_{n},
    coalesce(stddev_samp(weekly_sales) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING), 0) AS roll_std_{n},
    min(weekly_sales) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS roll_min_{n},
    max(weekly_sales) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS roll_max_{n}"""
    for n in (4, 8, 12, 26)
)
_PCT_CHANGES = ", ".join(
    f"coalesce(weekly_sales / nullif(lag(weekly_sales, {k}) OVER w, 0) - 1, 0) AS pct_change_{k}"
    for k in (1, 4, 12)
)
_EMAS = ", ".join(
    f"""list_reduce(
        list(weekly_sales) FILTER (weekly_sales IS NOT NULL) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        lambda ema, amount: ema + 2 / {span + 1} * (amount - ema)) AS ema_{span}"""
    for span in (4, 12)
)

LAG_FEATURES_SQL = f"""WITH {OBSERVED_CTE}
SELECT {_KEY}, weekly_sales, {_LAGS}, row_number() OVER w > 52 AS is_complete FROM observed {_SERIES_WINDOWS}"""

ROLLING_FEATURES_SQL = (
    f"WITH {OBSERVED_CTE} SELECT {_KEY}, {_ROLLING} FROM observed {_SERIES_WINDOWS}"
)

PCT_CHANGE_FEATURES_SQL = f"WITH {OBSERVED_CTE} SELECT {_KEY}, weekly_sales, {_PCT_CHANGES} FROM observed {_SERIES_WINDOWS}"

EMA_FEATURES_SQL = (
    f"WITH {OBSERVED_CTE} SELECT {_KEY}, {_EMAS} FROM observed {_SERIES_WINDOWS}"
)

HISTORY_FUTURE_FEATURES_SQL = f"""WITH {OBSERVED_CTE},
weeks AS (SELECT * FROM observed FULL JOIN (SELECT DISTINCT {_KEY} FROM forecast_requests) USING ({_KEY}))
SELECT {_KEY}, weekly_sales IS NULL AS is_future, weekly_sales, {_LAGS}, {_ROLLING}, {_PCT_CHANGES}, {_EMAS}
FROM weeks {_SERIES_WINDOWS}"""

CALENDAR_FEATURES_SQL = f"""
SELECT {_KEY}, year(week_date)::INT AS year, month(week_date)::INT AS month, weekofyear(week_date)::INT AS weekofyear,
    (isodow(week_date) - 1)::INT AS dayofweek, dayofyear(week_date)::INT AS dayofyear,
    quarter(week_date)::INT AS quarter,
    (day(week_date) = 1)::INT AS is_month_start, (week_date = last_day(week_date))::INT AS is_month_end,
    is_month_start * (month % 3 = 1)::INT AS is_quarter_start, is_month_end * (month % 3 = 0)::INT AS is_quarter_end,
    is_month_start * (month = 1)::INT AS is_year_start, is_month_end * (month = 12)::INT AS is_year_end,
    (month = 12 AND dayofyear >= 355)::INT AS is_christmas,
    (month = 11 AND dayofyear BETWEEN 330 AND 336)::INT AS is_thanksgiving,
    (month = 2 AND dayofyear BETWEEN 40 AND 46)::INT AS is_superbowl
FROM (SELECT {_KEY} FROM sales_history UNION SELECT {_KEY} FROM forecast_requests)"""

SERIES_SUMMARY_SQL = f"""WITH {OBSERVED_CTE}
SELECT store_id, dept_id, count(*) AS observations, min(week_date) AS first_date, max(week_date) AS last_date,
    arg_max(weekly_sales, week_date) AS last_sales, arg_max(is_holiday, week_date) AS last_is_holiday,
    greatest(count(*) - 52, 0) AS model_rows
FROM observed GROUP BY ALL"""

LONGEST_SERIES_HISTORY_SQL = f"""WITH {OBSERVED_CTE},
longest AS (SELECT store_id, dept_id FROM observed GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1)
SELECT {_KEY}, (row_number() OVER w)::INT AS position, weekly_sales, is_holiday::INT AS is_holiday
FROM observed JOIN longest USING (store_id, dept_id) {_SERIES_WINDOWS}"""


def _build_interpolated_grid_ctes(from_clause: str) -> str:
    return f"""
days AS (
    SELECT store_id, dept_id, unnest(generate_series(min(week_date), max(week_date), INTERVAL 1 DAY))::DATE AS week_date
    FROM {from_clause} GROUP BY store_id, dept_id),
fridays AS (SELECT * FROM observed WHERE isodow(week_date) = 5),
grid AS (
    SELECT d.store_id, d.dept_id, d.week_date, if(a.week_date = d.week_date, a.weekly_sales, NULL) AS observed,
        a.weekly_sales
            + coalesce((b.weekly_sales - a.weekly_sales) * (d.week_date - a.week_date) / (b.week_date - a.week_date), 0)
            AS filled
    FROM (SELECT * FROM days WHERE isodow(week_date) = 5) d
    ASOF LEFT JOIN fridays a ON d.store_id = a.store_id AND d.dept_id = a.dept_id AND d.week_date >= a.week_date
    ASOF LEFT JOIN fridays b ON d.store_id = b.store_id AND d.dept_id = b.dept_id AND d.week_date < b.week_date)"""


WEEKLY_GRID_INTERPOLATION_SQL = f"WITH {OBSERVED_CTE}, {_build_interpolated_grid_ctes('sales_history')} SELECT * FROM grid"

SALES_SEASONAL_DECOMPOSITION_SQL = f"""WITH {OBSERVED_CTE}, {_build_interpolated_grid_ctes("observed WHERE isodow(week_date) = 5")},
centred AS (
    SELECT {_KEY}, filled AS y, row_number() OVER w - 1 AS t, count(*) OVER s - 27 AS b,
        if(count(*) OVER s >= 104,
           (sum(filled) OVER (w ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING)
                - (lag(filled, 26) OVER w + lead(filled, 26) OVER w) / 2) / 52, NULL) AS average
    FROM grid {_SERIES_WINDOWS}),
ends AS (
    SELECT store_id, dept_id,
        regr_intercept(average, t) FILTER (t >= 26 AND t < least(78, b)) AS head_intercept,
        regr_slope(average, t) FILTER (t >= 26 AND t < least(78, b)) AS head_slope,
        regr_intercept(average, t) FILTER (t >= greatest(26, b - 52) AND t < b) AS tail_intercept,
        regr_slope(average, t) FILTER (t >= greatest(26, b - 52) AND t < b) AS tail_slope
    FROM centred GROUP BY ALL),
trends AS (
    SELECT {_KEY}, y, t % 52 AS phase,
        CASE WHEN t < 26 THEN head_intercept + head_slope * t WHEN t > b THEN tail_intercept + tail_slope * t
             ELSE average END AS trend
    FROM centred JOIN ends USING (store_id, dept_id)),
seasons AS (
    SELECT store_id, dept_id, phase,
        avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY store_id, dept_id) AS seasonal
    FROM trends GROUP BY store_id, dept_id, phase)
SELECT {_KEY}, y AS observed, trend, seasonal, y - trend - seasonal AS resid
FROM trends JOIN seasons USING (store_id, dept_id, phase)"""


def _build_fold_expr(position: str, size: str) -> str:
    initial_train_size = f"({size} - 5 * ({size} // 6))"
    return f"""CASE WHEN {size} < 6 THEN NULL WHEN {position} < {initial_train_size} THEN 0
                    ELSE 1 + ({position} - {initial_train_size}) // ({size} // 6) END::INT"""


_POSITIONS_CTES = f"""{OBSERVED_CTE},
complete AS (
    SELECT *, {_LAGS}, avg(weekly_sales) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS roll_mean_4
    FROM observed {_SERIES_WINDOWS} QUALIFY row_number() OVER w > 52),
positions AS (
    SELECT *, row_number() OVER w - 1 AS place, count(*) OVER s AS n,
        dense_rank() OVER (ORDER BY week_date) - 1 AS date_place, count(DISTINCT week_date) OVER () AS dates
    FROM complete {_SERIES_WINDOWS})"""

TIME_SERIES_FOLDS_SQL = f"""WITH {_POSITIONS_CTES}
SELECT {_KEY}, {_build_fold_expr("place", "n")} AS series_fold, {_build_fold_expr("date_place", "dates")} AS panel_fold FROM positions"""

CHRONOLOGICAL_HOLDOUT_SQL = f"""WITH {_POSITIONS_CTES}
SELECT {_KEY}, if(place < 4 * n // 5, 'train', 'holdout') AS series_split,
    if(date_place < 4 * dates // 5, 'train', 'holdout') AS panel_split
FROM positions"""

BASELINE_FORECAST_ERRORS_SQL = f"""WITH {OBSERVED_CTE},
features AS (SELECT *, {_LAGS}, {_ROLLING} FROM observed {_SERIES_WINDOWS}),
errors AS (
    SELECT *, weekly_sales - predicted AS error
    FROM features UNPIVOT (predicted FOR model IN (lag_1, lag_52, roll_mean_4)))
SELECT store_id, dept_id, model, count(*) AS n, count(*) FILTER (weekly_sales = 0) AS zero_actuals,
    avg(abs(error)) AS mae, avg(error ** 2) AS mse, sqrt(mse) AS rmse,
    100 * avg(abs(error / nullif(weekly_sales, 0))) AS mape,
    if(count(DISTINCT weekly_sales) = 1, (mae < 1e-9)::DOUBLE, 1 - mse / var_pop(weekly_sales)) AS r2
FROM errors GROUP BY store_id, dept_id, model"""

BASELINE_MODEL_SELECTION_SQL = f"""WITH {_POSITIONS_CTES},
folds AS (
    SELECT store_id, dept_id, model, {_build_fold_expr("place", "n")} AS fold, sqrt(avg((weekly_sales - predicted) ** 2)) AS rmse
    FROM positions UNPIVOT (predicted FOR model IN (lag_1, lag_52, roll_mean_4)) WHERE fold > 0 GROUP BY ALL),
models AS (
    SELECT store_id, dept_id, model, avg(rmse) AS mean_rmse, stddev_pop(rmse) AS std_rmse,
        first(fold ORDER BY round(rmse, 6), fold) AS best_fold
    FROM folds GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY store_id, dept_id ORDER BY round(mean_rmse, 6), model) = 1 AS is_best
FROM models"""

NAIVE_FORECAST_CSV_EXPORT_SQL = f"""WITH {OBSERVED_CTE}
SELECT r.*, o.weekly_sales, row_number() OVER (ORDER BY r.store_id, r.dept_id, r.week_date) AS line_no
FROM (SELECT DISTINCT {_KEY} FROM forecast_requests) r
ASOF LEFT JOIN observed o ON r.store_id = o.store_id AND r.dept_id = o.dept_id AND r.week_date > o.week_date"""

_FINITE_COVARIATES_CTE = f"""covariates AS (
    SELECT DISTINCT * REPLACE ({", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in _COVARIATES)})
    FROM store_features)"""
_IMPUTED_COVARIATES = ", ".join(
    f"coalesce({name}, {0 if name in _MARKDOWNS else f'median({name}) OVER ()'}) AS {name}"
    for name in _COVARIATES
)

STORE_FEATURES_CLEANED_SQL = f"""WITH {_FINITE_COVARIATES_CTE}
SELECT store_id, week_date, {_IMPUTED_COVARIATES}, is_holiday::INT AS is_holiday FROM covariates"""


def _build_standardize_expr(value_expr: str, alias: str, train_condition: str) -> str:
    def build_stat_expr(agg_func: str) -> str:
        return f"{agg_func}({value_expr}) FILTER ({train_condition}) OVER ()"

    is_constant = f"{build_stat_expr('max')} - {build_stat_expr('min')} <= 1e-14 * abs({build_stat_expr('max')})"
    scale = f"if({is_constant}, 1, {build_stat_expr('stddev_pop')})"
    return f"({value_expr} - {build_stat_expr('avg')}) / {scale} AS {alias}"


STORE_FEATURES_STANDARDIZED_SQL = f"""WITH {_FINITE_COVARIATES_CTE},
flagged AS (
    SELECT *, coalesce(week_date <= (SELECT max(week_date) FROM sales_history), false) AS is_train FROM covariates)
SELECT store_id, week_date, is_train, {", ".join(_build_standardize_expr(name, name, "is_train") for name in _COVARIATES)}
FROM flagged"""

STORE_TYPE_CODES_SQL = """WITH codes AS (
    SELECT store_type, (row_number() OVER (ORDER BY store_type) - 1)::INT AS type_code
    FROM stores WHERE store_type IS NOT NULL AND store_id IN (SELECT store_id FROM sales_history) GROUP BY store_type)
SELECT store_id, store_type, type_code,
    CASE WHEN type_code IS NOT NULL THEN 'known' WHEN store_type IS NULL THEN 'missing' ELSE 'unseen' END AS status
FROM (SELECT store_id FROM sales_history UNION SELECT store_id FROM forecast_requests)
LEFT JOIN stores USING (store_id) LEFT JOIN codes USING (store_type)"""

SALES_ENRICHED_SQL = f"""
SELECT source, {_KEY}, if(isfinite(weekly_sales), weekly_sales, NULL) AS weekly_sales,
    weeks.is_holiday::INT AS is_holiday_x, {", ".join(_COVARIATES)}, cleaned.is_holiday AS is_holiday_y,
    store_type, store_size
FROM (SELECT 'history' AS source, * FROM sales_history
      UNION BY NAME SELECT 'request' AS source, * FROM forecast_requests) weeks
LEFT JOIN ({STORE_FEATURES_CLEANED_SQL}) cleaned USING (store_id, week_date) LEFT JOIN stores USING (store_id)"""

_LAGGED_PCT_CHANGES = ", ".join(
    f"coalesce(lag(pct_change_{k}) OVER w, 0) AS pct_change_{k}" for k in (1, 4, 12)
)
_ORIGINAL_NAME_ALIAS = r'"\0"'
_ALL_FEATURES = f"COLUMNS(* EXCLUDE ({_KEY}, is_future, weekly_sales))"

SALES_TRAINING_TABLE_SQL = f"""WITH
windows AS (SELECT * REPLACE ({_LAGGED_PCT_CHANGES}) FROM ({HISTORY_FUTURE_FEATURES_SQL}) {_SERIES_WINDOWS}),
context AS (
    SELECT source = 'request' AS is_future, * EXCLUDE (source, weekly_sales, store_type) FROM ({SALES_ENRICHED_SQL})),
features AS (
    SELECT *, store_id AS store_id_scaled, dept_id AS dept_id_scaled
    FROM windows JOIN context USING ({_KEY}, is_future) JOIN ({CALENDAR_FEATURES_SQL}) USING ({_KEY})
    JOIN (SELECT store_id, type_code FROM ({STORE_TYPE_CODES_SQL})) USING (store_id))
SELECT {_KEY}, is_future, weekly_sales, {_build_standardize_expr(_ALL_FEATURES, _ORIGINAL_NAME_ALIAS, "NOT is_future")} FROM features"""

_SHARED_CHECKS = {
    "not_friday": "isodow(week_date) != 5",
    "unknown_store": "store_id NOT IN (SELECT store_id FROM stores)",
    "no_covariates": "(store_id, week_date) NOT IN (SELECT (store_id, week_date) FROM store_features)",
    "holiday_mismatch": """(store_id, week_date, NOT is_holiday)
                           IN (SELECT (store_id, week_date, is_holiday) FROM store_features)""",
}
_CHECKS = {
    "sales_history": _SHARED_CHECKS
    | {"missing_amount": "NOT coalesce(isfinite(weekly_sales), false)"},
    "forecast_requests": _SHARED_CHECKS
    | {
        "already_known": f"({_KEY}) IN (SELECT ({_KEY}) FROM sales_history)",
        "no_history": "(store_id, dept_id) NOT IN (SELECT (store_id, dept_id) FROM sales_history)",
    },
}


def _build_check_queries(table: str) -> list[str]:
    distinct_count_sql = f"SELECT count(*) FROM (SELECT DISTINCT * FROM {table})"
    count_exprs = {
        check: f"({distinct_count_sql} WHERE {condition})"
        for check, condition in _CHECKS[table].items()
    }
    return [
        f"""SELECT '{table}' AS table_name, '{check}' AS check_name, {count_expr} AS failed_rows, count(*) AS total_rows
        FROM {table}"""
        for check, count_expr in (
            count_exprs | {"repeated_row": f"count(*) - ({distinct_count_sql})"}
        ).items()
    ]


SALES_INPUT_VALIDATION_SQL = " UNION ALL ".join(
    query for table in _CHECKS for query in _build_check_queries(table)
)

SALES_REPORTS_UPSERT_SQL = f"""WITH {LATEST_REPORTS_CTE}, history AS (SELECT DISTINCT * FROM sales_history)
SELECT {_KEY}, if(isfinite(weekly_sales), weekly_sales, NULL) AS weekly_sales, is_holiday,
    NULL::BIGINT AS report_id, 'kept' AS action
FROM history ANTI JOIN winners USING ({_KEY})
UNION ALL
SELECT {_KEY}, winners.weekly_sales, winners.is_holiday, report_id,
    if(history.is_holiday IS NULL, 'inserted', 'updated')
FROM winners LEFT JOIN history USING ({_KEY})"""

LAG_FEATURES_REFRESH_SQL = f"""WITH {OBSERVED_CTE},
old AS (SELECT {_KEY}, weekly_sales, {_LAGS} FROM observed {_SERIES_WINDOWS}),
new AS (
    SELECT {_KEY}, weekly_sales, {_LAGS} FROM ({SALES_REPORTS_UPSERT_SQL}) WHERE weekly_sales IS NOT NULL {_SERIES_WINDOWS})
SELECT {_KEY}, if(({_KEY}) IN (SELECT ({_KEY}) FROM old), 'update', 'insert') AS change, weekly_sales, {_LAG_NAMES}
FROM (FROM new EXCEPT FROM old)
UNION ALL BY NAME
SELECT {_KEY}, 'delete' AS change FROM old ANTI JOIN new USING ({_KEY})"""

_CSV_LINES_CTES = r"""
texts AS (
    SELECT file_id, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '[^\r\n]+') AS lines
    FROM sales_csv_files),
split AS (
    SELECT file_id, (generate_subscripts(lines, 1) - 1)::INT AS line_no,
        list_transform(regexp_extract_all(unnest(lines) || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                       lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM texts),
headers AS (SELECT file_id, fields AS header FROM split WHERE line_no = 0),
lines AS (SELECT * FROM split JOIN headers USING (file_id) WHERE line_no > 0)"""
_NAMED_FIELDS = ", ".join(
    f"fields[list_position(list_transform(header, lambda name: trim(name, ' ')), '{name}')] AS \"{name}\""
    for name in ("Store", "Dept", "Date", "Weekly_Sales", "IsHoliday")
)

SALES_CSV_INGEST_SQL = rf"""WITH {_CSV_LINES_CTES},
named AS (SELECT file_id, line_no, {_NAMED_FIELDS} FROM lines WHERE len(fields) = len(header)),
valid AS (
    SELECT file_id, line_no, try_cast(Store AS BIGINT) AS store_id, try_cast(Dept AS BIGINT) AS dept_id,
        try_cast("Date" AS DATE) AS week_date, try_cast(named.Weekly_Sales AS DOUBLE) AS weekly_sales,
        lower(IsHoliday) = 'true' AS is_holiday
    FROM named
    WHERE regexp_full_match(Store, '[0-9]{{1,18}}') AND regexp_full_match(Dept, '[0-9]{{1,18}}')
        AND lower(IsHoliday) IN ('true', 'false') AND len("Date") = 10 AND try_cast("Date" AS DATE)::VARCHAR = "Date"
        AND regexp_full_match(named.Weekly_Sales, '|NA|-?[0-9]+(\.[0-9]+)?'))
SELECT file_id, line_no, store_id IS NOT NULL AS is_valid, {_KEY}, weekly_sales, is_holiday
FROM lines LEFT JOIN valid USING (file_id, line_no)"""

CSV_TYPE_INFERENCE_SQL = rf"""WITH {_CSV_LINES_CTES},
names AS (SELECT file_id, (generate_subscripts(header, 1) - 1)::INT AS position, unnest(header) AS name FROM headers),
cells AS (
    SELECT file_id, generate_subscripts(fields, 1) - 1 AS position, unnest(fields) AS field
    FROM lines WHERE len(fields) = len(header)),
joined AS (
    SELECT *, if(field IN ('', 'NA'), NULL, field) AS present FROM names LEFT JOIN cells USING (file_id, position))
SELECT file_id, position, if(name = '', 'Unnamed: ' || position, name) AS column_name,
    CASE WHEN count(present) = 0 THEN 'empty'
         WHEN bool_and(regexp_full_match(present, '-?[0-9]+')) THEN 'integer'
         WHEN bool_and(regexp_full_match(present, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
         WHEN bool_and(lower(present) IN ('true', 'false')) THEN 'boolean' ELSE 'text' END AS inferred_type,
    count(field) - count(present) AS missing_values, count(present) AS present_values
FROM joined GROUP BY file_id, position, name"""
