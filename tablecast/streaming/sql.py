"""DuckDB reference queries for the final output of each streaming job, over views named after the input tables."""

from tablecast.plans.exams.sql import COMPLETE_RESULTS_CTE
from tablecast.plans.movies.sql import build_clean_ratings_cte
from tablecast.plans.sales.sql import OBSERVED_CTE, LATEST_REPORTS_CTE

STREAM_LATEST_REPORTS_SQL = f"""WITH {LATEST_REPORTS_CTE}
SELECT store_id, dept_id, week_date, report_id, weekly_sales, versions, store_type, store_size
FROM winners LEFT JOIN stores USING (store_id)"""

STREAM_SERIES_STATE_SQL = f"""WITH {OBSERVED_CTE},
series AS (
    SELECT store_id, dept_id, max(week_date) AS last_date, list(weekly_sales ORDER BY week_date) AS amounts
    FROM observed GROUP BY ALL)
SELECT store_id, dept_id, len(amounts) AS observations, last_date + 7 AS next_date,
    amounts[-1] AS lag_1, amounts[-52] AS lag_52,
    list_avg(amounts[-4:]) AS roll_mean_4, coalesce(list_stddev_samp(amounts[-4:]), 0) AS roll_std_4,
    list_reduce(amounts, lambda ema, amount: ema + 2 / 5 * (amount - ema)) AS ema_4,
    list_reduce(amounts, lambda ema, amount: ema + 2 / 13 * (amount - ema)) AS ema_12
FROM series"""

STREAM_WEEKLY_FORECAST_ERRORS_SQL = f"""WITH {OBSERVED_CTE}, {LATEST_REPORTS_CTE},
errors AS (
    SELECT w.week_date, w.weekly_sales AS actual, w.weekly_sales - o.weekly_sales AS error
    FROM winners w JOIN observed o
        ON w.store_id = o.store_id AND w.dept_id = o.dept_id AND w.week_date = o.week_date + 364
    WHERE w.weekly_sales IS NOT NULL)
SELECT week_date, count(*) AS n, count(*) FILTER (actual = 0) AS zero_actuals, avg(abs(error)) AS mae,
    sqrt(avg(error ** 2)) AS rmse, 100 * avg(abs(error / nullif(actual, 0))) AS mape
FROM errors GROUP BY week_date"""

STREAM_USER_PROFILES_SQL = f"""WITH {build_clean_ratings_cte()}
SELECT user_id, count(*) AS watched, count(*) FILTER (rating >= 4) AS relevant, sqrt(sum(rating ** 2)) AS norm
FROM kept GROUP BY user_id"""

STREAM_EXAM_REGRESSION_SQL = f"""WITH {COMPLETE_RESULTS_CTE},
line AS (
    SELECT regr_intercept(exam_scores, study_hours) AS a, regr_slope(exam_scores, study_hours) AS b
    FROM complete HAVING count(DISTINCT study_hours) >= 2)
SELECT count(*) AS n, (SELECT count(*) FROM exam_results) - count(*) AS skipped, any_value(a) AS intercept,
    any_value(b) AS slope, sqrt(avg((exam_scores - a - b * study_hours) ** 2)) AS rmse,
    1 - rmse ** 2 / if(min(exam_scores) = max(exam_scores), 1, var_pop(exam_scores)) AS r2
FROM complete LEFT JOIN line ON true"""
