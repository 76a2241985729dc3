"""DuckDB reference SQL for the exam queries with exact results. Expects a view named after the input table."""

COMPLETE_RESULTS_CTE = "complete AS (SELECT * FROM exam_results WHERE isfinite(study_hours) AND exam_scores IS NOT NULL)"

EXAM_LEAST_SQUARES_SQL = f"""WITH {COMPLETE_RESULTS_CTE},
points AS (SELECT study_hours AS x, study_hours ** 2 AS z, exam_scores AS y FROM complete),
moments AS (
    SELECT count(DISTINCT x) AS hours, avg(x) AS mx, avg(z) AS mz, avg(y) AS my, var_pop(x) AS xx, var_pop(z) AS zz,
        covar_pop(x, z) AS xz, covar_pop(x, y) AS xy, covar_pop(z, y) AS zy
    FROM points),
fits AS (
    SELECT 'linear' AS model, xy / xx AS b, 0::DOUBLE AS c, my - b * mx AS a FROM moments WHERE hours >= 2
    UNION ALL
    SELECT 'quadratic', (xy * zz - zy * xz) / (xx * zz - xz ** 2) AS b, (zy * xx - xy * xz) / (xx * zz - xz ** 2) AS c,
        my - b * mx - c * mz
    FROM moments WHERE hours >= 3),
errors AS (SELECT *, y - a - b * x - c * z AS error FROM fits, points)
SELECT model, count(*) AS n, a AS intercept, b AS coef_hours, c AS coef_hours_sq, avg(abs(error)) AS mae,
    avg(error ** 2) AS mse, sqrt(mse) AS rmse, if(min(y) = max(y), 1, 1 - mse / var_pop(y)) AS r2
FROM errors GROUP BY model, a, b, c"""

EXAM_POLYNOMIAL_FEATURES_SQL = f"""WITH {COMPLETE_RESULTS_CTE}
SELECT result_id, 1::DOUBLE AS bias, study_hours AS hours, study_hours ** 2 AS hours_sq, exam_scores FROM complete"""

EXAM_SCORE_SCATTER_SQL = f"""WITH {COMPLETE_RESULTS_CTE}
SELECT floor(study_hours * 2) / 2 AS hours_from, exam_scores, count(*) AS results FROM complete GROUP BY ALL"""
