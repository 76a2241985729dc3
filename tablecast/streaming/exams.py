"""Streaming least-squares regression over exam results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tablecast.plans.exams.regression import HOURS, SCORE, is_complete
from tablecast.runtime import new_temp_dir
from tablecast.sources.catalog import EXAM_RESULTS
from tablecast.sources.store import StoredTable
from tablecast.streaming.runner import run_foreach_batch, replay


def follow_exam_line(results: DataFrame, output: str) -> DataFrame:
    """Maintain the ``line`` table, the fit over all results so far. The state is one row of means and co-moments."""
    table = StoredTable(results.sparkSession, f"{output}/line")
    pairs = results.select(
        [when(is_complete(), col(name)) for name in (HOURS, SCORE)]
    ).toDF("x", "y")
    moments = pairs.selectExpr(
        "count(x) AS n",
        "count(*) - count(x) AS skipped",
        "avg(x) AS mean_x",
        "avg(y) AS mean_y",
        "IF(min(y) < max(y), var_pop(y), 0) AS variance",
        "covar_pop(x, y) AS covariance",
        "IF(min(x) < max(x), try_divide(covar_pop(x, y), var_pop(x)), NULL) AS slope",
    )
    regression = moments.withColumn(
        "mse", expr("abs(variance - slope * covariance)")
    ).selectExpr(
        "n",
        "skipped",
        "mean_y - slope * mean_x AS intercept",
        "slope",
        "sqrt(mse) AS rmse",
        "1 - mse / IF(variance > 0, variance, 1) AS r2",
    )
    run_foreach_batch(regression, output, "complete", table.replace)
    return table.read()


def stream_exam_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all exam results and return the least-squares regression of score on study hours."""
    return follow_exam_line(
        replay(spark, EXAM_RESULTS, data_dir), new_temp_dir(spark, "exam-line")
    )
