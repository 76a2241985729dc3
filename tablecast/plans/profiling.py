"""Column-level profiling of the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tablecast.operators.columns import profile_columns
from tablecast.runtime import map_concurrently
from tablecast.sources import catalog

PROFILED_TABLES = (
    catalog.SALES_HISTORY,
    catalog.FORECAST_REQUESTS,
    catalog.STORE_FEATURES,
    catalog.STORES,
    catalog.LOAN_APPLICATIONS,
    catalog.MOVIE_RATINGS,
    catalog.MOVIES,
    catalog.EXAM_RESULTS,
)


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types, roles and missing values of the raw inputs, one row per table and column."""
    profiles = map_concurrently(
        spark,
        lambda table: profile_columns(table.load(spark, data_dir), table.name),
        PROFILED_TABLES,
    )
    return reduce(DataFrame.union, profiles)


_MISSING_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS table_rows,
        count(*) FILTER ({column} IS NULL OR isnan({column if data_type == "DOUBLE" else 0})) AS missing_values
        FROM {table.name}"""
    for table in PROFILED_TABLES
    for column, data_type in table.columns.items()
)

INPUT_COLUMN_PROFILE_SQL = f"""
SELECT table_name, column_name, (ordinal_position - 1)::INT AS position,
    CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
    if(data_type IN ('BIGINT', 'INTEGER', 'DOUBLE'), 'numeric', 'categorical') AS role,
    table_rows, (count(*) OVER (PARTITION BY table_name))::INT AS table_columns,
    missing_values, table_rows - missing_values AS present_values
FROM ({_MISSING_VALUES_SQL}) JOIN information_schema.columns USING (table_name, column_name)
"""
