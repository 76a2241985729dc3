"""Column roles and table profiles. Roles come from the schema alone and cost no job."""

import re
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, posexplode
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from tablecast.functions.sqltext import quoted

# The headers, case included, under which exports carry a row id.
ID_COLUMNS = ("Loan_ID", "loan_id", "id")
# The names that CSV readers give to a column with a blank header, typically a saved row index.
_UNNAMED = re.compile(r"Unnamed.*|_c\d+")


class FeatureColumns(NamedTuple):
    """The columns that a model learns from, by how they are prepared."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]


def is_unnamed(name: str) -> bool:
    """Whether a column had a blank header."""
    return bool(_UNNAMED.fullmatch(name))


def infer_feature_columns(
    rows: DataFrame, exclude: Collection[str] = ()
) -> FeatureColumns:
    """Sort columns into numeric and categorical, leaving out ids, unnamed index columns and ``exclude``."""
    fields = [
        field
        for field in rows.schema
        if field.name not in exclude
        and field.name not in ID_COLUMNS
        and not is_unnamed(field.name)
    ]
    return FeatureColumns(
        numeric=tuple(
            field.name for field in fields if _infer_role(field) == "numeric"
        ),
        categorical=tuple(
            field.name for field in fields if _infer_role(field) == "categorical"
        ),
    )


def _infer_role(field: StructField) -> str:
    return "numeric" if isinstance(field.dataType, NumericType) else "categorical"


def table_shape(rows: DataFrame, table_name: str) -> DataFrame:
    """One row with the table's name and its numbers of rows and columns."""
    return rows.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("table_rows"),
        lit(len(rows.columns)).alias("table_columns"),
    )


def profile_columns(rows: DataFrame, table_name: str) -> DataFrame:
    """One row per column with its position, type, role and number of nulls and NaN, from a single scan."""
    fields = rows.schema.fields
    counts = rows.selectExpr(
        "count(*) AS table_rows",
        f"array({', '.join(map(_count_missing, fields))}) AS missing",
    )
    position = col("position")
    return counts.select(
        "table_rows", posexplode("missing").alias("position", "missing_values")
    ).select(
        lit(table_name).alias("table_name"),
        lit(rows.columns)[position].alias("column_name"),
        position,
        lit([field.dataType.simpleString().removesuffix("_ntz") for field in fields])[
            position
        ].alias("data_type"),
        lit([_infer_role(field) for field in fields])[position].alias("role"),
        "table_rows",
        lit(len(fields)).alias("table_columns"),
        "missing_values",
        expr("table_rows - missing_values AS present_values"),
    )


def _count_missing(field: StructField) -> str:
    column = quoted(field.name)
    can_be_nan = isinstance(field.dataType, (DoubleType, FloatType))
    return (
        f"count_if({column} IS NULL OR isnan({column}))"
        if can_be_nan
        else f"count_if({column} IS NULL)"
    )
