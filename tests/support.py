"""Test helpers for writing input tables and comparing results."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tablecast.sources import catalog
from tablecast.sources.readers import Table
from tablecast.sources.store import StoredTable

TABLES = {
    table.name: table for table in vars(catalog).values() if isinstance(table, Table)
}
FIRST_FRIDAY = date(2021, 1, 1)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def friday(week: int, days: int = 0) -> date:
    """Return the Friday of the zero-based ``week``, optionally offset by ``days``."""
    return FIRST_FRIDAY + timedelta(weeks=week, days=days)


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLES[name].columns.items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each input table to ``<data_dir>/<name>.parquet`` and return the directory path."""
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def query_duckdb_arrow(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLES.values():
            if Path(table.path_in(data_dir)).exists():
                connection.sql(
                    f"CREATE VIEW {table.name} AS FROM '{table.path_in(data_dir)}'"
                )
        return connection.sql(query).to_arrow_table()


def query_duckdb_pandas(data_dir: str, query: str) -> pd.DataFrame:
    return query_duckdb_arrow(data_dir, query).to_pandas()


def read_published(
    spark: SparkSession, output_dir: Path | str, name: str
) -> pd.DataFrame:
    """Read the current contents of a job's output table into a pandas DataFrame."""
    return StoredTable(spark, f"{output_dir}/{name}").read().toArrow().to_pandas()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring order and float rounding. Null and NaN are distinct."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert len(actual) == len(expected)
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in fields])
        for table in (actual, expected)
    )
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-7, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    assert_same_table(df.toArrow(), query_duckdb_arrow(data_dir, query))


def reference_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as 0.5."""
    differences = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return float((np.sign(differences).mean() + 1) / 2)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
