"""Read CSV (with a header row) or Parquet into a declared schema."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, lit, make_dt_interval, when
from pyspark.sql.types import StringType, StructField, StructType

from tablecast.errors import MissingColumnError
from tablecast.functions.sqltext import quoted
from tablecast.sources.folders import glob_paths

CSV_DIALECT = {"header": True, "escape": '"'}
# Null markers written by spreadsheets, databases and statistics tools.
NULL_VALUES = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "<NA>",
        "#NA",
        "#N/A",
        "#N/A N/A",
        "NULL",
        "null",
        "None",
    ),
    *("NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)
# Regex for each candidate type in schema inference, narrowest type first.
_INFERRED_TYPES = {
    "BIGINT": r"[+-]?\d+",
    "DOUBLE": r"[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|inf|infinity)",
    "BOOLEAN": "true|false",
}
_CSV_SUFFIX = re.compile(r"\.csv(\.\w+)?/?$", re.IGNORECASE)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    infer_types: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or directory with headers, treating :data:`NULL_VALUES` as null and failing on malformed rows.

    Columns remain strings unless ``schema`` is given or types are inferred, which takes one pass over all rows.
    """
    types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    reader = spark.read.options(multiLine=multi_line, mode="FAILFAST", **CSV_DIALECT)
    names = list(types) or reader.csv(path).columns
    # Spark validates each file's header against the schema, so a blank header must be named "" rather than _cN.
    # Multiple blank headers would produce duplicate column names, so validation is skipped in that case.
    headers = ["" if name == f"_c{index}" else name for index, name in enumerate(names)]
    skip_header_check = headers.count("") > 1
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in (names if skip_header_check else headers)
        ]
    )
    raw_df = reader.csv(path, string_schema, enforceSchema=skip_header_check).toDF(
        *names
    )
    columns = {name: F.col(quoted(name)) for name in raw_df.columns}
    string_df = raw_df.select(
        *(
            when(~col.isin(*NULL_VALUES), col).alias(name)
            for name, col in columns.items()
        )
    )
    types = _infer_types(string_df) if infer_types and not schema else types
    return string_df.withColumns(
        {name: columns[name].cast(data_type) for name, data_type in types.items()}
    )


def _infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits each column's non-null values, omitting columns that remain strings."""

    def infer_column_type(col: Column) -> Column:
        type_checks = {
            data_type: col.isNull()
            | (
                col.rlike(rf"(?i)\A *({pattern}) *\z")
                & col.try_cast(data_type).isNotNull()
            )
            for data_type, pattern in _INFERRED_TYPES.items()
        }
        return coalesce(
            *(
                when(bool_and(check), data_type)
                for data_type, check in type_checks.items()
            )
        )

    inferred_types = (
        df.select(
            *(infer_column_type(F.col(quoted(name))) for name in df.columns)
        ).first()
        or ()
    )
    return {
        name: data_type
        for name, data_type in zip(df.columns, inferred_types)
        if data_type
    }


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file (optionally compressed) or a directory containing CSV files."""
    if path.rstrip("/").endswith(".parquet"):
        return False
    return bool(_CSV_SUFFIX.search(path)) or any(
        glob_paths(spark, path, "*.{csv,CSV}*")
    )


def scan(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read CSV or Parquet without a declared schema. CSV columns remain strings unless ``infer_types`` is set."""
    return (
        read_csv(spark, path, infer_types=infer_types)
        if is_csv(spark, path)
        else spark.read.parquet(path)
    )


def _normalize_header(name: str) -> str:
    return re.sub(r"[\s_]", "", name).lower()


@dataclass(frozen=True)
class Table:
    """Schema definition for an input table.

    Header matching ignores case, whitespace and underscores, so ``Weekly_Sales`` and ``userId`` need no alias.
    Rows with the same ``key`` are duplicates. An ``optional`` column is omitted if it is missing from the input.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def path_in(self, data_dir: str) -> str:
        """Return this table's path in a directory containing one Parquet table per input."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from a directory containing one Parquet table per input."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read only the declared columns from CSV or Parquet. Values that cannot be cast fail the job."""
        return self._declared(scan(spark, path), path)

    def read_all(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the declared columns as in :meth:`read`, followed by any extra columns (with inferred types for CSV)."""
        raw_df = scan(spark, path, infer_types=True)
        matched = self.match(raw_df.columns).values()
        return self._declared(
            raw_df,
            path,
            *(quoted(header) for header in raw_df.columns if header not in matched),
        )

    def _declared(self, raw_df: DataFrame, path: str, *extra_cols: str) -> DataFrame:
        headers = self.match(raw_df.columns)
        missing = [
            name
            for name in self.columns
            if name not in headers and name not in self.optional
        ]
        if missing:
            raise MissingColumnError(
                f"{self.name} at {path} lacks {', '.join(missing)}; it has {raw_df.columns}"
            )
        if raw_df.dtypes == [
            (name, data_type.lower()) for name, data_type in self.columns.items()
        ]:
            return raw_df
        types = dict(raw_df.dtypes)
        cast_cols = (
            _cast_column(header, types[header], self.columns[name]).alias(name)
            for name, header in headers.items()
        )
        return raw_df.select(*cast_cols, *extra_cols)

    def match(self, headers: Sequence[str]) -> dict[str, str]:
        """Map each declared column to its first matching header, omitting unmatched columns."""
        header_by_column = {}
        for name in self.columns:
            accepted_names = {
                _normalize_header(name),
                _normalize_header(self.aliases.get(name, name)),
            }
            matches = [
                header
                for header in headers
                if _normalize_header(header) in accepted_names
            ]
            if matches:
                header_by_column[name] = matches[0]
        return header_by_column

    def without_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key. Partial aggregation runs before the shuffle, so heavily duplicated rows cause no skew."""
        return df.dropDuplicates(list(self.key))


def _cast_column(header: str, source_type: str, target_type: str) -> Column:
    col = F.col(quoted(header))
    if target_type != "TIMESTAMP_NTZ" or source_type.startswith(("timestamp", "date")):
        return col.cast(target_type)
    # Exported timestamps are either ISO 8601 strings or integer Unix epoch seconds.
    since_epoch = make_dt_interval(secs=lit(1)) * col.try_cast("bigint")
    return coalesce(
        lit("1970-01-01").cast(target_type) + since_epoch,
        col.cast("string").cast(target_type),
    )
