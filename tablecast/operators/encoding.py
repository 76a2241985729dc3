"""Integer encoding of categorical features and string targets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    nullif,
    stack,
    struct,
    when,
)

from tablecast.functions.sqltext import quoted
from tablecast.functions.text import encode_binary_label, normalize_label
from tablecast.operators.ordering import add_row_numbers
from tablecast.operators.skew import attach
from tablecast.runtime import materialize_lookup, create_local_dataframe

# The (positive, negative) label pairs that identify a binary target.
TARGET_VOCABULARIES = (
    ("y", "n"),
    ("yes", "no"),
    ("approve", "reject"),
    ("approved", "not approved"),
)
MAX_INLINE_CATEGORIES = 256

_CODES_SCHEMA = "column_name STRING, category STRING, code INT, occurrences BIGINT"


def unpivot_categories(columns: Sequence[str]) -> Column:
    """Return a Spark generator expression that emits one ``(column_name, category)`` row per column."""
    stack_args = (
        expr
        for name in columns
        for expr in (lit(name), col(quoted(name)).cast("string"))
    )
    return stack(lit(len(columns)), *stack_args).alias("column_name", "category")


@dataclass(frozen=True)
class Vocabulary:
    """Zero-based codes for each column's distinct non-null values, compared as exact strings.

    ``codes`` has one row ``(column_name, category, code, occurrences)`` per value. Vocabularies of up to
    :data:`MAX_INLINE_CATEGORIES` values are also stored in ``inline`` and applied as an expression; larger ones are
    indexed and joined on the cluster.
    """

    codes: DataFrame
    widths: Mapping[str, int]
    modes: Mapping[str, str]
    inline: Mapping[str, Sequence[str]] | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        first_seen_by: str | None = None,
    ) -> Self:
        """Assign codes in code point order, or by first appearance when ordered by the ``first_seen_by`` column."""
        spark = train_df.sparkSession
        if not columns:
            return cls._from_entries(
                create_local_dataframe(spark, [], _CODES_SCHEMA), columns, []
            )
        counts_df = (
            train_df.select(
                (col(first_seen_by) if first_seen_by else lit(0)).alias("seen"),
                unpivot_categories(columns),
            )
            .filter("category IS NOT NULL")
            .groupBy("column_name", "category")
            .agg(F.min("seen").alias("seen"), count("*").alias("occurrences"))
            .select("column_name", "seen", "category", "occurrences")
        )
        sort_cols = ["column_name", "seen", "category"]
        first_rows = (
            counts_df.orderBy(sort_cols).limit(MAX_INLINE_CATEGORIES + 1).collect()
        )
        if len(first_rows) <= MAX_INLINE_CATEGORIES:
            entries = [
                (name, row.category, code, row.occurrences)
                for name in columns
                for code, row in enumerate(
                    row for row in first_rows if row.column_name == name
                )
            ]
            return cls._from_entries(
                create_local_dataframe(spark, entries, _CODES_SCHEMA), columns, entries
            )

        numbered_df = add_row_numbers(counts_df, sort_cols, "number")
        offsets_df = numbered_df.groupBy("column_name").agg(
            F.min("number").alias("start")
        )
        codes_df = numbered_df.join(broadcast(offsets_df), "column_name").selectExpr(
            "column_name", "category", "int(number - start) AS code", "occurrences"
        )
        return cls.from_codes(materialize_lookup(codes_df), columns)

    @classmethod
    def from_codes(cls, codes_df: DataFrame, columns: Sequence[str]) -> Self:
        """Rebuild a vocabulary from its ``codes`` table."""
        first_rows = codes_df.orderBy("code").limit(MAX_INLINE_CATEGORIES + 1).collect()
        if len(first_rows) <= MAX_INLINE_CATEGORIES:
            return cls._from_entries(codes_df, columns, first_rows)
        most_frequent = min_by("category", struct(-col("occurrences"), "code"))
        summary = (
            codes_df.groupBy("column_name").agg(count("*"), most_frequent).collect()
        )
        cardinalities = dict.fromkeys(columns, 0) | {
            name: cardinality for name, cardinality, _ in summary
        }
        return cls(
            codes_df,
            cardinalities,
            {name: mode for name, _, mode in summary},
            inline=None,
        )

    @classmethod
    def _from_entries(
        cls, codes_df: DataFrame, columns: Sequence[str], entries: Sequence[tuple]
    ) -> Self:
        counts_by_column = {name: {} for name in columns}
        for name, category, _, occurrences in entries:
            counts_by_column[name][category] = occurrences
        return cls(
            codes_df,
            widths={name: len(counts) for name, counts in counts_by_column.items()},
            modes={
                name: max(counts, key=counts.get)
                for name, counts in counts_by_column.items()
                if counts
            },
            inline={name: list(counts) for name, counts in counts_by_column.items()},
        )

    def fill_with_modes(self, df: DataFrame) -> DataFrame:
        """Cast the columns to string and impute nulls with the training mode, breaking ties by lowest code."""
        return df.withColumns(
            {
                name: coalesce(
                    col(quoted(name)).cast("string"), lit(self.modes.get(name))
                )
                for name in self.widths
            }
        )

    def encode(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Encode each input column into its mapped output column. Null and unseen values encode to null."""
        if self.inline is not None:
            return df.withColumns(
                {
                    output_col: self._inline_code(name)
                    for name, output_col in output_cols.items()
                }
            )
        encoded_df = df
        for name, output_col in output_cols.items():
            codes_df = self.codes.filter(col("column_name") == name).selectExpr(
                "category AS _category", "code AS _code"
            )
            join_key = col(quoted(name)).cast("string").alias("_category")
            joined_df = attach(
                encoded_df.select("*", join_key),
                codes_df,
                ["_category"],
                source=df.select(join_key),
            )
            encoded_df = joined_df.withColumn(output_col, col("_code")).drop(
                "_category", "_code"
            )
        return encoded_df

    def _inline_code(self, name: str) -> Column:
        categories = lit(self.inline[name]).cast("array<string>")
        return (
            nullif(
                array_position(categories, col(quoted(name)).cast("string")), lit(0)
            ).cast("int")
            - 1
        )


def check_vocabularies(
    df: DataFrame,
    columns: Sequence[str],
    vocabularies: Sequence[tuple[str, str]] = TARGET_VOCABULARIES,
) -> DataFrame:
    """Count the out-of-vocabulary normalised labels, and the rows containing them, per column and vocabulary."""
    label_counts_df = (
        df.select(unpivot_categories(columns))
        .groupBy("column_name", normalize_label("category").alias("label"))
        .agg(count("*").alias("occurrences"))
    )
    placeholders_df = create_local_dataframe(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "column_name STRING, label STRING, occurrences BIGINT",
    )
    is_unmatched = ~array_contains("words", col("label"))
    return (
        label_counts_df.union(placeholders_df)
        .withColumn(
            "words", explode(lit([list(vocabulary) for vocabulary in vocabularies]))
        )
        .groupBy("column_name", array_join("words", "/").alias("vocabulary"))
        .agg(
            count("label").alias("distinct_labels"),
            count_if(is_unmatched).alias("outside_labels"),
            F.sum(when(is_unmatched, col("occurrences")).otherwise(0)).alias(
                "outside_rows"
            ),
        )
        .withColumn("fits", col("outside_labels") == 0)
    )


@dataclass(frozen=True)
class TargetEncoder:
    """Label encoder for string target columns.

    A column whose labels all belong to one known vocabulary is encoded as 1 and 0. Any other column is encoded in
    order of first appearance, and ``fallback.codes`` maps its codes back to labels.
    """

    known: Mapping[str, tuple[str, str]]
    fallback: Vocabulary

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        order: str,
        vocabularies: Sequence[tuple[str, str]] = TARGET_VOCABULARIES,
    ) -> Self:
        normalized_df = df.withColumns(
            {name: normalize_label(name) for name in columns}
        )
        unmatched_exprs = [
            count_if(~col("category").isin(*vocabulary)) for vocabulary in vocabularies
        ]
        unmatched_counts = dict(
            normalized_df.select(unpivot_categories(columns))
            .groupBy("column_name")
            .agg(array(*unmatched_exprs))
            .collect()
        )
        known = {
            name: vocabularies[counts.index(0)]
            for name, counts in unmatched_counts.items()
            if 0 in counts
        }
        return cls(
            known,
            Vocabulary.fit(
                normalized_df,
                [name for name in columns if name not in known],
                first_seen_by=order,
            ),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each target column with its code. Null and blank labels encode to null."""
        normalized_df = df.withColumns(
            {
                name: normalize_label(name)
                for name in (*self.known, *self.fallback.widths)
            }
        )
        encoded_df = normalized_df.withColumns(
            {
                name: encode_binary_label(col(quoted(name)), *self.known[name])
                for name in self.known
            }
        )
        return self.fallback.encode(
            encoded_df, {name: name for name in self.fallback.widths}
        )
