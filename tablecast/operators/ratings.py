"""The rating matrix in sparse form: one row ``(user_id, movie_id, rating, rated_at)`` per non-zero entry."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegerType, LongType

from tablecast.functions.numeric import finite_or_default, is_finite
from tablecast.operators.ordering import latest_per_key, add_row_numbers
from tablecast.operators.skew import attach
from tablecast.runtime import run_concurrently

RATING_KEY = ("user_id", "movie_id")
LIKED_RATING = 4.0
MAX_SCALE_RATINGS = 128
# Deduplication keeps the row with the greatest values in these columns, compared in order.
RATING_PRECEDENCE = ("rated_at", "rating")


def is_valid_rating() -> Column:
    """Return whether a rating is finite and positive; 0 means unrated."""
    return is_finite("rating") & (col("rating") > 0)


def is_liked(threshold: float = LIKED_RATING) -> Column:
    """Return whether a rating meets the relevance threshold."""
    return col("rating") >= threshold


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, breaking timestamp ties by the highest rating."""
    return latest_per_key(
        ratings.filter(is_valid_rating()), RATING_KEY, RATING_PRECEDENCE
    )


def user_profiles(kept: DataFrame) -> DataFrame:
    """Compute each user's ``watched`` and ``relevant`` movie counts and the L2 ``norm`` of their rating vector."""
    return kept.groupBy("user_id").agg(
        count("*").alias("watched"),
        count_if(is_liked()).alias("relevant"),
        expr("sqrt(sum(rating * rating)) AS norm"),
    )


def infer_rating_scale(kept: DataFrame) -> tuple[float, ...]:
    """Return the sorted distinct ratings, or an empty tuple if there are more than :data:`MAX_SCALE_RATINGS`."""
    values = sorted(
        row.rating
        for row in kept.select("rating")
        .distinct()
        .limit(MAX_SCALE_RATINGS + 1)
        .collect()
    )
    return tuple(map(float, values)) if len(values) <= MAX_SCALE_RATINGS else ()


def rating_scale_index(scale: tuple[float, ...]) -> Column:
    """Return the zero-based index of each rating in a scale from :func:`infer_rating_scale`."""
    return (array_position(lit(list(scale)), col("rating").cast("double")) - 1).cast(
        "tinyint"
    )


@dataclass(frozen=True)
class CompactRatingCodec:
    """A lossless codec that stores ratings on a scale in one byte, and movie ids in four bytes when they fit."""

    scale: tuple[float, ...]
    id_type: DataType
    narrow_id_type: DataType

    @classmethod
    def fit(cls, kept: DataFrame) -> Self:
        id_type = kept.schema["movie_id"].dataType
        can_downcast = (
            id_type == LongType()
            and kept.filter(~col("movie_id").between(-(2**31), 2**31 - 1)).count() == 0
        )
        return cls(
            infer_rating_scale(kept),
            id_type,
            IntegerType() if can_downcast else id_type,
        )

    def encode(self, df: DataFrame) -> DataFrame:
        rating = rating_scale_index(self.scale) if self.scale else col("rating")
        return df.withColumns(
            {"movie_id": col("movie_id").cast(self.narrow_id_type), "rating": rating}
        )

    def decode(self, df: DataFrame) -> DataFrame:
        rating = lit(list(self.scale))[col("rating")] if self.scale else col("rating")
        return df.withColumns(
            {"movie_id": col("movie_id").cast(self.id_type), "rating": rating}
        )


def find_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return the user-movie keys with multiple raw rows, with their rating range and the rating that is kept."""
    counts_by_rating = ratings.groupBy(
        *RATING_KEY, finite_or_default("rating").alias("rating")
    ).agg(count("*").alias("copies"), F.max("rated_at").alias("rated_at"))
    key_stats = counts_by_rating.groupBy(*RATING_KEY).agg(
        F.sum("copies").alias("copies"),
        count("rating").alias("distinct_ratings"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.max(when(is_valid_rating(), struct(*RATING_PRECEDENCE)))["rating"].alias(
            "kept_rating"
        ),
    )
    return key_stats.filter("copies > 1")


def build_indexed_matrix(ratings: DataFrame) -> DataFrame:
    """Return deduplicated ratings with ``row_no`` and ``column_no`` indices assigned over all ids in the raw table."""
    users = ratings.groupBy("user_id").agg(
        count_distinct(when(is_valid_rating(), col("movie_id"))).alias("watched")
    )
    user_index, movie_index = run_concurrently(
        ratings.sparkSession,
        lambda: add_row_numbers(users, ["user_id"], "row_no"),
        lambda: add_row_numbers(
            ratings.select("movie_id").distinct(), ["movie_id"], "column_no"
        ),
    )
    indexed = attach(
        deduplicate_ratings(ratings), user_index, ["user_id"], "inner", source=ratings
    )
    indexed = attach(indexed, movie_index, ["movie_id"], "inner", source=ratings)
    return indexed.select(*RATING_KEY, "row_no", "column_no", "rating", "watched")


def build_dense_matrix(
    kept: DataFrame, movie_columns: dict[str, int | None]
) -> DataFrame:
    """Pivot ratings to one row per user and one column per ``column: movie_id`` entry, with 0 for unrated movies."""
    rating_columns = (
        F.max(when(col("movie_id") == movie_id, col("rating")).otherwise(0.0)).alias(
            name
        )
        for name, movie_id in movie_columns.items()
    )
    return kept.groupBy("user_id").agg(*rating_columns)
