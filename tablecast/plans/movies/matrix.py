"""Build the user-item matrix from movie ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tablecast.operators.ratings import (
    find_duplicate_ratings,
    build_dense_matrix,
    build_indexed_matrix,
    deduplicate_ratings,
)
from tablecast.runtime import materialize
from tablecast.sources.catalog import MOVIE_RATINGS

PIVOT_MOVIES = 20


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read raw ratings, defaulting ``rated_at`` to the Unix epoch if the column is missing."""
    ratings = MOVIE_RATINGS.read(spark, path)
    if "rated_at" in ratings.columns:
        return ratings
    return ratings.selectExpr("*", "TIMESTAMP_NTZ '1970-01-01' AS rated_at")


def load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated ratings, materialized for reuse across downstream passes."""
    return materialize(deduplicate_ratings(MOVIE_RATINGS.load(spark, data_dir)))


def rating_pair_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-movie pairs rated more than once, along with the rating retained by deduplication."""
    return find_duplicate_ratings(MOVIE_RATINGS.load(spark, data_dir))


def user_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the rating matrix with contiguous row and column indices."""
    return build_indexed_matrix(MOVIE_RATINGS.load(spark, data_dir))


def popular_movie_matrix(
    spark: SparkSession, data_dir: str, top_n: int = PIVOT_MOVIES
) -> DataFrame:
    """Pivot each user's ratings of the ``top_n`` most-rated movies into columns ``movie_<rank>``, with 0 if unrated."""
    ratings = load_clean_ratings(spark, data_dir)
    top_movies = (
        ratings.groupBy("movie_id")
        .count()
        .orderBy(desc("count"), "movie_id")
        .limit(top_n)
        .collect()
    )
    movie_id_by_rank = dict(enumerate((row.movie_id for row in top_movies), start=1))
    return build_dense_matrix(
        ratings,
        {f"movie_{rank}": movie_id_by_rank.get(rank) for rank in range(1, top_n + 1)},
    )
