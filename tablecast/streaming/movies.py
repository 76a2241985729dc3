"""User profiles updated incrementally from the ratings stream."""

from pyspark.sql import DataFrame, SparkSession

from tablecast.operators.ratings import (
    RATING_KEY,
    RATING_PRECEDENCE,
    is_valid_rating,
    user_profiles,
)
from tablecast.runtime import new_temp_dir
from tablecast.sources.catalog import MOVIE_RATINGS
from tablecast.sources.store import NUM_BUCKETS, BucketSpec, StoredTable
from tablecast.streaming.rollup import LatestRollup
from tablecast.streaming.runner import replay


def follow_user_profiles(
    ratings: DataFrame, output: str, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Maintain ``ratings``, the latest valid rating per user and movie, and the ``user_profiles`` derived from it."""
    spark = ratings.sparkSession
    return LatestRollup(
        StoredTable(
            spark, f"{output}/ratings", RATING_KEY, BucketSpec(["user_id"], buckets)
        ),
        RATING_PRECEDENCE,
        StoredTable(spark, f"{output}/user_profiles", ["user_id"]),
        user_profiles,
    ).follow(ratings.filter(is_valid_rating()), output)


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ratings and return each user's watched count, liked count and rating norm."""
    return follow_user_profiles(
        replay(spark, MOVIE_RATINGS, data_dir), new_temp_dir(spark, "user-profiles")
    )
