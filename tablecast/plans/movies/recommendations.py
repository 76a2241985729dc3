"""Generate and evaluate movie recommendations using user-based collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablecast.errors import UnknownKeyError
from tablecast.operators import recommend
from tablecast.operators.columns import table_shape
from tablecast.operators.ratings import is_valid_rating, deduplicate_ratings
from tablecast.operators.recommend import (
    NUM_RECOMMENDATIONS,
    score_movies,
    top_unseen,
    with_titles,
)
from tablecast.operators.similarity import SimilaritySearch, find_user_neighbors
from tablecast.plans.movies.matrix import load_clean_ratings, read_ratings
from tablecast.plans.movies.neighbors import SIMILARITY_SLACK
from tablecast.runtime import materialize, new_temp_dir
from tablecast.sources.catalog import MOVIE_RATINGS, MOVIES
from tablecast.sources.readers import scan
from tablecast.sources.store import publish_all


def _recommend_to_all(
    clean_ratings: DataFrame, top_k: int = NUM_RECOMMENDATIONS, slack: float = 0.0
) -> DataFrame:
    return recommend.recommend_movies(
        SimilaritySearch.among(clean_ratings).top_neighbors(slack=slack),
        clean_ratings,
        top_k,
    )


def run_recommendations(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output: str,
    top_k: int = NUM_RECOMMENDATIONS,
    slack: float = 0.0,
) -> DataFrame:
    """Publish and return up to ``top_k`` ``recommendations`` per user with titles. Also publish ``input_shapes``."""
    clean_ratings = materialize(deduplicate_ratings(read_ratings(spark, ratings_path)))
    ratings_shape = table_shape(scan(spark, ratings_path), MOVIE_RATINGS.name)
    movies_shape = table_shape(scan(spark, movies_path), MOVIES.name)
    tables = {
        "recommendations": with_titles(
            _recommend_to_all(clean_ratings, top_k, slack),
            MOVIES.read(spark, movies_path),
        ),
        "input_shapes": ratings_shape.union(movies_shape),
    }
    return publish_all(output, tables)["recommendations"]


def recommend_to_user(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    user_id: int | None = None,
    top_k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return up to ``top_k`` recommendations with titles for one user, by default the lowest id with a valid rating."""
    ratings = read_ratings(spark, ratings_path)
    if user_id is None:
        user_id = ratings.filter(is_valid_rating()).agg(F.min("user_id")).first()[0]
    elif ratings.filter(col("user_id") == user_id).isEmpty():
        raise UnknownKeyError(f"User {user_id} has no ratings in {ratings_path}")
    clean_ratings = materialize(deduplicate_ratings(ratings))
    scores = score_movies(
        find_user_neighbors(clean_ratings, user_id),
        clean_ratings,
        own=clean_ratings.filter(col("user_id") == user_id),
    )
    return with_titles(top_unseen(scores, top_k), MOVIES.read(spark, movies_path))


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten unseen movies per user from the ratings of their ten nearest neighbors."""
    output = new_temp_dir(spark, "recommendations")
    return run_recommendations(
        spark, MOVIE_RATINGS.path_in(data_dir), MOVIES.path_in(data_dir), output
    )


def movie_recommendations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten unseen movies per user using approximate nearest neighbors."""
    recommendations = _recommend_to_all(
        load_clean_ratings(spark, data_dir), slack=SIMILARITY_SLACK
    )
    return with_titles(recommendations, MOVIES.load(spark, data_dir))


def recommend_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten unseen movies for the lowest user id with a valid rating."""
    return recommend_to_user(
        spark, MOVIE_RATINGS.path_in(data_dir), MOVIES.path_in(data_dir)
    )


def neighbor_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the movies rated by each user's neighbors and flag those the user has already watched."""
    clean_ratings = load_clean_ratings(spark, data_dir)
    return score_movies(
        SimilaritySearch.among(clean_ratings).top_neighbors(), clean_ratings
    )


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision over each user's first ten ratings, predicting relevance from other users' mean rating."""
    predictions = recommend.with_crowd_prediction(load_clean_ratings(spark, data_dir))
    return recommend.precision_of_first(predictions, ["rated_at", "movie_id"])


def recommender_holdout_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendation precision per user, holding out the latest 20% of their ratings."""
    ratings = materialize(
        recommend.hold_out_latest(load_clean_ratings(spark, data_dir))
    )
    recommendations = _recommend_to_all(ratings.filter("NOT is_held_out"))
    return recommend.holdout_precision(recommendations, ratings.filter("is_held_out"))
