"""Nearest-neighbor search over users by rating similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tablecast.functions.numeric import round_for_ranking
from tablecast.operators.ratings import RATING_KEY, deduplicate_ratings
from tablecast.operators.similarity import (
    NUM_NEIGHBORS,
    SimilaritySearch,
    UserVectors,
    rank_neighbors,
)
from tablecast.operators.skew import attach
from tablecast.plans.movies.matrix import load_clean_ratings, read_ratings
from tablecast.runtime import materialize, materialize_lookup, new_temp_dir
from tablecast.sources.catalog import MOVIE_RATINGS
from tablecast.sources.store import DELETED, StoredTable

SIMILARITY_THRESHOLD = 0.5
# The approximate search may miss a user whose similarity is at most (1 + slack) times that of the last neighbor returned.
SIMILARITY_SLACK = 0.25
REFRESH_HOURS = 168

_RANK_KEY = ["user_id", "rank"]


class NeighborIndex:
    """A stored table of each user's nearest neighbors, with the deduplicated ratings it was built from."""

    def __init__(self, spark: SparkSession, output: str):
        self.neighbors = StoredTable(spark, f"{output}/neighbors", _RANK_KEY)
        self.ratings = StoredTable(spark, f"{output}/ratings", RATING_KEY)

    def build(self, ratings: DataFrame) -> None:
        """Compute and store both tables from raw ratings."""
        clean_ratings = materialize(deduplicate_ratings(ratings))
        self.neighbors.replace(SimilaritySearch.among(clean_ratings).top_neighbors())
        self.ratings.replace(clean_ratings)

    def refresh(self, new_ratings: DataFrame) -> DataFrame:
        """Merge raw ratings into the index and return the (user, rank) entries whose neighbor changed.

        The ratings are written last, so an interrupted run can safely be retried.
        """
        stored = self.ratings.read()
        matched = stored.join(
            new_ratings.select(*RATING_KEY).distinct(), list(RATING_KEY), "left_semi"
        )
        rating_updates = materialize_lookup(
            deduplicate_ratings(matched.unionByName(new_ratings)).subtract(matched)
        )
        clean_ratings = materialize(
            stored.join(rating_updates, list(RATING_KEY), "left_anti").unionByName(
                rating_updates
            )
        )

        old = self.neighbors.read()
        new = _update_neighbor_lists(
            old, clean_ratings, rating_updates.select("user_id").distinct()
        )
        entry = struct("neighbor_id", "shared_movies", "similarity")
        joined = old.select(*_RANK_KEY, entry.alias("old")).join(
            new.select(*_RANK_KEY, entry.alias("new")), _RANK_KEY, "full"
        )
        changes = materialize(joined.filter("NOT old <=> new"))
        self.neighbors.upsert(
            changes.selectExpr(*_RANK_KEY, "new.*", f"new IS NULL AS {DELETED}")
        )
        self.ratings.upsert(rating_updates)
        return changes.filter("NOT old.neighbor_id <=> new.neighbor_id").selectExpr(
            *_RANK_KEY,
            "old.neighbor_id AS old_neighbor_id",
            "new.neighbor_id AS new_neighbor_id",
            "new.similarity AS new_similarity",
        )


def _update_neighbor_lists(
    old_neighbors: DataFrame, clean_ratings: DataFrame, changed_users: DataFrame
) -> DataFrame:
    """Return all neighbor lists, incrementally updated for new ratings from ``changed_users``.

    Only similarities that involve a changed user can differ. For all other users, their unchanged neighbors are merged
    with the most similar changed users. An unchanged user who was not listed ranks below the previous last neighbor, so
    a merged list needs a full search only if it no longer fills up to that cutoff.
    """
    vectors = UserVectors.of(clean_ratings)
    existing = old_neighbors.join(changed_users, "user_id", "left_anti")
    candidates = SimilaritySearch(
        vectors.without(changed_users), vectors.only(changed_users)
    ).top_neighbors()
    unaffected = attach(
        existing, changed_users.toDF("neighbor_id"), ["neighbor_id"], "left_anti"
    )
    merged = materialize(rank_neighbors(unaffected.unionByName(candidates)))

    sort_key = struct(round_for_ranking("similarity"), -col("neighbor_id"))
    old_cutoffs, new_cutoffs = (
        neighbors.filter(col("rank") == NUM_NEIGHBORS).select(
            "user_id", sort_key.alias(name)
        )
        for neighbors, name in ((existing, "before"), (merged, "after"))
    )
    below_cutoff = (
        old_cutoffs.join(new_cutoffs, "user_id", "left")
        .filter("after IS NULL OR after < before")
        .select("user_id")
    )
    users_to_recompute = materialize_lookup(changed_users.union(below_cutoff))
    recomputed = SimilaritySearch(
        vectors.only(users_to_recompute), vectors
    ).top_neighbors()
    return merged.join(users_to_recompute, "user_id", "left_anti").unionByName(
        recomputed
    )


def run_neighbor_refresh(
    spark: SparkSession, ratings_path: str, output: str
) -> DataFrame:
    """Add ratings to the index under ``output``, creating it if needed, and return the changed entries."""
    index = NeighborIndex(spark, output)
    ratings = read_ratings(spark, ratings_path)
    if not index.ratings.exists():
        index.build(ratings.limit(0))
    return index.refresh(ratings)


def user_top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten nearest neighbors by exact cosine similarity."""
    return SimilaritySearch.among(load_clean_ratings(spark, data_dir)).top_neighbors()


def user_top_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate top-ten neighbors, pruning raters of popular movies who could only slightly improve a list."""
    search = SimilaritySearch.among(load_clean_ratings(spark, data_dir))
    return search.top_neighbors(slack=SIMILARITY_SLACK).drop("shared_movies")


def similar_user_pairs(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all user pairs whose cosine similarity is at least ``threshold``."""
    search = SimilaritySearch.among(load_clean_ratings(spark, data_dir))
    return search.pairs_from(threshold).withColumnRenamed("neighbor_id", "other_id")


def user_neighbors_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of a stored neighbor table that change when the latest week of ratings is applied."""
    ratings = MOVIE_RATINGS.load(spark, data_dir)
    cutoff = ratings.selectExpr(
        f"string(max(rated_at) - INTERVAL {REFRESH_HOURS} HOURS)"
    ).first()[0]
    is_recent = col("rated_at") > lit(cutoff).cast("timestamp_ntz")
    index = NeighborIndex(spark, new_temp_dir(spark, "neighbors"))
    index.build(ratings.filter(~is_recent))
    return index.refresh(ratings.filter(is_recent))
