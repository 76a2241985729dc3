"""User-based collaborative filtering on a table of neighbors, and its offline evaluation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    struct,
)

from tablecast.functions.numeric import round_for_ranking, ratio_or_zero
from tablecast.operators.ordering import RANGE_COLUMN, OrderedGroups, top_per_group
from tablecast.operators.ratings import (
    RATING_KEY,
    LIKED_RATING,
    CompactRatingCodec,
    is_liked,
)
from tablecast.operators.skew import attach, find_hot_keys, spread_by
from tablecast.runtime import materialize, materialize_lookup

NUM_RECOMMENDATIONS = 10
HOLDOUT_DIVISOR = 5
MAX_REPLICATED_RATINGS = 5000
NUM_FAVORITES = 1000
LIST_RATINGS = 4096
# Approximate memory, in plain rows, of the neighbor votes a user receives per rating of their own.
_VOTE_ROWS = 3


def score_movies(
    neighbors: DataFrame, kept: DataFrame, own: DataFrame | None = None
) -> DataFrame:
    """Return ``(user_id, movie_id, score, raters, watched)`` for every movie rated by one of a user's neighbors.

    The score is the similarity-weighted mean over all the user's neighbors, with 0 for those who did not rate the
    movie. When scoring a subset of users, pass ``own`` to limit the ratings used to compute ``watched``.
    """
    codec = CompactRatingCodec.fit(kept)
    rating_lists = materialize(_collect_rating_lists(codec.encode(kept)))
    if own is None:
        return _aggregate_votes(
            _join_neighbor_ratings(_compute_neighbor_weights(neighbors), rating_lists),
            rating_lists,
            kept.count(),
            codec,
        )
    return _aggregate_votes(
        _join_neighbor_ratings(_compute_neighbor_weights(neighbors), rating_lists),
        _collect_rating_lists(codec.encode(own)),
        own.count(),
        codec,
    )


def _compute_neighbor_weights(neighbors: DataFrame) -> DataFrame:
    weight_expr = "similarity / sum(similarity) OVER (PARTITION BY user_id) AS share"
    return neighbors.selectExpr("user_id", "neighbor_id", weight_expr)


def _as_neighbor_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.selectExpr("user_id AS neighbor_id", "movie_id", "rating")


def _collect_rating_lists(ratings: DataFrame) -> DataFrame:
    """Collect ratings into ``(user_id, movies, ratings)`` rows of up to :data:`LIST_RATINGS` ratings each."""
    chunk_expr = f"(row_number() OVER (PARTITION BY user_id ORDER BY movie_id) - 1) DIV {LIST_RATINGS} AS part"
    chunks = (
        spread_by(ratings.select(*RATING_KEY, "rating"), ["user_id"])
        .selectExpr("*", chunk_expr)
        .groupBy("user_id", "part")
    )
    rating_lists = chunks.agg(collect_list(struct("movie_id", "rating")).alias("cells"))
    return rating_lists.selectExpr(
        "user_id", "cells.movie_id AS movies", "cells.rating AS ratings"
    )


def _join_neighbor_ratings(weights: DataFrame, rating_lists: DataFrame) -> DataFrame:
    return weights.join(
        rating_lists.withColumnRenamed("user_id", "neighbor_id"), "neighbor_id"
    ).drop("neighbor_id")


def _aggregate_votes(
    votes: DataFrame, own: DataFrame, own_rating_count: int, form: CompactRatingCodec
) -> DataFrame:
    """Sum the votes per user and movie. The user's own lists are unioned with a null ``share`` to avoid an anti-join.

    Few votes have the same key, so they are shuffled by user as whole lists. The ranking reuses that partitioning.
    """
    rating_lists = spread_by(
        votes.unionByName(own, allowMissingColumns=True),
        ["user_id"],
        _VOTE_ROWS * own_rating_count,
    )
    exploded = rating_lists.selectExpr(
        "user_id", "share", "inline(arrays_zip(movies, ratings)) AS (movie_id, rating)"
    )
    grouped_votes = (
        form.decode(exploded)
        .selectExpr(*RATING_KEY, "share * rating AS vote")
        .groupBy(*RATING_KEY)
    )
    agg_exprs = (
        "sum(vote) AS score",
        "int(count(vote)) AS raters",
        "bool_or(vote IS NULL) AS watched",
    )
    return grouped_votes.agg(*map(expr, agg_exprs)).filter("raters > 0")


def recommend_movies(
    neighbors: DataFrame,
    kept: DataFrame,
    length: int = NUM_RECOMMENDATIONS,
    max_copied_ratings: int = MAX_REPLICATED_RATINGS,
    favorites: int = NUM_FAVORITES,
) -> DataFrame:
    """Return :func:`top_unseen` of :func:`score_movies` without replicating large rating histories to many users.

    Consider a user's neighbor with the most ratings. A movie that only this neighbor rated ranks by that rating alone,
    so it can be recommended only if it is among the neighbor's top ``favorites`` movies. Those are added as
    candidates, and the neighbor's votes are then joined to all candidates.
    """
    rating_counts = kept.groupBy("user_id").agg(F.count("*").alias("watched"))
    heavy_users = materialize_lookup(
        rating_counts.filter(f"watched > {favorites - length}")
    )
    oversized_users = heavy_users.filter(f"watched > {max_copied_ratings}")
    if oversized_users.isEmpty():
        return top_unseen(score_movies(neighbors, kept), length)

    weights = materialize(_compute_neighbor_weights(neighbors))
    # Heavy users may have watched too many of the favorites, so they are scored on all ratings of all neighbors.
    deferrable = weights.join(heavy_users, "user_id", "left_anti").join(
        oversized_users.toDF("neighbor_id", "watched"), "neighbor_id"
    )
    deferred = top_per_group(
        deferrable, ["user_id"], [desc("watched"), "neighbor_id"], 1
    ).select(weights.columns)
    rating_order = [desc("rating"), "movie_id"]
    favorite_ratings = top_per_group(
        kept.join(oversized_users, "user_id", "left_semi"),
        ["user_id"],
        rating_order,
        favorites,
    )
    codec = CompactRatingCodec.fit(kept)
    rating_lists = materialize(_collect_rating_lists(codec.encode(kept)))
    votes = _join_neighbor_ratings(
        weights.join(deferred, ["user_id", "neighbor_id"], "left_anti"), rating_lists
    )
    candidates = _join_neighbor_ratings(
        deferred.withColumn("share", lit(0.0)),
        _collect_rating_lists(codec.encode(favorite_ratings)),
    )
    scores = _aggregate_votes(
        votes.unionByName(candidates), rating_lists, kept.count(), codec
    )
    joined = scores.join(deferred, "user_id", "left").join(
        _as_neighbor_ratings(kept), ["neighbor_id", "movie_id"], "left"
    )
    return top_unseen(
        joined.withColumn("score", expr("score + coalesce(share * rating, 0)")), length
    )


def top_unseen(scores: DataFrame, length: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return ``(user_id, movie_id, rank, score)`` for each user's top unwatched movies; ties go to the smaller id."""
    ranked = top_per_group(
        scores.filter("NOT watched"),
        ["user_id"],
        [round_for_ranking("score").desc(), "movie_id"],
        length,
    )
    return ranked.select(*RATING_KEY, "rank", "score")


def with_titles(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Add titles. Movies missing from the catalog are dropped, leaving gaps in the ranks."""
    return recommendations.join(movies, "movie_id").select(
        *recommendations.columns, "title"
    )


def with_crowd_prediction(
    kept: DataFrame, threshold: float = LIKED_RATING
) -> DataFrame:
    """Add ``predicted``: whether the movie's leave-one-out mean rating meets the threshold."""
    totals = kept.groupBy("movie_id").agg(
        F.sum("rating").alias("_total"), F.count("*").alias("_raters")
    )
    leave_one_out_mean = round_for_ranking(
        expr("try_divide(_total - rating, _raters - 1)")
    )
    predicted = coalesce(leave_one_out_mean >= threshold, lit(False))
    return attach(kept, totals, ["movie_id"], "inner").select(
        *kept.columns, predicted.alias("predicted")
    )


def precision_of_first(
    predictions: DataFrame,
    order: list[str],
    count: int = NUM_RECOMMENDATIONS,
    threshold: float = LIKED_RATING,
) -> DataFrame:
    """Compute the precision of ``predicted`` over each user's first ``count`` ratings, with liked movies as positives."""
    return (
        top_per_group(predictions, ["user_id"], order, count)
        .groupBy("user_id")
        .agg(
            F.count("*").cast("int").alias("considered"),
            count_if("predicted").cast("int").alias("predicted_positive"),
            count_if(col("predicted") & is_liked(threshold))
            .cast("int")
            .alias("true_positive"),
        )
        .withColumn("precision", ratio_or_zero("true_positive", "predicted_positive"))
    )


def hold_out_latest(kept: DataFrame, divisor: int = HOLDOUT_DIVISOR) -> DataFrame:
    """Add ``is_held_out``, true for the latest ``n div divisor`` of each user's n ratings. Handles skewed users."""
    ratings = kept.filter("user_id IS NOT NULL")
    time_order = struct("rated_at", "movie_id")
    is_hot = find_hot_keys(ratings, ["user_id"])
    user_window = Window.partitionBy("user_id").orderBy(time_order)
    full_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position_columns = {
        "place": row_number().over(user_window),
        "place_total": F.count("*").over(full_window),
    }
    numbered = spread_by(
        ratings if is_hot is None else ratings.filter(~is_hot), ["user_id"]
    ).withColumns(position_columns)
    if is_hot is not None:
        # Only users with too many ratings for one task need the extra range-partitioning shuffle.
        groups = OrderedGroups(["user_id"], time_order)
        ranges = groups.cut(ratings.filter(is_hot).withColumn("one", lit(1)))
        numbered = numbered.unionByName(
            groups.with_running_totals(ranges, {"place": "one"}).drop(
                RANGE_COLUMN, "one"
            )
        )
    return numbered.withColumn(
        "is_held_out", expr(f"place > place_total - place_total div {divisor}")
    ).drop(*position_columns)


def holdout_precision(recommendations: DataFrame, held_out: DataFrame) -> DataFrame:
    """Compute recommendation precision for each user with held-out ratings, counting liked movies as hits."""
    joined = held_out.select(*RATING_KEY, "rating").join(
        recommendations.select(*RATING_KEY, "rank"), list(RATING_KEY), "full"
    )
    counts = {
        "held_out": F.count("rating"),
        "relevant": count_if(is_liked()),
        "recommended": F.count("rank"),
        "hits": count_if(is_liked() & col("rank").isNotNull()),
    }
    per_user = joined.groupBy("user_id").agg(
        *(count.cast("int").alias(name) for name, count in counts.items())
    )
    return per_user.filter("held_out > 0").withColumn(
        "precision", ratio_or_zero("hits", "recommended")
    )
