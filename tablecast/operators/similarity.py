"""User-user cosine similarity without materializing a row for every pair of users who rated a movie.

Rating vectors are L2-normalized and sorted by descending movie popularity. Each rating is shuffled to its movie's task
with its *prefix*, the vector up to that movie. The dot product of two prefixes equals the users' similarity at their
least popular shared movie and is lower at any other. Each task therefore emits only a user's top-k candidates that
meet the user's lower bound (``floor``), a similarity that enough candidates are already known to reach.

Raters of popular movies are split into bounded blocks by prefix norm (``reach``). All query users probe the first
block, which tightens the lower bounds. Other blocks are probed only if the product of the prefix norms meets the lower
bound, as in Anastasiu and Karypis, "L2AP" (ICDE 2014). No qualifying pair is pruned.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
)

from tablecast.functions.numeric import RANKING_MARGIN, round_for_ranking
from tablecast.operators.ordering import add_row_numbers, top_per_group
from tablecast.operators.rater_tiles import (
    PAIR_SCHEMA,
    TILE_KEY,
    NeighborCriteria,
    best_pairs,
)
from tablecast.operators.ratings import (
    RATING_KEY,
    rating_scale_index,
    infer_rating_scale,
    user_profiles,
)
from tablecast.operators.skew import attach, get_repartition_args, spread_by
from tablecast.runtime import materialize, materialize_lookup, get_shuffle_partitions

NUM_NEIGHBORS = 10
RATERS_PER_BLOCK = 1024
MAX_TASK_RATINGS = 2048
REACH_BANDS = 256
TOP_RATERS_PER_MOVIE = 4

_QUERY_USERS_PER_RATER = 16
# A rating with its prefix takes about as much memory as this many plain rows.
_PREFIX_ROWS = 2
_PAIR_KEY = ["user_id", "neighbor_id"]
# The "mark" column packs a quantized weight (rounded down) and a user hash: weight * hash buckets + hash.
_WEIGHT_STEPS = 1 << 14
_USER_HASH_BUCKETS = 1 << 16
_USER_HASH_EXPR = f"pmod(hash(user_id), {_USER_HASH_BUCKETS})"


def rank_neighbors(pairs: DataFrame, count: int = NUM_NEIGHBORS) -> DataFrame:
    """Return each user's top pairs as ``(user_id, rank, neighbor_id, shared_movies, similarity)``.

    Ties are broken by the smaller neighbor id.
    """
    ranked = top_per_group(
        pairs,
        ["user_id"],
        [round_for_ranking("similarity").desc(), "neighbor_id"],
        count,
    )
    return ranked.select(
        "user_id", "rank", "neighbor_id", "shared_movies", "similarity"
    )


def find_user_neighbors(
    kept: DataFrame, user_id: int, count: int = NUM_NEIGHBORS
) -> DataFrame:
    """Return one user's nearest neighbors. Each rating joins to at most one of that user's, so the cost is linear."""
    user_ratings = kept.filter(col("user_id") == user_id)
    user_norm = user_ratings.selectExpr("sqrt(sum(rating * rating))").first()[0]
    candidate_ratings = kept.filter(col("user_id") != user_id).withColumnRenamed(
        "user_id", "neighbor_id"
    )
    weights = materialize_lookup(
        user_ratings.select(*RATING_KEY, (col("rating") / user_norm).alias("weight"))
    )
    products = (
        attach(candidate_ratings, weights, ["movie_id"], "inner")
        .groupBy(_PAIR_KEY)
        .agg(
            F.count("*").alias("shared_movies"), expr("sum(weight * rating) AS product")
        )
    )
    pairs = products.join(
        user_profiles(kept).withColumnRenamed("user_id", "neighbor_id"), "neighbor_id"
    )
    return rank_neighbors(pairs.withColumn("similarity", expr("product / norm")), count)


@dataclass(frozen=True)
class UserVectors:
    """L2-normalized rating vectors: one ``weight`` per rating, with the user's rating count (``watched``).

    ``movies`` holds each movie's rater count (``raters``) and first ``entry`` index. ``scale`` lists the distinct
    rating values if there are few; each movie then has one entry per value, so one integer encodes movie and rating.
    """

    weights: DataFrame
    movies: DataFrame
    block_raters: int
    scale: tuple[float, ...]
    rating_count: int

    @classmethod
    def of(cls, kept: DataFrame, block_raters: int = RATERS_PER_BLOCK) -> Self:
        """Build vectors from ``kept``, which must have one positive rating per user and movie.

        The input is read several times, so it should be materialized.
        """
        scale = infer_rating_scale(kept)
        movies = add_row_numbers(
            kept.groupBy("movie_id").agg(F.count("*").alias("raters")),
            ["movie_id"],
            "entry",
        )
        stride = max(1, len(scale))
        entry = (col("entry") * stride).cast(
            "int" if movies.count() * stride < 2**31 else "long"
        )
        with_norms = attach(kept, user_profiles(kept), ["user_id"], "inner")
        weights = materialize(
            with_norms.selectExpr(
                *RATING_KEY, "rating", "watched", "rating / norm AS weight"
            )
        )
        return cls(
            weights,
            movies.withColumn("entry", entry),
            block_raters,
            scale,
            kept.count(),
        )

    def only(self, users: DataFrame) -> Self:
        """Return the vectors whose ``user_id`` is in ``users``."""
        return replace(self, weights=self.weights.join(users, "user_id", "left_semi"))

    def without(self, users: DataFrame) -> Self:
        """Return the vectors whose ``user_id`` is not in ``users``."""
        return replace(self, weights=self.weights.join(users, "user_id", "left_anti"))

    @property
    def arrays(self) -> dict[str, str]:
        """Mapping from each array column that encodes a vector to its source column."""
        return (
            {"entries": "entry"}
            if self.scale
            else {"entries": "entry", "ratings": "rating"}
        )


@dataclass(frozen=True)
class SimilaritySearch:
    """Similarity search of query users (``seekers``) against candidate users (``partners``).

    Both must derive from the same :class:`UserVectors`. Users with more than ``max_task_ratings`` ratings would have
    prefixes too large to shuffle, so their dot products are computed with joins.
    """

    seekers: UserVectors
    partners: UserVectors
    max_task_ratings: int = MAX_TASK_RATINGS

    @classmethod
    def among(cls, kept: DataFrame) -> Self:
        """Create an all-pairs search, where every user is both a query and a candidate."""
        vectors = UserVectors.of(kept)
        return cls(vectors, vectors)

    def top_neighbors(
        self, count: int = NUM_NEIGHBORS, slack: float = 0.0
    ) -> DataFrame:
        """Return each query user's ``count`` nearest neighbors with a shared movie, in :func:`rank_neighbors` format.

        Similarities are always exact. With ``slack`` 0, neighbor selection is exact too. Otherwise fewer blocks of
        popular movies are probed, and a missed user is at most ``1 + slack`` times as similar as the last one returned.
        """
        top_pairs = rank_neighbors(
            self._pairs(NeighborCriteria(count=count), slack), count
        )
        if not slack:
            return top_pairs
        # The block for a pair's least popular shared movie may have been pruned. In that case all their shared movies
        # are popular, so recompute the similarity over popular movies.
        top_pairs = materialize(top_pairs)
        popular_movies = materialize_lookup(
            self.partners.movies.filter(self._is_hit()).select("movie_id")
        )
        queries, candidates = (
            attach(side.weights, popular_movies, ["movie_id"], "left_semi")
            for side in (self.seekers, self.partners)
        )
        products = (
            top_pairs.select(_PAIR_KEY)
            .join(queries, "user_id")
            .join(_as_candidates(candidates), ["neighbor_id", "movie_id"])
        )
        return rank_neighbors(
            self._fullest(
                top_pairs.drop("rank").union(_aggregate_pair_products(products))
            ),
            count,
        )

    def pairs_from(self, threshold: float) -> DataFrame:
        """Return the pairs whose similarity is at least ``threshold``, which must be positive.

        Rows are ``(user_id, neighbor_id, shared_movies, similarity)``, with the smaller id first.
        """
        if threshold <= 0:
            raise ValueError(
                f"The similarity threshold must be positive, not {threshold}"
            )
        pairs = self._pairs(NeighborCriteria(threshold=threshold)).filter(
            "user_id < neighbor_id"
        )
        return pairs.filter(round_for_ranking("similarity") >= threshold)

    def _pairs(self, criteria: NeighborCriteria, slack: float = 0.0) -> DataFrame:
        """Return a superset of the pairs that meet ``criteria``; qualifying pairs have exact similarities."""
        prefixes = self._prefixes(self._users(criteria))
        is_popular = self._is_hit()
        # The dot product of two prefixes cannot exceed either prefix norm.
        queries = prefixes.filter(f"seeks AND reach >= floor - {RANKING_MARGIN}")
        raters = prefixes.filter("hosts").filter(
            col("reach") >= criteria.threshold - RANKING_MARGIN
        )
        blocked_raters = self._in_blocks(raters.filter(is_popular), criteria)
        first_block = {"block": lit(0).cast("long"), "visitors": col("raters")}
        first_raters = raters.filter(~is_popular).unionByName(
            blocked_raters.filter("block = 0").drop("block")
        )
        pairs = self._meet(
            queries.withColumns(first_block),
            first_raters.withColumns(first_block),
            criteria,
        )
        if (
            self.seekers.weights.union(self.partners.weights)
            .filter(col("watched") > self.max_task_ratings)
            .count()
        ):
            pairs = pairs.union(self._prolific_pairs(criteria))
        remaining_raters = blocked_raters.filter("block > 0")
        if remaining_raters.isEmpty():
            return self._fullest(pairs)

        probes = queries.filter(is_popular)
        if criteria.count:
            pairs = materialize(rank_neighbors(self._fullest(pairs), criteria.count))
            lower_bounds = pairs.filter(col("rank") == criteria.count).selectExpr(
                "user_id", "similarity AS last"
            )
            probes = probes.join(lower_bounds, "user_id", "left")
            probes = probes.withColumn(
                "floor", greatest("floor", col("last") * (1 + slack))
            )
        blocks = remaining_raters.groupBy("movie_id", "block").agg(
            F.max("reach").alias("reach")
        )
        blocks = blocks.groupBy("movie_id").agg(
            collect_list(struct("block", "reach")).alias("blocks")
        )
        eligible_blocks = expr(
            f"filter(blocks, other -> reach * other.reach >= floor - {RANKING_MARGIN}).block"
        )
        block_probes = attach(materialize_lookup(probes), blocks, ["movie_id"], "inner")
        block_probes = block_probes.withColumn("block", explode(eligible_blocks)).drop(
            "blocks"
        )
        probe_counts = materialize_lookup(
            block_probes.groupBy("movie_id", "block").agg(
                F.count("*").alias("visitors")
            )
        )
        block_probes, probed_raters = (
            attach(df, probe_counts, ["movie_id", "block"], "inner")
            for df in (block_probes, remaining_raters)
        )
        return self._fullest(
            pairs.drop("rank").union(self._meet(block_probes, probed_raters, criteria))
        )

    def _is_hit(self) -> Column:
        return col("raters") > self.partners.block_raters

    def _movies(self, criteria: NeighborCriteria) -> DataFrame:
        """Build a lookup table of all per-movie attributes, so ratings need only one join.

        Each movie gives a lower bound: its highest-weight raters, who may include the query user, are at least as
        similar as their product on that movie alone. ``assured`` is the smallest of their quantized weights, and
        ``leaders`` holds the packed weight and user hash of the top few.
        """
        if not criteria.count:
            return materialize_lookup(self.partners.movies)
        packed_expr = f"int(weight * {_WEIGHT_STEPS}) * {_USER_HASH_BUCKETS} + {_USER_HASH_EXPR} AS mark"
        packed_weights = self.partners.weights.selectExpr("movie_id", packed_expr)
        top_raters = top_per_group(
            packed_weights, ["movie_id"], [desc("mark")], criteria.count + 1
        )
        movie_bounds = top_raters.groupBy("movie_id").agg(
            expr(
                f"max(mark DIV {_USER_HASH_BUCKETS}) FILTER (WHERE rank > {criteria.count})"
            ).alias("assured"),
            expr(
                f"collect_list(mark) FILTER (WHERE rank <= {TOP_RATERS_PER_MOVIE})"
            ).alias("leaders"),
        )
        return materialize_lookup(
            self.partners.movies.join(movie_bounds, "movie_id", "left")
        )

    def _users(self, criteria: NeighborCriteria) -> DataFrame:
        """Return one row per user, with an initial lower bound (``floor``) and an array of ratings (``cells``).

        ``seeks`` flags query users and ``hosts`` flags candidates. Ratings are shuffled without their norm, which is
        cheaper to recompute than to shuffle.
        """
        is_self_join = self.partners is self.seekers
        scale = self.partners.scale
        ratings, roles = self.seekers.weights, {
            "seeks": lit(True),
            "hosts": lit(is_self_join),
        }
        if not is_self_join:
            candidates = self.partners.weights.selectExpr(
                "*", "false AS seeks", "true AS hosts"
            )
            ratings = ratings.withColumns(roles).unionByName(candidates)
        ratings = ratings.filter(col("watched") <= self.max_task_ratings).drop(
            "watched", "weight"
        )
        ratings = spread_by(
            attach(ratings, self._movies(criteria), ["movie_id"]),
            ["user_id"],
            self.partners.rating_count,
        )
        if is_self_join:
            ratings = ratings.withColumns(roles)
        else:
            ratings = ratings.groupBy(*RATING_KEY).agg(
                *(
                    F.max(name).alias(name)
                    for name in ratings.columns
                    if name not in RATING_KEY
                )
            )

        by_popularity = Window.partitionBy("user_id").orderBy(
            desc("raters"), "movie_id"
        )
        full_frame = by_popularity.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        prefix_frame = by_popularity.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        norm, prefix_norm = (
            sqrt(expr("sum(rating * rating)").over(frame))
            for frame in (full_frame, prefix_frame)
        )
        entry = col("entry") + (rating_scale_index(scale) if scale else 0)
        ratings = ratings.withColumns(
            {"norm": norm, "reach": prefix_norm / norm, "entry": entry}
        ).filter("raters IS NOT NULL")
        rating_struct = struct(
            (-col("raters")).alias("rarity"),
            "movie_id",
            "reach",
            *self.partners.arrays.values(),
        )
        agg_exprs = [F.max(name).alias(name) for name in ("norm", "seeks", "hosts")]
        agg_exprs.append(sort_array(collect_list(rating_struct)).alias("cells"))
        return materialize(
            _with_initial_lower_bounds(ratings.groupBy("user_id"), agg_exprs, criteria)
        )

    def _prefixes(self, users: DataFrame) -> DataFrame:
        """Explode user vectors into one row per rating, with its prefix and prefix norm.

        ``at_home`` flags rows that are both query and candidate for a movie with a single block.
        """
        arrays = self.partners.arrays
        user_cols = ("user_id", "norm", "floor", "seeks", "hosts")
        vectors = users.selectExpr(
            "*", *(f"cells.{column} AS {name}" for name, column in arrays.items())
        )
        exploded = vectors.selectExpr(
            *user_cols, *arrays, "posexplode(cells) AS (place, cell)"
        )
        slice_exprs = (f"slice({name}, 1, place + 1) AS {name}" for name in arrays)
        prefixes = exploded.selectExpr(
            *user_cols,
            "cell.movie_id",
            "-cell.rarity AS raters",
            "cell.reach",
            *slice_exprs,
        )
        return prefixes.withColumn("at_home", expr("seeks AND hosts") & ~self._is_hit())

    def _in_blocks(self, raters: DataFrame, criteria: NeighborCriteria) -> DataFrame:
        """Assign each movie's raters to blocks by descending prefix norm, using per-band counts to avoid a sort."""
        if criteria.count:
            # Raters with identical prefixes have equal dot products, so only the smallest ids can win the tie-break.
            raters = top_per_group(
                raters, [*self.partners.arrays, "norm"], ["user_id"], criteria.count + 1
            ).drop("rank")
        banded = materialize(
            raters.withColumn("band", floor(col("reach") * REACH_BANDS))
        )
        offset_expr = "sum(count) OVER (PARTITION BY movie_id ORDER BY band DESC) - count AS ahead"
        bands = banded.groupBy("movie_id", "band").count().selectExpr("*", offset_expr)
        block_expr = f"(ahead + pmod(xxhash64(user_id), count)) DIV {self.partners.block_raters} AS block"
        with_offsets = attach(banded, bands, ["movie_id", "band"], "inner")
        return materialize_lookup(with_offsets.selectExpr(*raters.columns, block_expr))

    def _meet(
        self, probes: DataFrame, raters: DataFrame, criteria: NeighborCriteria
    ) -> DataFrame:
        """Return the top candidates for each block probe. Heavily probed blocks are replicated across shards."""
        num_shards = (
            f"ceil(visitors / {_QUERY_USERS_PER_RATER * self.partners.block_raters})"
        )
        vector_cols = (
            "movie_id",
            "block",
            "user_id",
            "norm",
            "floor",
            *self.partners.arrays,
        )
        all_shards = f"explode(sequence(0, {num_shards} - 1))"
        user_shard = f"pmod(xxhash64(user_id), {num_shards})"
        candidates = raters.selectExpr(
            *vector_cols,
            f"{all_shards} AS shard",
            "at_home AS seeks",
            "false AS visits",
        )
        tiles = candidates.union(
            probes.filter("NOT at_home").selectExpr(
                *vector_cols, user_shard, "true", "true"
            )
        )
        # Tiles are small but compute-heavy, so set the partition count explicitly instead of relying on AQE.
        partition_counts = get_shuffle_partitions(
            tiles.sparkSession
        ), *get_repartition_args(tiles, _PREFIX_ROWS * self.seekers.rating_count)
        tiles = tiles.repartition(
            max(partition_counts), *TILE_KEY
        ).sortWithinPartitions(*TILE_KEY, "visits")
        return tiles.mapInArrow(
            partial(best_pairs, criteria, self.partners.scale), PAIR_SCHEMA
        )

    def _prolific_pairs(self, criteria: NeighborCriteria) -> DataFrame:
        queries = self.seekers.weights
        candidates = self.partners.weights
        is_heavy_user = col("watched") > self.max_task_ratings
        heavy_query_rows = queries.filter(is_heavy_user).join(
            _as_candidates(candidates), "movie_id"
        )
        heavy_candidate_rows = queries.filter(~is_heavy_user).join(
            _as_candidates(candidates.filter(is_heavy_user)), "movie_id"
        )
        pairs = _aggregate_pair_products(
            heavy_query_rows.union(heavy_candidate_rows).filter(
                "user_id != neighbor_id"
            )
        )
        if criteria.count:
            return rank_neighbors(pairs, criteria.count).drop("rank")
        return pairs.filter(round_for_ranking("similarity") >= criteria.threshold)

    def _fullest(self, pairs: DataFrame) -> DataFrame:
        """Deduplicate pairs, keeping the partial sum over the most movies. Partition by user for ranking."""
        by_user = spread_by(pairs, ["user_id"], self.partners.rating_count)
        return by_user.groupBy(_PAIR_KEY).agg(
            *(F.max(name).alias(name) for name in ("shared_movies", "similarity"))
        )


def _with_initial_lower_bounds(
    cells: GroupedData, agg_exprs: list[Column], criteria: NeighborCriteria
) -> DataFrame:
    """Aggregate ``agg_exprs`` per user and add an initial similarity lower bound (``floor``).

    For top-k searches, this is the greater of the best single-movie bound and the bound from the top raters of all
    the user's movies. Top raters are deduplicated by user hash; a hash collision can only lower the bound.
    """
    if not criteria.count:
        return cells.agg(*agg_exprs).withColumn("floor", lit(float(criteria.threshold)))
    products = f"transform(leaders, mark -> int(rating / norm * (mark DIV {_USER_HASH_BUCKETS})) * {_USER_HASH_BUCKETS} + mark % {_USER_HASH_BUCKETS})"
    sorted_products = f"sort_array(flatten(collect_list({products})), false) AS marks"
    users = cells.agg(
        *agg_exprs,
        expr(sorted_products),
        expr("max(int(rating / norm * assured)) AS assured"),
    )
    users = users.withColumn(
        "tags", expr(f"transform(marks, mark -> mark % {_USER_HASH_BUCKETS})")
    )
    kth_user_hash = f"get(array_remove(array_distinct(tags), {_USER_HASH_EXPR}), {criteria.count - 1})"
    quantized_bound = f"greatest(0, assured, get(marks, int(array_position(tags, {kth_user_hash})) - 1) DIV {_USER_HASH_BUCKETS})"
    return users.withColumn("floor", expr(quantized_bound) / _WEIGHT_STEPS).drop(
        "marks", "tags", "assured"
    )


def _as_candidates(weights: DataFrame) -> DataFrame:
    return weights.selectExpr(
        "user_id AS neighbor_id", "movie_id", "weight AS other_weight"
    )


def _aggregate_pair_products(products: DataFrame) -> DataFrame:
    agg_exprs = "count(*) AS shared_movies", "sum(weight * other_weight) AS similarity"
    return products.groupBy(_PAIR_KEY).agg(*map(expr, agg_exprs))
