import random
import sys
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import expr

from tablecast.errors import UnknownKeyError
from tablecast.operators import recommend, similarity, skew
from tablecast.operators.ordering import OrderedGroups
from tablecast.operators.recommend import recommend_movies, score_movies, top_unseen
from tablecast.operators.similarity import SimilaritySearch, UserVectors
from tablecast.plans.movies import sql
from tablecast.plans.movies.matrix import load_clean_ratings
from tablecast.plans.movies.neighbors import (
    SIMILARITY_SLACK,
    NeighborIndex,
    user_top_neighbors_approx,
)
from tablecast.plans.movies.recommendations import (
    movie_recommendations_approx,
    recommend_to_user,
    run_recommendations,
)
from tablecast.runtime import materialize
from tablecast.sources.catalog import MOVIE_RATINGS
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    query_duckdb_pandas,
    read_published,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Write skewed ratings: a movie nearly all users rated, four other popular ones, and a user who rated them all."""
    rng = random.Random(5)
    pairs = [(0, movie) for movie in range(150)]
    for user in range(1, 400):
        popular = [
            movie
            for movie, probability in enumerate([0.9, 0.4, 0.3, 0.2, 0.2])
            if rng.random() < probability
        ]
        pairs += [
            (user, movie)
            for movie in popular
            + rng.sample(range(5, 150), rng.choice([0, 0, 1, 2, 6]))
        ]
    start = datetime(2024, 1, 1)
    rows = [
        (*pair, rng.choice([1, 3.5, 4, 5]), start + timedelta(rng.randrange(300)))
        for pair in pairs
    ]
    return write_tables(tmp_path_factory.mktemp("skewed"), movie_ratings=rows)


@pytest.fixture
def worked_example(tmp_path) -> tuple[str, str]:
    lines = (
        "1,10,3 1,20,4 2,10,4 2,30,3 3,20,3 3,40,4 4,20,4 4,30,3 5,50,5 6,10,0".split()
    )
    (tmp_path / "ratings.csv").write_text("\n".join(["userId,movieId,rating", *lines]))
    (tmp_path / "movies.csv").write_text(
        'movieId,title,genres\n30,"Third, The",Drama\n40,Fourth,\n50,Fifth,\n'
    )
    return str(tmp_path / "ratings.csv"), str(tmp_path / "movies.csv")


@pytest.mark.parametrize(
    ("folder", "block_raters"),
    [("skewed_dir", 30), ("skewed_dir", 1), ("small_dir", 25), ("odd_dir", 8)],
)
def test_pruning_popular_movies_preserves_exact_results(
    spark, request, as_on_a_cluster, folder, block_raters
):
    data_dir = request.getfixturevalue(folder)
    vectors = UserVectors.of(load_clean_ratings(spark, data_dir), block_raters)
    search = SimilaritySearch(vectors, vectors, max_task_ratings=9)
    assert_matches_sql(search.top_neighbors(), data_dir, sql.USER_TOP_NEIGHBORS_SQL)
    pairs = search.pairs_from(0.5).withColumnRenamed("neighbor_id", "other_id")
    assert_matches_sql(pairs, data_dir, sql.SIMILAR_USER_PAIRS_SQL)


@pytest.mark.parametrize("folder", ["skewed_dir", "small_dir"])
def test_heavy_neighbor_lookup_matches_full_scoring(spark, request, folder):
    ratings = load_clean_ratings(spark, request.getfixturevalue(folder))
    neighbors = materialize(SimilaritySearch.among(ratings).top_neighbors(count=40))
    actual = recommend_movies(neighbors, ratings, max_copied_ratings=20, favorites=16)
    assert_same_table(
        actual.toArrow(), top_unseen(score_movies(neighbors, ratings)).toArrow()
    )


def test_search_with_different_query_and_candidate_users(spark, skewed_dir):
    vectors = UserVectors.of(load_clean_ratings(spark, skewed_dir), block_raters=30)
    queries, candidates = (
        vectors.only(spark.range(0, 400, step).toDF("user_id")) for step in (2, 3)
    )
    subset_sql = sql.USER_TOP_NEIGHBORS_SQL.replace(
        "FROM pairs", "FROM pairs WHERE user_id % 2 + neighbor_id % 3 = 0"
    )
    assert_matches_sql(
        SimilaritySearch(queries, candidates).top_neighbors(), skewed_dir, subset_sql
    )


def test_search_handles_movie_with_billions_of_rater_pairs(spark):
    """All users rated movie 0, and each group of twelve consecutive users shares one additional movie."""
    movie_expr = "explode(array(0L, 1 + id div 12)) AS movie_id"
    ratings = spark.range(60_000).selectExpr(
        "id AS user_id", movie_expr, "4D AS rating"
    )
    neighbors = SimilaritySearch.among(materialize(ratings)).top_neighbors()
    in_same_group = expr("user_id div 12 = neighbor_id div 12 AND shared_movies = 2")
    assert collect_sorted_rows(neighbors.groupBy(in_same_group).count()) == [
        (True, 600_000)
    ]


def test_search_cost_grows_subquadratically_with_users_on_long_tail_data(
    spark, monkeypatch
):
    cost = Counter()

    def meet_spy(search, visits, raters, goal, original_meet=SimilaritySearch._meet):
        sizes = raters.groupBy("movie_id", "block").count()
        row_count, pair_count = (
            visits.join(sizes, ["movie_id", "block"])
            .selectExpr("count(*)", "sum(count)")
            .first()
        )
        cost.update(
            {("rows", user_count): row_count, ("pairs", user_count): pair_count or 0}
        )
        return original_meet(search, visits, raters, goal)

    monkeypatch.setattr(SimilaritySearch, "_meet", meet_spy)
    for user_count in (5000, 10_000):
        movie_expr = (
            "floor(pow(2000, pmod(xxhash64(id), 1000000) / 1000000)) AS movie_id"
        )
        user_movies = (
            spark.range(20 * user_count)
            .selectExpr("id DIV 20 AS user_id", movie_expr)
            .distinct()
        )
        ratings = user_movies.selectExpr(
            "*", "1D + pmod(hash(user_id, movie_id), 5) AS rating"
        )
        SimilaritySearch.among(materialize(ratings)).top_neighbors()
    assert all(
        cost[metric, 10_000] < 3 * cost[metric, 5000] for metric in ("rows", "pairs")
    )


def test_slack_bounds_approximation_error(spark, skewed_dir):
    exact = query_duckdb_pandas(skewed_dir, sql.USER_TOP_NEIGHBORS_SQL)
    vectors = UserVectors.of(load_clean_ratings(spark, skewed_dir), block_raters=30)
    approximate = SimilaritySearch(vectors, vectors).top_neighbors(
        slack=SIMILARITY_SLACK
    )
    joined = exact.merge(
        approximate.toPandas(), on=["user_id", "rank"], suffixes=("_exact", "")
    )
    assert len(joined) == len(exact)
    assert (
        (joined.similarity_exact / joined.similarity)
        .between(1 - 1e-8, 1 + SIMILARITY_SLACK + 1e-8)
        .all()
    )
    assert (
        joined.similarity
        >= joined.groupby("user_id").similarity_exact.transform("min") - 1e-9
    ).mean() >= 0.9


@pytest.mark.parametrize(
    ("query", "statement", "partner", "recall"),
    [
        (user_top_neighbors_approx, sql.USER_TOP_NEIGHBORS_SQL, "neighbor_id", 0.9),
        (movie_recommendations_approx, sql.MOVIE_RECOMMENDATIONS_SQL, "movie_id", 0.8),
    ],
    ids=["neighbors", "recommendations"],
)
def test_approximate_queries_meet_recall_target_on_skewed_data(
    run, large_dir, query, statement, partner, recall
):
    exact = query_duckdb_pandas(large_dir, statement)
    assert len(
        exact.merge(run(query, large_dir), on=["user_id", partner])
    ) >= recall * len(exact)


def test_scores_are_normalized_by_total_neighbor_similarity(spark, worked_example):
    assert collect_sorted_rows(
        recommend_to_user(spark, *worked_example, user_id=1)
    ) == [
        (1, 30, 1, pytest.approx(2.1), "Third, The"),
        (1, 40, 2, pytest.approx(1.2), "Fourth"),
    ]


def test_recommend_returns_empty_without_neighbors_and_raises_for_unknown_user(
    spark, worked_example
):
    assert recommend_to_user(spark, *worked_example, user_id=5).isEmpty()
    with pytest.raises(UnknownKeyError, match="User 99"):
        recommend_to_user(spark, *worked_example, user_id=99)


def test_rerun_overwrites_published_recommendations(spark, worked_example, tmp_path):
    for top_n in (2, 1):
        run_recommendations(spark, *worked_example, str(tmp_path), top_n)
        assert read_published(spark, tmp_path, "recommendations")["rank"].max() == top_n
    shapes = read_published(spark, tmp_path, "input_shapes").sort_values("table_name")
    assert shapes.to_numpy().tolist() == [["movie_ratings", 10, 3], ["movies", 3, 3]]


def test_refresh_is_idempotent_and_matches_rebuild_after_interruption(
    spark, small_dir, tmp_path, monkeypatch
):
    ratings = MOVIE_RATINGS.load(spark, small_dir)
    is_late = expr("pmod(hash(user_id, movie_id, rated_at), 300) = 0")
    index = NeighborIndex(spark, str(tmp_path))
    index.build(ratings.where(~is_late))

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(index.ratings, "upsert", sys.exit)
        index.refresh(ratings.where(is_late))
    for _ in range(2):
        assert index.refresh(ratings.where(is_late)).isEmpty()
        assert_matches_sql(
            index.neighbors.read(), small_dir, sql.USER_TOP_NEIGHBORS_SQL
        )


@pytest.mark.parametrize("different_ratings", [5, 5000])
def test_tiles_emit_bounded_number_of_candidate_pairs(
    spark, tmp_path, monkeypatch, different_ratings
):
    pair_counts = []
    rng = random.Random(7)
    rated_at = datetime(2024, 1, 1)

    def meet_spy(*args, original_meet=SimilaritySearch._meet):
        candidate_pairs = materialize(original_meet(*args))
        pair_counts.append(candidate_pairs.count())
        return candidate_pairs

    monkeypatch.setattr(SimilaritySearch, "_meet", meet_spy)
    pairs = [
        (user, movie)
        for user in range(1500)
        for movie in rng.sample(range(600), rng.randint(2, 24))
    ]
    rows = [
        (*pair, rng.randint(1, different_ratings) * 5 / different_ratings, rated_at)
        for pair in pairs
    ]
    data_dir = write_tables(tmp_path, movie_ratings=rows)
    neighbors = SimilaritySearch.among(
        load_clean_ratings(spark, data_dir)
    ).top_neighbors()
    assert_matches_sql(neighbors, data_dir, sql.USER_TOP_NEIGHBORS_SQL)
    assert sum(pair_counts) < 6 * len(rows)


@pytest.fixture
def shuffled_by_user(monkeypatch) -> list:
    """Capture the DataFrames shuffled during movie scoring."""
    captured, original = [], recommend.spread_by
    monkeypatch.setattr(
        recommend,
        "spread_by",
        lambda df, *args: captured.append(df) or original(df, *args),
    )
    return captured


def test_neighbor_ratings_are_shuffled_as_bounded_arrays(
    spark, shuffled_by_user, monkeypatch
):
    monkeypatch.setattr(recommend, "LIST_RATINGS", 25)
    ratings = spark.range(100).selectExpr(
        "id % 2 AS user_id", "id AS movie_id", "1D + id % 5 AS rating"
    )
    neighbors = spark.range(2).selectExpr(
        "id AS user_id", "1 - id AS neighbor_id", "0.3D AS similarity"
    )
    expected = sorted(
        (1 - movie % 2, movie, 1 + movie % 5, 1, False) for movie in range(100)
    )
    assert collect_sorted_rows(score_movies(neighbors, ratings)) == expected
    assert shuffled_by_user[-1].count() == 8


@pytest.mark.parametrize(
    ("first_id", "different_ratings", "types"),
    [(-9, 128, ["int", "tinyint"]), (2**31 - 9, 129, ["bigint", "double"])],
)
def test_shuffle_uses_narrowest_lossless_types(
    frame, shuffled_by_user, first_id, different_ratings, types
):
    rows = [(first_id + i, (i + 1) / 7) for i in range(different_ratings)]
    ratings = frame(
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE", [(1, *row) for row in rows]
    )
    scores = score_movies(
        frame("user_id BIGINT, neighbor_id BIGINT, similarity DOUBLE", [(2, 1, 0.5)]),
        ratings,
    )
    assert (
        collect_sorted_rows(scores) == [(2, *row, 1, False) for row in rows]
        and dict(scores.dtypes)["movie_id"] == "bigint"
    )
    shuffled_dtypes = dict(shuffled_by_user[-1].dtypes)
    assert [shuffled_dtypes["movies"], shuffled_dtypes["ratings"]] == [
        f"array<{dtype}>" for dtype in types
    ]


def test_ratings_are_joined_on_movie_id_once_without_extra_columns(spark, monkeypatch):
    joined_columns = []
    original_attach = similarity.attach

    def attach_spy(df, lookup, keys, how="left", source=None):
        if keys == ["movie_id"] and how != "left_semi":
            joined_columns.append(df.columns)
        return original_attach(df, lookup, keys, how, source)

    monkeypatch.setattr(similarity, "attach", attach_spy)
    ratings = spark.range(0, 12, numPartitions=1).selectExpr(
        "id % 3 AS user_id", "id % 4 AS movie_id", "4D AS rating"
    )
    assert (
        SimilaritySearch.among(ratings).top_neighbors(slack=SIMILARITY_SLACK).count()
        == 6
    )
    assert joined_columns == [["user_id", "movie_id", "rating"]]


def test_holdout_range_partitions_only_heavy_users(frame, monkeypatch):
    row_counts, original = [], OrderedGroups.cut
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(
        OrderedGroups,
        "cut",
        lambda groups, df: row_counts.append(df.count()) or original(groups, df),
    )
    rows = [
        (size, movie, -(movie // 2)) for size in (4, 5, 11, 30) for movie in range(size)
    ]
    result = recommend.hold_out_latest(
        frame("user_id BIGINT, movie_id BIGINT, rated_at INT", rows)
    )
    expected = [(5, 1), (11, 0), (11, 1), *((30, movie) for movie in range(6))]
    assert (
        collect_sorted_rows(result.where("is_held_out").select("user_id", "movie_id"))
        == expected
    )
    assert result.count() == len(rows) and row_counts == [30]


@pytest.fixture
def meetings(monkeypatch) -> list:
    """Capture the two input DataFrames and the output pairs of each `SimilaritySearch._meet` call."""
    calls, original_meet = [], SimilaritySearch._meet

    def meet_spy(search, visits, raters, goal):
        calls.append(
            (visits, raters, materialize(original_meet(search, visits, raters, goal)))
        )
        return calls[-1][-1]

    monkeypatch.setattr(SimilaritySearch, "_meet", meet_spy)
    return calls


def test_top_raters_prune_most_candidate_pairs_before_shuffle(
    spark, tmp_path, meetings
):
    rng = random.Random(8)
    rated_at = datetime(2024, 1, 1)
    pairs = [
        (user, movie)
        for user in range(900)
        for movie in rng.sample(range(900), rng.choice([2, 30]))
    ]
    data_dir = write_tables(
        tmp_path, movie_ratings=[(*pair, rng.randint(1, 5), rated_at) for pair in pairs]
    )
    neighbors = SimilaritySearch.among(
        load_clean_ratings(spark, data_dir)
    ).top_neighbors()
    assert_matches_sql(neighbors, data_dir, sql.USER_TOP_NEIGHBORS_SQL)
    [(*_, candidate_pairs)] = meetings
    assert candidate_pairs.count() < 3 * neighbors.count()


def test_popular_movie_raters_that_cannot_reach_threshold_are_not_shuffled(
    frame, meetings
):
    """All users rated movie 0. Its normalized weight is 1 for three users, 0.6 for three, and under 0.2 otherwise."""
    rows = [(user, 0, 3.0) for user in range(60)] + [
        (user, user, 4.0 if user < 6 else 20.0) for user in range(3, 60)
    ]
    vectors = UserVectors.of(
        frame("user_id BIGINT, movie_id BIGINT, rating DOUBLE", rows), block_raters=2
    )
    pairs = (
        SimilaritySearch(vectors, vectors)
        .pairs_from(0.5)
        .select("user_id", "neighbor_id")
    )
    assert collect_sorted_rows(pairs) == [
        (user, neighbor) for user in range(3) for neighbor in range(user + 1, 6)
    ]
    shuffled_dfs = (
        df.where("movie_id = 0")
        for visits, raters, _ in meetings
        for df in (visits, raters)
    )
    assert {
        row.user_id for df in shuffled_dfs for row in df.select("user_id").collect()
    } == set(range(6))
