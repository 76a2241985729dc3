"""DuckDB reference SQL for the exact rating queries, run against views named after the input tables."""


def build_clean_ratings_cte(source: str = "movie_ratings", name: str = "kept") -> str:
    return f"""{name} AS (
    SELECT * FROM {source} WHERE isfinite(rating) AND rating > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1)"""


_NEIGHBORS_CTES = """
norms AS (SELECT user_id, sqrt(sum(rating ** 2)) AS norm FROM kept GROUP BY 1),
cells AS (FROM kept JOIN norms USING (user_id)),
pairs AS (
    SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS shared_movies,
        sum(a.rating * b.rating) / any_value(a.norm * b.norm) AS similarity
    FROM cells a JOIN cells b ON a.movie_id = b.movie_id AND a.user_id != b.user_id GROUP BY 1, 2),
neighbors AS (
    SELECT user_id,
        (row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 9) DESC, neighbor_id))::INT AS rank,
        neighbor_id, shared_movies, similarity
    FROM pairs QUALIFY rank <= 10)"""

_RECOMMENDATIONS_CTES = f"""{_NEIGHBORS_CTES},
totals AS (SELECT user_id, sum(similarity) AS total FROM neighbors GROUP BY 1),
scores AS (
    SELECT n.user_id, k.movie_id, sum(similarity * rating) / any_value(total) AS score, count(*)::INT AS raters,
        (n.user_id, k.movie_id) IN (SELECT (user_id, movie_id) FROM kept) AS watched
    FROM neighbors n JOIN totals USING (user_id) JOIN kept k ON k.user_id = n.neighbor_id GROUP BY 1, 2),
recommended AS (
    SELECT user_id, movie_id,
        (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id))::INT AS rank, score
    FROM scores WHERE NOT watched QUALIFY rank <= 10)"""

USER_TOP_NEIGHBORS_SQL = (
    f"WITH {build_clean_ratings_cte()}, {_NEIGHBORS_CTES} SELECT * FROM neighbors"
)

SIMILAR_USER_PAIRS_SQL = f"""WITH {build_clean_ratings_cte()}, {_NEIGHBORS_CTES}
SELECT user_id, neighbor_id AS other_id, shared_movies, similarity
FROM pairs WHERE user_id < neighbor_id AND round(similarity, 9) >= 0.5"""

NEIGHBOR_MOVIE_SCORES_SQL = (
    f"WITH {build_clean_ratings_cte()}, {_RECOMMENDATIONS_CTES} SELECT * FROM scores"
)

MOVIE_RECOMMENDATIONS_SQL = f"WITH {build_clean_ratings_cte()}, {_RECOMMENDATIONS_CTES} SELECT * FROM recommended JOIN movies USING (movie_id)"

RECOMMEND_FOR_USER_SQL = (
    f"{MOVIE_RECOMMENDATIONS_SQL} WHERE user_id = (SELECT min(user_id) FROM kept)"
)

RECOMMENDER_HOLDOUT_PRECISION_SQL = f"""WITH {build_clean_ratings_cte(name="usable")},
hidden AS (
    FROM usable QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC)
                        <= count(*) OVER (PARTITION BY user_id) // 5),
kept AS (FROM usable EXCEPT FROM hidden), {_RECOMMENDATIONS_CTES}
SELECT user_id, count(*)::INT AS held_out, (count(*) FILTER (rating >= 4))::INT AS relevant,
    coalesce(any_value(length), 0)::INT AS recommended, (count(rank) FILTER (rating >= 4))::INT AS hits,
    coalesce(hits / any_value(length), 0) AS precision
FROM hidden LEFT JOIN recommended USING (user_id, movie_id)
LEFT JOIN (SELECT user_id, count(*) AS length FROM recommended GROUP BY 1) USING (user_id)
GROUP BY user_id"""

_EARLIER_RATINGS = """(
    FROM movie_ratings WHERE rated_at <= (SELECT max(rated_at) FROM movie_ratings) - INTERVAL 168 HOURS)"""

USER_NEIGHBORS_REFRESH_SQL = f"""WITH
earlier AS (WITH {build_clean_ratings_cte(_EARLIER_RATINGS)}, {_NEIGHBORS_CTES} SELECT * FROM neighbors),
later AS ({USER_TOP_NEIGHBORS_SQL})
SELECT user_id, rank, earlier.neighbor_id AS old_neighbor_id, later.neighbor_id AS new_neighbor_id,
    later.similarity AS new_similarity
FROM earlier FULL JOIN later USING (user_id, rank)
WHERE earlier.neighbor_id IS DISTINCT FROM later.neighbor_id"""

PRECISION_AT_K_SQL = f"""WITH {build_clean_ratings_cte()},
firsts AS (
    SELECT user_id, rating,
        round((sum(rating) OVER m - rating) / nullif(count(*) OVER m - 1, 0), 9) >= 4 AS predicted
    FROM kept WINDOW m AS (PARTITION BY movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id) <= 10)
SELECT user_id, count(*)::INT AS considered, (count(*) FILTER (predicted))::INT AS predicted_positive,
    (count(*) FILTER (predicted AND rating >= 4))::INT AS true_positive,
    true_positive / greatest(predicted_positive, 1) AS precision
FROM firsts GROUP BY user_id"""

RATING_PAIR_CONFLICTS_SQL = f"""WITH {build_clean_ratings_cte()},
repeated AS (
    SELECT user_id, movie_id, count(*) AS copies, count(DISTINCT rating) FILTER (isfinite(rating)) AS distinct_ratings,
        min(rating) FILTER (isfinite(rating)) AS min_rating, max(rating) FILTER (isfinite(rating)) AS max_rating
    FROM movie_ratings GROUP BY ALL HAVING copies > 1)
SELECT repeated.*, rating AS kept_rating FROM repeated LEFT JOIN kept USING (user_id, movie_id)"""

USER_ITEM_MATRIX_SQL = f"""WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY user_id) - 1 AS row_no, dense_rank() OVER (ORDER BY movie_id) - 1 AS column_no
    FROM movie_ratings), {build_clean_ratings_cte("numbered")}
SELECT user_id, movie_id, row_no, column_no, rating, count(*) OVER (PARTITION BY user_id) AS watched FROM kept"""

POPULAR_MOVIE_MATRIX_SQL = f"""WITH {build_clean_ratings_cte()},
places AS (SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place FROM kept GROUP BY 1)
SELECT user_id, {", ".join(f"coalesce(max(rating) FILTER (place = {n}), 0) AS movie_{n}" for n in range(1, 21))}
FROM kept JOIN places USING (movie_id) GROUP BY user_id"""
