"""The per-partition step of the similarity search, which prunes low-similarity user pairs before emitting rows.

A tile is a bounded block of one movie's raters (the candidates), followed by any number of query users to compare
with them. A candidate can also be a query user, so one row serves both roles. Each row stores a sparse vector as
``entries`` along with its ``norm``. An entry is the movie index times the length of the rating scale, plus the
rating's index in that scale. Without a scale it is just the movie index, and the row also has ``ratings``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tablecast.functions.numeric import RANKING_DECIMALS, RANKING_MARGIN

TILE_KEY = ("movie_id", "block", "shard")
PAIR_COLUMNS = ("user_id", "neighbor_id", "shared_movies", "similarity")
PAIR_SCHEMA = (
    "user_id BIGINT, neighbor_id BIGINT, shared_movies BIGINT, similarity DOUBLE"
)
_CHUNK_ENTRIES = 4096
_BATCH_PAIRS = 1 << 16
_ENTRIES_PER_ROW = 16
# A movie shared by more than this fraction of all pairs is cheaper in a dense product than in a sparse one.
_DENSITY_THRESHOLD = 1 / 128


@dataclass(frozen=True)
class NeighborCriteria:
    """The neighbors to select per user: the top ``count`` by similarity, or else all at or above ``threshold``."""

    count: int = 0
    threshold: float = 0.0


class _SparseVectors(NamedTuple):
    """User vectors in CSR layout; row i has the entries from ``bounds[i]`` to ``bounds[i + 1]``."""

    users: np.ndarray
    floors: np.ndarray
    bounds: np.ndarray
    movies: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, scale: Sequence[float]) -> Self:
        offsets = np.asarray(batch["entries"].offsets)
        movies, rating_indices = np.divmod(
            np.asarray(batch["entries"].flatten()), max(1, len(scale))
        )
        ratings = (
            np.take(scale, rating_indices)
            if scale
            else np.asarray(batch["ratings"].flatten())
        )
        weights = ratings / np.asarray(batch["norm"]).repeat(np.diff(offsets))
        return cls(
            np.asarray(batch["user_id"]),
            np.asarray(batch["floor"]),
            offsets - offsets[0],
            movies,
            weights,
        )

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.users)), np.diff(self.bounds))

    def strips(self) -> Iterator[Self]:
        cum_cost = self.bounds[:-1] + _ENTRIES_PER_ROW * np.arange(len(self.users))
        for start, end in _find_runs(cum_cost // _CHUNK_ENTRIES):
            rows = slice(start, end)
            entries = slice(self.bounds[start], self.bounds[end])
            offsets = self.bounds[start : end + 1] - entries.start
            yield _SparseVectors(
                self.users[rows],
                self.floors[rows],
                offsets,
                self.movies[entries],
                self.weights[entries],
            )


def best_pairs(
    goal: NeighborCriteria, scale: Sequence[float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query user's qualifying neighbors per tile. Rows must be sorted by :data:`TILE_KEY` and ``visits``."""
    buffer, buffer_size = [], 0
    for pairs in chain(_iter_tile_pairs(goal, scale, batches), [None]):
        if pairs:
            buffer.append(pairs)
            buffer_size += _ENTRIES_PER_ROW + len(pairs[0])
        if buffer and (not pairs or buffer_size >= _BATCH_PAIRS):
            yield pa.record_batch(list(map(np.concatenate, zip(*buffer))), PAIR_COLUMNS)
            buffer, buffer_size = [], 0


def _iter_tile_pairs(
    goal: NeighborCriteria, scale: Sequence[float], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    loaded_tile, candidates = None, None
    for (*tile, is_query_only), runs in groupby(
        _split_batches_by_key(batches), lambda run: run[0]
    ):
        tile_batches = (batch for _, batch in runs)
        if not is_query_only:
            block = pa.concat_batches(list(tile_batches))
            loaded_tile, candidates, tile_batches = (
                tile,
                _SparseVectors.of(block, scale),
                [block.filter(block["seeks"])],
            )
        if tile == loaded_tile:
            for batch in filter(len, tile_batches):
                yield from (
                    _select_best_pairs(goal, queries, candidates)
                    for queries in _SparseVectors.of(batch, scale).strips()
                )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, pa.RecordBatch]]:
    for batch in filter(len, batches):
        keys = [np.asarray(batch[name]) for name in (*TILE_KEY, "visits")]
        yield from (
            ([key[start] for key in keys], batch[start:end])
            for start, end in _find_runs(*keys)
        )


def _find_runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the ``(start, end)`` index range of each run of equal consecutive rows."""
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return pairwise([0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(columns[0])])


def _select_best_pairs(
    goal: NeighborCriteria, queries: _SparseVectors, candidates: _SparseVectors
) -> tuple[np.ndarray, ...]:
    similarity, shared_counts = _compute_pairwise_products(queries, candidates)
    similarity *= (
        queries.users[:, None] != candidates.users
        if goal.count
        else queries.users[:, None] < candidates.users
    )
    thresholds = queries.floors
    if 0 < goal.count < len(candidates.users):
        thresholds = np.maximum(
            thresholds, np.partition(similarity, -goal.count)[:, -goal.count]
        )
    rows, cols = np.nonzero(
        similarity > np.maximum(thresholds - RANKING_MARGIN, 0)[:, None]
    )
    if goal.count:
        order = np.lexsort(
            (
                candidates.users[cols],
                -similarity[rows, cols].round(RANKING_DECIMALS),
                rows,
            )
        )
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < goal.count]
        rows, cols = rows[top_k], cols[top_k]
    return (
        queries.users[rows],
        candidates.users[cols],
        shared_counts[rows, cols].astype(np.int64),
        similarity[rows, cols],
    )


def _compute_pairwise_products(
    queries: _SparseVectors, candidates: _SparseVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dot products and shared movie counts as matrices of shape (queries, candidates)."""
    shape = len(queries.users), len(candidates.users)
    movies, movie_indices = np.unique(
        np.concatenate((queries.movies, candidates.movies)), return_inverse=True
    )
    query_cols = movie_indices[: len(queries.movies)]
    candidate_cols = movie_indices[len(queries.movies) :]
    query_rows = queries.rows()
    candidate_rows = candidates.rows()
    rater_counts = np.bincount(candidate_cols, minlength=len(movies))
    is_dense = (
        np.bincount(query_cols, minlength=len(movies)) * rater_counts
        > _DENSITY_THRESHOLD * shape[0] * shape[1]
    )

    # Sparse movies are written to a dummy last column, which is then dropped.
    dense_cols = np.where(is_dense, is_dense.cumsum() - 1, -1)
    left, right = (np.zeros((size, is_dense.sum() + 1)) for size in shape)
    (
        left[query_rows, dense_cols[query_cols]],
        right[candidate_rows, dense_cols[candidate_cols]],
    ) = (queries.weights, candidates.weights)
    left, right = left[:, :-1], right[:, :-1].T
    similarity = left @ right
    shared_counts = np.sign(left) @ np.sign(right)

    match_counts = np.where(is_dense, 0, rater_counts)[query_cols]
    query_entries = np.repeat(np.arange(len(query_cols)), match_counts)
    candidate_entries = np.argsort(candidate_cols)[
        np.arange(len(query_entries))
        + np.repeat(
            rater_counts.cumsum()[query_cols] - match_counts.cumsum(), match_counts
        )
    ]
    flat_indices = (
        query_rows[query_entries] * shape[1] + candidate_rows[candidate_entries]
    )
    np.add.at(
        similarity.ravel(),
        flat_indices,
        queries.weights[query_entries] * candidates.weights[candidate_entries],
    )
    np.add.at(shared_counts.ravel(), flat_indices, 1.0)
    return similarity, shared_counts
