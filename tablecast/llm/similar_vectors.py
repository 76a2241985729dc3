"""Cluster near-duplicate embeddings using spherical k-means cells and blockwise cosine similarity within each cell.

Each vector is assigned to the cell of its nearest centroid (its primary cell) and replicated to every cell whose
boundary is within half the distance threshold. If two linked vectors have different primary cells, at least one is
that close to the boundary between them. The centroids therefore affect the number of comparisons, but not the result.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    size,
    transform,
    when,
    xxhash64,
)

from tablecast.llm.arrays import (
    sizes_to_offsets,
    flatten,
    list_array,
    offsets_to_group_ids,
)
from tablecast.llm.components import connected_components, merge_labels, with_component
from tablecast.llm.frames import bounded_sample, column
from tablecast.operators.skew import attach
from tablecast.runtime import SEED, materialize_lookup, scratch_tables

_CHUNK_ROWS = 256
_TOLERANCE = 1e-9
_EDGE_COUNT_SCHEMA = "high long, low long, links long, node long, parent long"


@dataclass(frozen=True)
class CellConfig:
    """Settings for partitioning vectors into cells.

    There is one cell per ``cell_rows`` vectors, clamped between ``min_cells`` and ``max_cells``, and each cell is split
    into blocks of about ``block_rows``. Centroids are fitted on at most ``sample_rows`` vectors with at most
    ``sample_values`` elements in total.
    """

    cell_rows: int = 4096
    min_cells: int = 8
    max_cells: int = 4096
    block_rows: int = 1024
    sample_rows: int = 65_536
    sample_values: int = 8_000_000
    iterations: int = 10


def find_similar_vectors(
    df: DataFrame,
    min_cosine: float = 0.98,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
    config: CellConfig = CellConfig(),
) -> DataFrame:
    """Return each row's integer ``key_col``, ``n_links``, ``component_id`` (smallest connected key) and ``kept``.

    Two rows are linked if their vectors have the same dimension, their double-precision cosine similarity is at least
    ``min_cosine``, and their ``within`` values are equal. A row has no links and is kept if its key or ``within`` value
    is null, or if its vector is null, zero or has a non-finite element. Duplicate rows are preserved and linked to
    each other; rows with the same key form one graph node. Other input columns are dropped.
    """
    group = column(within) if within else lit(0)
    values = transform(column(vector_col), lambda value: value.cast("double") + 0.0)
    vectors_df = df.select(
        column(key_col).cast("long").alias("id"),
        group.alias("group"),
        values.alias("vector"),
    )
    all_finite = "forall(vector, value -> coalesce(abs(value) < double('inf'), false))"
    is_valid = expr(
        f"id IS NOT NULL AND group IS NOT NULL AND {all_finite} AND exists(vector, value -> value <> 0)"
    )
    hash_cols = {
        name: when(is_valid, xxhash64(lit(name), "group", "vector"))
        for name in ("high", "low")
    }
    vectors_df = vectors_df.withColumns(hash_cols)

    with scratch_tables(df.sparkSession) as materialize:
        grouped = vectors_df.filter("high IS NOT NULL").groupBy(
            "high", "low", "group", "vector"
        )
        points = materialize(
            grouped.agg(F.min("id").alias("node"), count("*").alias("copies"))
        )
        assigned_df = materialize(
            _assign_cells(points, _fit_centroids(points, config), min_cosine)
        )
        tiles = split_cells_into_tiles(assigned_df, config.block_rows).groupBy(
            "group", "width", "cell", "tile"
        )
        tile_links = materialize(
            tiles.applyInArrow(
                lambda tile: _compare_tile(tile, min_cosine), _EDGE_COUNT_SCHEMA
            )
        )

        clusters = with_component(
            points, connected_components(tile_links), "node", "component_id"
        )
        link_counts = tile_links.groupBy("high", "low").agg(
            F.sum("links").alias("links")
        )
        clusters = clusters.select("high", "low", "copies", "component_id").join(
            link_counts, ["high", "low"], "left"
        )
        result = attach(
            vectors_df.select("id", "high", "low"), clusters, ["high", "low"]
        ).select(
            col("id").alias(key_col),
            expr("coalesce(links, 0) + coalesce(copies, 1) - 1 AS n_links"),
            coalesce("component_id", "id").alias("component_id"),
        )
        return materialize_lookup(
            result.withColumn("kept", column(key_col).eqNullSafe(col("component_id")))
        )


def spherical_kmeans(
    unit_vectors: np.ndarray, n_clusters: int, iterations: int
) -> np.ndarray:
    """Fit unit centroids that maximise cosine similarity to their assigned vectors (Dhillon and Modha, 2001)."""
    centroids = unit_vectors[
        np.random.default_rng(SEED).permutation(len(unit_vectors))[:n_clusters]
    ]
    chunks = np.array_split(unit_vectors, math.ceil(len(unit_vectors) / _CHUNK_ROWS))
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums,
            np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]),
            unit_vectors,
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize vectors, then truncate or zero-pad them to ``dim``. Resizing never increases pairwise distances."""
    values, offsets = flatten(vectors)
    row_ids = offsets_to_group_ids(offsets)
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1][row_ids]
    )
    values /= np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[row_ids]
    positions = np.arange(len(values)) - offsets[row_ids]
    normalized = np.zeros((len(vectors), dim))
    normalized[row_ids[positions < dim], positions[positions < dim]] = values[
        positions < dim
    ]
    return normalized


def _fit_centroids(points: DataFrame, config: CellConfig) -> np.ndarray:
    sample = bounded_sample(
        points, col("high"), size("vector"), config.sample_rows, config.sample_values
    )
    vectors = (
        sample.select("high", "vector")
        .toArrow()
        .sort_by("high")["vector"]
        .combine_chunks()
    )
    if not len(vectors):
        return np.ones((1, 1))
    n_cells = min(
        max(math.ceil(points.count() / config.cell_rows), config.min_cells),
        config.max_cells,
    )
    return spherical_kmeans(
        _normalize_vectors(vectors, int(np.median(vectors.value_lengths()))),
        n_cells,
        config.iterations,
    )


def _assign_cells(
    points: DataFrame, centroids: np.ndarray, min_cosine: float
) -> DataFrame:
    """Add a ``cells`` column listing each point's primary cell, followed by the cells it is replicated to."""
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(centroids)
    margin = math.sqrt(max(0.0, 2 - 2 * min_cosine) + _TOLERANCE) / 2

    def assign_chunk(vectors: pa.Array) -> pa.Array:
        centres = broadcast_centroids.value
        cosines = _normalize_vectors(vectors, centres.shape[1]) @ centres.T
        primary_cells = cosines.argmax(axis=1)
        centre_distances = np.sqrt(
            np.maximum(2 - 2 * centres[primary_cells] @ centres.T, 0) + _TOLERANCE
        )
        in_margin = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= margin * centre_distances + _TOLERANCE
        )
        rows, cell_ids = np.nonzero(in_margin)
        return list_array(
            cell_ids[np.lexsort((cell_ids != primary_cells[rows], rows))],
            sizes_to_offsets(in_margin.sum(axis=1)),
        )

    @arrow_udf("array<long>")
    def assign_cells_udf(vectors: pa.Array) -> pa.Array:
        chunks = (
            vectors[start : start + _CHUNK_ROWS]
            for start in range(0, len(vectors), _CHUNK_ROWS)
        )
        return pa.concat_arrays(map(assign_chunk, chunks))

    return points.withColumns(
        {"cells": assign_cells_udf("vector"), "width": size("vector")}
    )


def split_cells_into_tiles(assigned_df: DataFrame, block_rows: int) -> DataFrame:
    """Split each cell into blocks and emit each row once per ``tile`` that includes its block.

    A tile pairs a block of primary rows with itself or another block in the cell, and is processed by one task.
    Replicas need not be compared with each other, so they get separate blocks unless the whole cell fits in one. This
    keeps the shuffle size linear rather than quadratic in the number of replicas.
    """
    cell_keys = ["group", "width", "cell"]
    exploded = assigned_df.select("*", posexplode("cells").alias("visit", "cell"))
    primary_blocks, replica_blocks = (
        ceil(count_if(expr(cond)) / block_rows) for cond in ("visit = 0", "visit > 0")
    )
    n_blocks = when(count("*") > block_rows, primary_blocks + replica_blocks).otherwise(
        1
    )
    block_counts = exploded.groupBy(cell_keys).agg(
        primary_blocks.alias("resident_blocks"), n_blocks.alias("blocks")
    )
    joined = attach(
        exploded,
        materialize_lookup(block_counts.filter("resident_blocks > 0")),
        cell_keys,
        "inner",
    )
    replica_block_sql = "resident_blocks + pmod(low, blocks - resident_blocks)"
    block_id = expr(
        f"IF(visit = 0 OR blocks = 1, pmod(low, resident_blocks), {replica_block_sql})"
    )
    paired_blocks_sql = "sequence(0, IF(visit = 0, blocks, resident_blocks) - 1)"
    tile_ids = expr(
        f"transform({paired_blocks_sql}, met -> least(block, met) * blocks + greatest(block, met))"
    )
    return (
        joined.withColumn("block", block_id)
        .withColumn("tile", explode(tile_ids))
        .drop("visit", "resident_blocks")
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked point's link count and smallest connected node within a tile, without emitting pairs."""
    block_ids, copies, nodes = (
        tile[name].to_numpy() for name in ("block", "copies", "node")
    )
    cell, dim, tile_id, n_blocks = (
        tile[name][0].as_py() for name in ("cell", "width", "tile", "blocks")
    )
    is_diagonal = tile_id // n_blocks == tile_id % n_blocks
    unit_vectors = _normalize_vectors(tile["vector"].combine_chunks(), dim)
    cell_ids, offsets = flatten(tile["cells"].combine_chunks())
    primary_cells = cell_ids[offsets[:-1]]
    in_cell = np.zeros((len(primary_cells), cell_ids.max() + 1), bool)
    in_cell[offsets_to_group_ids(offsets), cell_ids] = True

    link_counts = np.zeros(len(primary_cells), np.int64)
    labels = np.arange(len(primary_cells))
    primary_rows = np.flatnonzero(primary_cells == cell)
    for chunk in np.split(
        primary_rows, range(_CHUNK_ROWS, len(primary_rows), _CHUNK_ROWS)
    ):
        left, right = np.nonzero(unit_vectors[chunk] @ unit_vectors.T >= min_cosine)
        left = chunk[left]
        # If a pair appears in both of its primary cells, count it only in the one with the lower id.
        should_count = np.where(
            primary_cells[right] == cell,
            left < right,
            (cell < primary_cells[right]) | ~in_cell[left, primary_cells[right]],
        )
        should_count &= is_diagonal | (block_ids[left] != block_ids[right])
        left = left[should_count]
        right = right[should_count]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        labels = merge_labels(labels, left, right)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    result = {
        "high": tile["high"],
        "low": tile["low"],
        "links": link_counts,
        "node": nodes,
        "parent": min_nodes[labels],
    }
    return pa.table(result).filter(link_counts > 0)
