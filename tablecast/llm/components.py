"""Connected components of an edge list, with a bounded number of edges in memory per task."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tablecast.operators.skew import attach
from tablecast.runtime import materialize_lookup, scratch_tables

EDGE_SCHEMA = "node long, parent long"
MAX_CONTRACTION_EDGES = 1_000_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of ``left[i]`` and ``right[i]``. Input and output labels are the smallest index in each set."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def connected_components(
    edges: DataFrame, max_edges: int = MAX_CONTRACTION_EDGES
) -> DataFrame:
    """Return each node with the smallest node in its component as ``parent``. The smallest node itself has no row.

    ``edges`` is a materialized table of undirected ``(node, parent)`` edges. Tasks contract ``max_edges`` at a time
    into stars. Between passes, each node's neighbours are relinked to its smallest neighbour (Kiveris et al., 2014).
    """
    materialized = edges
    with scratch_tables(edges.sparkSession) as materialize:
        while True:
            num_partitions = max(1, math.ceil(materialized.count() / max_edges))
            materialized = materialize(
                _contract_edges(
                    edges.select("node", "parent").distinct().coalesce(num_partitions),
                    max_edges,
                )
            )
            if _is_star_forest(materialized):
                return materialize_lookup(materialized)
            min_parents = materialize(
                materialized.groupBy("node").agg(F.min("parent").alias("low"))
            )
            relinked = materialized.join(min_parents, "node").selectExpr(
                "IF(parent > low, parent, node) AS node", "low AS parent"
            )
            joined = attach(
                relinked,
                min_parents.withColumnRenamed("node", "parent"),
                ["parent"],
                source=materialized,
            )
            edges = joined.selectExpr("node", "coalesce(low, parent) AS parent")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (end, parents, has_child)"
    )
    return (
        not endpoints.groupBy("end")
        .agg(expr("sum(parents) + max(has_child) AS roles"))
        .filter("roles > 1")
        .count()
    )


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component ID of ``node_col`` as ``output_col``. An isolated node is its own component."""
    joined = attach(
        df,
        components.select(col("node").alias(node_col), col("parent").alias(output_col)),
        [node_col],
    )
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def _contract_edges(edges: DataFrame, max_edges: int) -> DataFrame:
    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(batches)
        nodes, endpoints = np.unique(
            np.concatenate([batch["node"], batch["parent"]]), return_inverse=True
        )
        parents = nodes[merge_labels(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
        return pa.record_batch(
            {"node": nodes[parents < nodes], "parent": parents[parents < nodes]}
        )

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges >= max_edges:
                yield build_stars(buffer)
                buffer, num_edges = [], 0
        if buffer:
            yield build_stars(buffer)

    return edges.mapInArrow(contract_partition, EDGE_SCHEMA)
