"""Training data cached as blocks of uint8 bin indices, which a tree learner scans once per tree level.

Examples have the columns ``values`` (an array of finite numbers), ``label`` and ``draw``, a hash that identifies the
row. All randomness is derived from that hash, so no model depends on how its rows are partitioned.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import NamedTuple, Self, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    shiftleft,
    spark_partition_id,
    xxhash64,
)

from tablecast.runtime import get_checkpoint_root
from tablecast.sources.folders import remove_dir

# Bin indices of shape (features, rows), row hashes, and labels keyed by each model that trains on these rows.
Block = tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]
# Feature values of shape (features, rows), row hashes and labels.
Part = tuple[np.ndarray, np.ndarray, np.ndarray]
Sums = dict[int, np.ndarray]
Scan = Callable[[Callable[[Iterator[Block]], Sums]], Sums]
Result = TypeVar("Result")

EDGE_SAMPLE_VALUES = 1 << 20
BLOCK_BYTES = 4 << 20
MIN_TASK_BYTES = 8 << 20
MAX_TASK_BYTES = 128 << 20
UPDATES_PER_CHECKPOINT = 20
_RESULTS_PER_MERGE = 64
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
_CHUNK_SCHEMA = (
    "set_no BIGINT, piece_no BIGINT, bins BINARY, draws BINARY, labels BINARY"
)


def feature_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length arrays to a matrix of shape (features, rows)."""
    return np.ascontiguousarray(
        np.asarray(pc.list_flatten(values)).reshape(len(values), -1).T
    )


def fit_edges(
    examples_df: DataFrame, distinct_count: int, width: int, bins: int
) -> list[np.ndarray]:
    """Fit each feature's upper bin edges at quantiles of a sample of about :data:`EDGE_SAMPLE_VALUES` values."""
    sample_df = (
        examples_df.filter(in_edge_sample(distinct_count, width))
        .dropDuplicates(["draw"])
        .select("values")
    )
    return [
        quantile_edges(column, bins)
        for column in feature_matrix(sample_df.toArrow()["values"])
    ]


def in_edge_sample(distinct_count: int, width: int) -> Column:
    """Return a predicate on ``draw`` that selects the sample used to fit bin edges."""
    stride = max(1, math.ceil(distinct_count * width / EDGE_SAMPLE_VALUES))
    return pmod(xxhash64("draw"), lit(stride)) == 0


def quantile_edges(sample: np.ndarray, bins: int) -> np.ndarray:
    """Compute the upper bin edges for the sampled values of one feature."""
    values, counts = np.unique(sample, return_counts=True)
    edges = np.append((values[:-1] + values[1:]) / 2, values[-1])
    if len(edges) < bins:
        return edges
    # Cap the counts so that a very frequent value takes one bin and leaves the rest for other values.
    cum_counts = np.minimum(counts, len(sample) / bins).cumsum()
    return edges[
        np.unique(
            np.searchsorted(cum_counts, np.arange(1, bins) * cum_counts[-1] / bins)
        )
    ]


def _default_view(batch: pa.RecordBatch) -> list[Part]:
    return [
        (
            feature_matrix(batch["values"]),
            np.asarray(batch["draw"]),
            np.asarray(batch["label"], float),
        )
    ]


class Examples(NamedTuple):
    """A training set with its own bin edges and the IDs of the models that each get a copy of its labels.

    ``view`` extracts the examples from a batch of ``columns``. Sets with the same ``rows`` share a single read.
    """

    rows: DataFrame
    row_count: int
    edges: Sequence[np.ndarray]
    models: Sequence[int] = (0,)
    view: Callable[[pa.RecordBatch], Iterable[Part]] = _default_view
    columns: tuple[str, ...] = ("values", "draw", "label")


class BinnedRows:
    """Binned example sets with the same feature count, scanned together and cached within a ``with`` block.

    Each set gets a range of partitions proportional to its row count, so a task aggregates for only a few models.
    """

    def __init__(self, *sets: Examples):
        spark = sets[0].rows.sparkSession
        self.width = len(sets[0].edges)
        row_offsets = np.cumsum([0, *(example_set.row_count for example_set in sets)])
        total_bytes = int(row_offsets[-1]) * self.width
        get_checkpoint_root(spark)
        parallelism = max(
            1,
            min(
                spark.sparkContext.defaultParallelism,
                math.ceil(total_bytes / MIN_TASK_BYTES),
            ),
        )
        self._tasks = parallelism * max(
            1, math.ceil(total_bytes / (parallelism * MAX_TASK_BYTES))
        )
        task_ranges = pairwise(
            (row_offsets * self._tasks / max(1, row_offsets[-1])).tolist()
        )
        by_source = groupby(
            zip(sets, task_ranges), lambda pair: (id(pair[0].rows), pair[0].columns)
        )
        chunks_df = reduce(
            DataFrame.union,
            (_assign_chunks_to_tasks(*zip(*group)) for _, group in by_source),
        )
        self.blocks = chunks_df.repartitionById(self._tasks, "task").rdd.mapPartitions(
            partial(_iter_blocks, self.width)
        )
        self._cached = [self.blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        self._checkpointed = []
        self._spark = spark
        self._updates = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def total(self, aggregate_fn: Callable[[Iterator[Block]], Sums]) -> Sums:
        """Apply ``aggregate_fn`` to each partition's blocks and sum the resulting arrays by key."""
        depth = max(1, math.ceil(math.log(self._tasks, _RESULTS_PER_MERGE)))
        partial_sums = self.blocks.mapPartitions(lambda blocks: [aggregate_fn(blocks)])
        sums = partial_sums.treeReduce(_merge_sums, depth)
        self._release(keep=1)
        return sums

    def scanning(self, func: Callable[[Scan], Result]) -> Result:
        """Run ``func``, which calls :meth:`total` repeatedly.

        Data that fits in one partition is faster to scan than a job is to launch, so all its scans run in one job.
        """

        def run_in_task(blocks: Iterator[Block]) -> Result:
            local_blocks = list(blocks)
            return func(lambda aggregate_fn: aggregate_fn(iter(local_blocks)))

        return func(self.total) if self._tasks > 1 else self.total(run_in_task)

    def update(self, update_fn: Callable[[Block], Block]) -> None:
        """Apply ``update_fn`` to every block during the next scan, dropping blocks left without any model."""
        self.blocks = (
            self.blocks.map(update_fn)
            .filter(lambda block: block[2])
            .persist(StorageLevel.MEMORY_AND_DISK_DESER)
        )
        self._cached.append(self.blocks)
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self.blocks.checkpoint()
            self._checkpointed.append(self.blocks)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            if checkpoint_dir := self._checkpointed.pop(0).getCheckpointFile():
                remove_dir(self._spark, checkpoint_dir)


def _merge_sums(ours: Sums, theirs: Sums) -> Sums:
    return ours | {
        key: ours[key] + sums if key in ours else sums for key, sums in theirs.items()
    }


def _assign_chunks_to_tasks(
    sets: Sequence[Examples], task_ranges: Sequence[tuple[float, float]]
) -> DataFrame:
    bin_batches = partial(
        _iter_binned_chunks, [example_set._replace(rows=None) for example_set in sets]
    )
    chunks_df = (
        sets[0].rows.select(*sets[0].columns).mapInArrow(bin_batches, _CHUNK_SCHEMA)
    )
    # Multiples of the golden ratio spread any number of chunks evenly over a task range.
    fraction = (
        (shiftleft(spark_partition_id().cast("long"), 33) + col("piece_no"))
        * _GOLDEN_RATIO
        % 1
    )
    task_ids = F.array(
        *((start + fraction * (end - start)).cast("int") for start, end in task_ranges)
    )
    model_ids = F.array(*(lit(list(example_set.models)) for example_set in sets))
    return chunks_df.withColumns(
        {"models": model_ids[col("set_no")], "task": task_ids[col("set_no")]}
    )


def _iter_binned_chunks(
    sets: Sequence[Examples], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_counts = Counter()
    for batch in filter(len, batches):
        for set_index, example_set in enumerate(sets):
            for values, row_hashes, labels in example_set.view(batch):
                bins = np.array(
                    list(map(np.searchsorted, example_set.edges, values)), np.uint8
                )
                arrays = {
                    "bins": bins,
                    "draws": row_hashes.astype(np.uint32),
                    "labels": labels,
                }
                serialized = {name: [array.tobytes()] for name, array in arrays.items()}
                yield pa.record_batch(
                    {
                        "set_no": [set_index],
                        "piece_no": [chunk_counts[set_index]],
                        **serialized,
                    }
                )
                chunk_counts[set_index] += 1


def _iter_blocks(width: int, pieces: Iterable[Row]) -> Iterator[Block]:
    def flush_buffer(model_ids: tuple[int, ...]) -> Block:
        bins, row_hashes, labels = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*buffers.pop(model_ids))
        )
        del buffered_bytes[model_ids]
        return bins, row_hashes, dict.fromkeys(model_ids, labels)

    buffers = defaultdict(list)
    buffered_bytes = Counter()
    for chunk in pieces:
        model_ids, row_hashes = tuple(chunk.models), np.frombuffer(
            chunk.draws, np.uint32
        )
        bins = np.frombuffer(chunk.bins, np.uint8).reshape(width, len(row_hashes))
        buffers[model_ids].append((bins, row_hashes, np.frombuffer(chunk.labels)))
        buffered_bytes[model_ids] += bins.size
        if buffered_bytes[model_ids] >= BLOCK_BYTES:
            yield flush_buffer(model_ids)
    yield from map(flush_buffer, list(buffers))
