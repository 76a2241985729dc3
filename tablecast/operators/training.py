"""Deterministic partitioning of training data for MLlib."""

import math

from pyspark.sql import DataFrame

MIN_TASK_ROWS = 4_000
MAX_TASK_ROWS = 1_000_000


def partition_for_training(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition based only on ``keys`` and ``row_count``. Callers must then sort within partitions.

    MLlib seeds its sampling per partition, so fixed partitioning gives the same model regardless of storage order or
    session config, and the same samples when a lost partition is recomputed. A fit runs hundreds of stages, so the
    partition count and size both double each time the input quadruples, up to :data:`MAX_TASK_ROWS` rows per task.
    """
    num_partitions = 2 ** int(math.log2(max(1, row_count // MIN_TASK_ROWS)) / 2)
    return df.repartition(
        max(num_partitions, math.ceil(row_count / MAX_TASK_ROWS)), *keys
    )
