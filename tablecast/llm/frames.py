"""Helpers for running NumPy code on DataFrames in corpus operators, and joins that avoid shuffling long texts."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablecast.functions.sqltext import quoted
from tablecast.llm.arrays import sizes_to_offsets, chunk_offsets
from tablecast.operators.skew import attach, apply_bloom_filter

Columns = Mapping[str, np.ndarray | pa.Array | list]
Materializer = Callable[[DataFrame], DataFrame]

SLICE_BYTES = 1 << 20
GROUP_BATCH_ROWS = 4096
GROUP_BATCH_BYTES = 2 << 20
_ROW_BYTES = 64


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or spaces."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    return coalesce(column(name).cast("string"), lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def release_memory() -> None:
    """Release unused memory to the OS. A reused worker would otherwise retain its peak memory from earlier tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, about ``slice_bytes`` each, so working memory is independent of Arrow batch size."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    yield from (
        slice(*bounds)
        for bounds in pairwise(
            chunk_offsets(sizes_to_offsets(lengths), slice_bytes).tolist()
        )
    )
    release_memory()


def with_computed_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of ``inputs``. The first input must be text."""
    output_schema = arrow_schema(schema)

    def compute_slices(*arrays: pa.Array) -> pa.Array:
        chunks = [
            func(*(array[row_slice] for array in arrays))
            for row_slice in text_slices(arrays[0])
        ]
        return pa.concat_batches(
            [record_batch(chunk, output_schema) for chunk in chunks]
        ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on one of its outputs.
    compute_udf = arrow_udf(
        compute_slices, StructType.fromDDL(schema)
    ).asNondeterministic()
    result_col = temp_column_name()
    computed = df.withColumn(result_col, compute_udf(*inputs))
    return computed.withColumns(
        {name: col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def map_slices(
    df: DataFrame, text_col: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Flat-map ``func`` over slices of ``df``, each holding a bounded amount of ``text_col`` data."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch[text_col]):
                yield record_batch(func(batch[row_slice]), output_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Repartition by an integer ``key`` and call ``func`` with batches of complete groups and their offsets.

    Batching avoids one Python call per group for millions of small groups. The caller must bound each group's size.
    """
    output_schema = arrow_schema(schema)

    def process_complete_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = batch[key].to_numpy()
        offsets = np.concatenate(
            ([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)])
        )
        max_rows = min(
            GROUP_BATCH_ROWS, 1 + GROUP_BATCH_BYTES * len(batch) // batch.nbytes
        )
        for start, end in pairwise(chunk_offsets(offsets, max_rows)):
            chunk = batch[offsets[start] : offsets[end]]
            yield record_batch(
                func(chunk, offsets[start : end + 1] - offsets[start]), output_schema
            )

    def split_boundary_groups(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        keys = batch[key].to_numpy()
        split_points = {
            0,
            np.searchsorted(keys, keys[0], "right"),
            np.searchsorted(keys, keys[-1]),
            len(keys),
        }
        return [batch[start:end] for start, end in pairwise(sorted(split_points))]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Only a batch's first and last groups can span batches, so no other groups need to be copied.
        runs = groupby(
            chain.from_iterable(map(split_boundary_groups, filter(len, batches))),
            lambda chunk: chunk[key][0].as_py(),
        )
        for _, chunks in runs:
            first, *rest = chunks
            yield from process_complete_groups(
                pa.concat_batches([first, *rest]) if rest else first
            )
        release_memory()

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def possibly_in(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Bloom-filter to rows whose ``key`` may be in ``lookup`` (or the rest, with ``left_anti``), without a shuffle."""
    return apply_bloom_filter(df, lookup, [key], how)


def join_sparse_lookup(
    df: DataFrame, lookup: DataFrame, key: str, source: DataFrame | None = None
) -> DataFrame:
    """Left-join a materialized lookup that matches a minority of wide rows; the other rows bypass the shuffle.

    Hot keys are salted. Pass ``source`` to detect them there when the join keys of ``df`` are expensive to compute.
    """
    joined = attach(
        possibly_in(df, lookup, key),
        lookup,
        [key],
        source=df if source is None else source,
    )
    return possibly_in(df, lookup, key, "left_anti").unionByName(
        joined, allowMissingColumns=True
    )


def bounded_sample(
    df: DataFrame, sample_key: Column, size: Column, max_rows: int, max_size: int
) -> DataFrame:
    """Return the rows with the lowest ``sample_key``, up to ``max_rows`` and a total ``size`` of ``max_size``.

    Rows are deduplicated by sample key. Only keys and sizes are ranked, to avoid shuffling unselected wide rows.
    """
    key_col = temp_column_name()
    sizes = (
        df.groupBy(sample_key.alias(key_col))
        .agg(F.max(size).alias("size"))
        .where(col("size") <= max_size)
    )
    running_total = F.sum("size").over(Window.partitionBy(lit(0)).orderBy(key_col))
    sampled = (
        sizes.orderBy(key_col)
        .limit(max_rows)
        .withColumn("total", running_total)
        .where(col("total") <= max_size)
    )
    return (
        df.join(broadcast(sampled.select(key_col)), sample_key == col(key_col))
        .dropDuplicates([key_col])
        .drop(key_col)
    )
