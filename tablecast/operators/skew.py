"""Skew-aware joins and shuffles.

Hot keys are detected by sampling the key columns. Sampling only affects partitioning, never the results.
"""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tablecast.functions.sqltext import quoted
from tablecast.runtime import SEED, get_shuffle_partitions

HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 200
TASK_ROWS = 500_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALTS_PER_PARTITION = 8
_SALT = "_salt"
_BLOOM_FILTER_WORDS = 1 << 18


def get_repartition_args(
    rows: DataFrame, row_count: int | None = None
) -> tuple[int, ...]:
    """Return ``(num_partitions,)`` targeting up to :data:`TASK_ROWS` rows per task, or ``()`` if one task is enough.

    Adaptive query execution (AQE) only coalesces the session's shuffle partitions, based on compressed size, so
    per-task sorts would otherwise grow with the table. Triggers a count unless a ``row_count`` estimate is given.
    """
    row_count = rows.count() if row_count is None else row_count
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        (cores * math.ceil(row_count / (cores * TASK_ROWS)),)
        if row_count > TASK_ROWS
        else ()
    )


def spread_by(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, using the partition count from :func:`get_repartition_args`."""
    return rows.repartition(*get_repartition_args(rows, row_count), *map(quoted, keys))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with roughly :data:`HOT_KEY_ROWS` rows or more, or None if there are none.

    Only the :data:`MAX_HOT_KEYS` most frequent keys are included; the rest are too small to cause significant skew.
    """
    key_hash = xxhash64(
        *(col(quoted(key)).cast(rows.schema[key].dataType) for key in keys)
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    counts = (
        rows.select(key_hash.alias("key")).sample(fraction, SEED).groupBy("key").count()
    )
    hot_keys = (
        counts.filter(f"count >= {HOT_KEY_ROWS * fraction}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    return key_hash.isin([row.key for row in hot_keys]) if hot_keys else None


def deduplicate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate hot-key rows map-side, before a shuffle by ``keys`` that has no partial aggregation.

    Other rows pass through unchanged, which avoids an extra full-table shuffle for deduplication.
    """
    is_hot = find_hot_keys(rows, keys)
    return (
        rows
        if is_hot is None
        else rows.filter(~is_hot).union(rows.filter(is_hot).distinct())
    )


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup with one or a few rows per key. ``how`` is left, inner, left_semi or left_anti.

    Uses a broadcast join if the lookup is within the session's broadcast threshold. Otherwise, hot keys are salted
    across all shuffle partitions and their lookup rows are replicated per salt. AQE handles skew in a plain join of
    two stored tables, but not when one side is aggregated on the join keys.

    Hot keys are detected in ``rows``. Pass its ``source`` table to sample instead if ``rows`` is costly to recompute.
    """
    keys = list(keys)
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    is_hot = (
        None
        if rows.isStreaming
        else find_hot_keys(rows if source is None else source, keys)
    )
    if is_hot is None:
        return rows.join(lookup, keys, how)

    num_salts = when(
        is_hot, _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted_rows = rows.withColumn(
        _SALT, pmod(F.hash(*map(quoted, rows.columns)), num_salts)
    )
    salted_lookup = lookup.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(salted_lookup, [*keys, _SALT], how).drop(_SALT)


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``keys`` may be in ``lookup`` (or the rest, with ``left_anti``) without shuffling ``rows``.

    Keys are hashed into a fixed-size broadcast bitmap and must have the same types on both sides. A saturated bitmap
    simply matches every row.
    """
    word_col, bits_col = (f"_{uuid.uuid4().int}" for _ in range(2))
    key_hash = xxhash64(*map(quoted, keys))
    word_index = shiftright(key_hash, 6).bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    return rows.join(
        broadcast(bitmap),
        (word_index == col(word_col)) & (mask.bitwiseAND(col(bits_col)) != 0),
        how,
    )
