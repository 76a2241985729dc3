"""Exact substring deduplication: sort suffixes to remove every long byte string that is repeated in a corpus.

A full suffix array is many times the size of its corpus, so only anchored suffixes (about 1%) are sorted, and only if
their leading n-gram occurs at least twice. Identical windows have identical anchors, so the result is exact.

Suffixes are bucketed by n-gram. A bucket too large for one task is sorted in parts. Each part forwards one occurrence
of each distinct window to the next pass, which buckets them again using new anchors.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    expr,
    inline,
    length,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tablecast.llm.anchors import ANCHOR_SCHEMA, MATCH_SCHEMA, AnchorSelector
from tablecast.llm.arrays import binary_array, sizes_to_offsets, list_array
from tablecast.llm.frames import (
    Columns,
    Materializer,
    join_sparse_lookup,
    map_groups,
    map_slices,
    possibly_in,
    text_or_empty,
    temp_column_name,
    with_computed_columns,
)
from tablecast.llm.texts import Texts
from tablecast.operators.skew import attach
from tablecast.runtime import materialize_lookup, scratch_tables

MIN_LENGTH = 400
BUCKET_ROWS = 8192
_NARROWING = 8
_RESULT_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"
)


def remove_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    text: str = "text",
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_length`` bytes that occurs more than once.

    All occurrences are removed, across rows or within one text, including overlapping ones; a match never spans two
    texts. Adds ``n_bytes``, ``removed`` (maximal ``(start, end)`` spans) and ``kept_bytes``, which may contain partial
    characters at span boundaries. Null text is treated as empty. Duplicate rows count as repeats, so all their bytes
    are removed unless they are shorter than ``min_length``. No other column is read.
    """
    if min_length < 1 or bucket_rows < 2:
        raise ValueError(
            "A repeat needs at least one byte, and a bucket at least two rows"
        )
    text_id = temp_column_name()
    spans = temp_column_name()
    content = text_or_empty(text).cast("binary")
    texts = docs.select(
        _content_hash(content).alias("text_id"),
        lit(0).alias("start"),
        content.alias("content"),
    )
    texts = texts.filter(length("content") >= min_length)
    with scratch_tables(docs.sparkSession) as store:
        sizes = store(texts.select("text_id", "start", length("content").alias("end")))
        # Identical texts are deduplicated before the sort, so detect exact duplicates by their count.
        duplicates = (
            sizes.groupBy(sizes.columns).count().filter("count > 1").drop("count")
        )
        all_spans = reduce(
            DataFrame.union,
            _find_repeated_spans(texts, min_length, bucket_rows, store),
            duplicates,
        )
        by_text = (
            all_spans.groupBy("text_id")
            .agg(collect_set(array("start", "end")))
            .toDF(text_id, spans)
        )
        keyed = docs.withColumn(text_id, _content_hash(content))
        joined = join_sparse_lookup(
            keyed,
            materialize_lookup(by_text),
            text_id,
            sizes.select("text_id").toDF(text_id),
        )
    return with_computed_columns(
        joined, _remove_spans, _RESULT_SCHEMA, content, col(spans)
    ).drop(text_id, spans)


def _content_hash(content: Column) -> Column:
    return unhex(substring(sha2(content, 256), 1, 32))


def _find_repeated_spans(
    segments: DataFrame, min_length: int, bucket_rows: int, store: Materializer
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``(text_id, start, end)`` spans that together cover all repeats among distinct texts."""
    for level in count():
        selector = AnchorSelector(
            min_length, max(1, min_length // 2 // _NARROWING**level), seed=level
        )
        anchors = store(
            map_slices(segments, "content", selector.anchors, ANCHOR_SCHEMA)
        )
        yield anchors.filter("gram IS NULL").select("text_id", "start", "end")
        contexts = _bucket_shared_contexts(
            segments, anchors.filter("gram IS NOT NULL"), bucket_rows, store
        )
        matches = store(map_groups(contexts, "bucket", selector.matches, MATCH_SCHEMA))
        yield matches.filter("content IS NULL").drop("content")
        segments = matches.filter("content IS NOT NULL").drop("end")
        if segments.isEmpty():
            return


def _bucket_shared_contexts(
    segments: DataFrame, anchors: DataFrame, bucket_rows: int, store: Materializer
) -> DataFrame:
    """Return the contexts of anchors whose n-gram occurs at multiple positions, in buckets of bounded size."""
    pos_hash = xxhash64("text_id", "anchor")
    n_parts = ceil(F.count("*") / bucket_rows)
    ngrams = anchors.groupBy("gram").agg(
        n_parts.alias("parts"), (F.min(pos_hash) < F.max(pos_hash)).alias("shared")
    )
    ngrams = store(ngrams.filter("shared").drop("shared"))

    bucket = col("gram").bitwiseXOR(pmod(pos_hash, "parts"))
    request = struct(
        "start",
        "anchor",
        "end",
        bucket.alias("bucket"),
        (col("parts") > 1).alias("partial"),
    )
    shared_anchors = attach(
        possibly_in(anchors, ngrams, "gram"), ngrams, ["gram"], "inner", anchors
    )
    requests = store(
        shared_anchors.groupBy("text_id", "segment").agg(
            collect_set(request).alias("requests")
        )
    )

    candidate_segments = possibly_in(segments, requests, "text_id").withColumnRenamed(
        "start", "segment"
    )
    joined = candidate_segments.dropDuplicates(["text_id", "segment"]).join(
        requests, ["text_id", "segment"]
    )
    # Extract contexts before exploding the rows, so that a long text is not copied once per anchor.
    substring_sql = "substring(content, request.start - segment + 1, request.end - request.start) AS content"
    context_sql = f"struct(request.bucket, request.partial, request.start, request.anchor, {substring_sql})"
    return joined.select(
        "text_id", inline(expr(f"transform(requests, request -> {context_sql})"))
    )


def _remove_spans(contents: pa.Array, spans: pa.Array) -> Columns:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    texts = Texts.of(contents)
    row_ids = spans.value_parent_indices().to_numpy()
    # Pad each text by one position so that spans from adjacent texts are not merged.
    offsets = texts.bounds + np.arange(len(texts.bounds))
    starts, ends = np.sort(
        spans.flatten().flatten().to_numpy().reshape(-1, 2).T + offsets[row_ids]
    )
    is_new_span = starts > np.append(-1, ends)[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    row_ids = row_ids[is_new_span]
    lengths = np.diff(
        np.column_stack((starts - row_ids, ends - row_ids)).ravel(),
        prepend=0,
        append=len(texts.data),
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    merged_spans = pa.StructArray.from_arrays(
        [starts - offsets[row_ids], ends - offsets[row_ids]], ["start", "end"]
    )
    span_offsets = np.searchsorted(row_ids, np.arange(len(texts.bounds)))
    return {
        "n_bytes": np.diff(texts.bounds),
        "removed": list_array(merged_spans, span_offsets),
        "kept_bytes": binary_array(
            texts.data[keep_mask],
            texts.bounds - sizes_to_offsets(ends - starts)[span_offsets],
        ),
    }
