"""Pack examples into training sequences under simultaneous limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011): one sequence is open at a time, and
it takes the pending piece whose demand vector best aligns with the remaining capacity.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import batched, count
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from tablecast.llm.frames import (
    arrow_schema,
    column,
    record_batch,
    release_memory,
    text_or_empty,
    text_slices,
)
from tablecast.llm.tokenization import TextEncoder

POOL_PIECES = 1024
_ID_TYPE = np.dtype("<u4")
_TASK_BITS = 36
_ENCODE_BATCH_BYTES = 3 << 20
_SEQUENCES_PER_BATCH = 1024
_PIECE_FIELDS = (
    "example_id long, example_tokens long, start long, length long, loss_tokens long, token_ids binary, "
    "sequence_id long, offset long"
)


@dataclass(frozen=True)
class SequenceLimits:
    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit of a sequence must be at least 1")


@dataclass
class Piece:
    """A contiguous token span from one example. The first ``prompt_tokens`` are excluded from the loss."""

    key: Any
    example_id: int
    example_tokens: int
    start: int
    prompt_tokens: int
    token_ids: memoryview | bytes

    @property
    def length(self) -> int:
        return len(self.token_ids) // _ID_TYPE.itemsize

    @property
    def loss_tokens(self) -> int:
        return self.length - self.prompt_tokens

    def longest_head(self, max_tokens: int, max_loss_tokens: int) -> int:
        """Return the length of the longest prefix that fits both limits."""
        return int(min(self.length, max_tokens, self.prompt_tokens + max_loss_tokens))

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        metadata = self.key, self.example_id, self.example_tokens
        prompt = min(self.prompt_tokens, length)
        byte_offset = length * _ID_TYPE.itemsize
        head = Piece(*metadata, self.start, prompt, bytes(self.token_ids[:byte_offset]))
        return head, Piece(
            *metadata,
            self.start + length,
            self.prompt_tokens - prompt,
            self.token_ids[byte_offset:],
        )


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(),
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    eos_token_id: int = 0,
    max_gap: int | None = None,
) -> DataFrame:
    """Tokenize and pack all examples without a shuffle, and return one row per packed piece.

    An example consists of its ``prompt`` tokens (excluded from the loss), its ``text`` tokens and ``eos_token_id``. It
    is split only if it exceeds a limit on its own or, if ``max_gap`` is set, to fill a larger gap no whole piece fits.

    Each row has the example's ``key`` (under that name), ``example_id`` and ``example_tokens``; the piece's ``start``
    in the example, ``length``, ``loss_tokens`` (counted from its end) and ``token_ids`` (little-endian uint32); and its
    ``sequence_id`` and ``offset`` in that sequence, where pieces are contiguous. Other input columns are dropped.

    A null text or prompt is treated as empty, so every row yields at least ``eos_token_id``. Rows with duplicate or
    null keys are packed separately, each with its own ``example_id``. Ties go to the earliest piece. Sequences never
    span tasks, so a failed task can be retried independently; the layout depends on the input partitioning.
    """
    rows = examples.select(
        column(key).alias("key"),
        text_or_empty(text).alias("text"),
        (text_or_empty(prompt) if prompt else lit("")).alias("prompt"),
    )
    schema = f"key {rows.schema['key'].dataType.simpleString()}, {_PIECE_FIELDS}"
    batch_schema = arrow_schema(schema)
    # Workers cache broadcast values across tasks, so the encoder and its word cache are reused too.
    tokenizer_bc = examples.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = TextEncoder(
                tokenizer_bc.value["definition"]
            )
        first_id = TaskContext.get().partitionId() << _TASK_BITS
        tokenized = _tokenize(
            batches, tokenizer_bc.value["encoder"], eos_token_id, count(first_id)
        )
        for sequences in batched(
            enumerate(pack_pieces(tokenized, limits, max_gap), first_id),
            _SEQUENCES_PER_BATCH,
        ):
            packed_rows = [
                row
                for indexed_sequence in sequences
                for row in _pieces_to_rows(*indexed_sequence)
            ]
            yield record_batch(
                dict(zip(batch_schema.names, zip(*packed_rows), strict=True)),
                batch_schema,
            )

    return rows.mapInArrow(pack_partition, schema).withColumnRenamed("key", key)


def assemble_sequences(
    pieces: DataFrame, length: int = SequenceLimits.tokens
) -> DataFrame:
    """Aggregate the output of :func:`pack_examples` into one row per sequence.

    Each row has ``token_ids``, ``segment_lengths`` and ``segment_loss_tokens``. Token ids are zero-padded to
    ``length`` unless the token count is a power of two.
    """
    segments = sort_array(
        collect_list(struct("offset", "length", "loss_tokens", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        segments.alias("segments"), F.sum("length").alias("tokens")
    )
    padded_bytes = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(length)
        * _ID_TYPE.itemsize
    )
    token_ids = aggregate(
        "segments.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        rpad(token_ids, padded_bytes.cast("int"), lit(b"\0")).alias("token_ids"),
        col("segments.length").alias("segment_lengths"),
        col("segments.loss_tokens").alias("segment_loss_tokens"),
    )


def pack_pieces(
    examples: Iterable[Piece], limits: SequenceLimits, max_gap: int | None
) -> Iterator[list[Piece]]:
    """Pack a stream of whole examples, buffering :data:`POOL_PIECES` pieces at a time."""
    pool, n_carried_over = [], 0
    for remainder in examples:
        while remainder.length:
            piece, remainder = remainder.split(
                remainder.longest_head(limits.tokens, limits.loss_tokens)
            )
            if piece.length == limits.tokens:
                yield [piece]
            else:
                pool.append(piece)
            if len(pool) >= POOL_PIECES + n_carried_over:
                *finished, pool = _pack_pool(pool, limits, max_gap)
                n_carried_over = len(pool)
                yield from finished
    if pool:
        yield from _pack_pool(pool, limits, max_gap)


def _pack_pool(
    pool: list[Piece], limits: SequenceLimits, max_gap: int | None
) -> Iterator[list[Piece]]:
    capacity = np.array(astuple(limits), float)
    demands = np.array(
        [(piece.length, 1, piece.loss_tokens) for piece in pool], float
    ).T.copy()
    # Normalize demands and remaining space by capacity, and give scarce dimensions more weight.
    weights = demands.mean(axis=1) / capacity**3
    pending = np.ones(len(pool), bool)
    while pending.any():
        sequence, remaining = [], capacity.copy()
        while remaining[0] and remaining[1] and pending.any():
            scores = (weights * remaining) @ demands * pending
            feasible_scores = scores * (
                (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if feasible_scores[best := feasible_scores.argmax()]:
                piece, pending[best] = pool[best], False
            else:
                best = scores.argmax()
                gap = pool[best].longest_head(remaining[0], remaining[2])
                if max_gap is None or gap <= max_gap:
                    break
                piece, pool[best] = pool[best].split(gap)
                demands[:, best] -= (piece.length, 0, piece.loss_tokens)
            sequence.append(piece)
            remaining -= (piece.length, 1, piece.loss_tokens)
        yield sequence


def _tokenize(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    eos_token_id: int,
    example_ids: Iterator[int],
) -> Iterator[Piece]:
    def encode(strings: pa.Array) -> Iterator[np.ndarray]:
        for chunk in text_slices(strings, _ENCODE_BATCH_BYTES):
            ids, offsets = encoder.encode(strings[chunk])
            release_memory()
            yield from np.split(ids, offsets[1:-1])

    eos = np.array([eos_token_id], _ID_TYPE)
    for batch in batches:
        for key, prompt, text in zip(
            batch["key"].to_pylist(), encode(batch["prompt"]), encode(batch["text"])
        ):
            ids = np.concatenate((prompt, text, eos), dtype=_ID_TYPE)
            yield Piece(
                key,
                next(example_ids),
                len(ids),
                0,
                len(prompt),
                ids.view(np.uint8).data,
            )


def _pieces_to_rows(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        metadata = piece.key, piece.example_id, piece.example_tokens
        yield *metadata, piece.start, piece.length, piece.loss_tokens, piece.token_ids, sequence_id, offset
        offset += piece.length
