import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablecast.llm.packing import (
    Piece,
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    pack_pieces,
)
from tablecast.llm.queries import packed_pieces, tokenizer_file
from tablecast.llm.tokenization import TextEncoder
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000a1.éß文😀",
    "  ",
    "\n\n",
    "'s",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_rows(
    rows: list[dict], key_col: str, offset_col: str
) -> dict[int, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        assert row[offset_col] == sum(
            previous["length"] for previous in groups[row[key_col]]
        )
        groups[row[key_col]].append(row)
    return groups


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    encoder = TextEncoder(Path(path).read_text("utf-8"), memo_bytes=4000)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()


def test_packs_every_token_exactly_once_with_little_padding(
    spark, medium_dir, corpus, ids_of
):
    pieces = packed_pieces(spark, medium_dir).toArrow().to_pylist()
    pieces_by_doc = group_rows(pieces, "doc_id", "start")
    for document in corpus:
        ids, doc_pieces = (
            np.array([*ids_of(document["text"]), 0], "<u4"),
            pieces_by_doc[document["doc_id"]],
        )
        assert (
            sum(piece["length"] for piece in doc_pieces)
            == doc_pieces[0]["doc_tokens"]
            == len(ids)
        )
        assert all(
            piece["ids_crc32"] == zlib.crc32(ids[piece["start"] :][: piece["length"]])
            for piece in doc_pieces
        )
    lengths = [
        sum(piece["length"] for piece in seq)
        for seq in group_rows(pieces, "sequence_id", "offset").values()
    ]
    assert max(lengths) <= 1024 and np.mean(lengths) > 0.995 * 1024


def test_edge_case_and_duplicate_rows_round_trip(documents, ids_of, as_on_a_cluster):
    texts = [*EDGE_CASE_TEXTS, "one", "no key"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 3, None]
    pieces_df = pack_examples(
        with_clashing_columns(documents(texts, doc_ids), "start"),
        tokenizer_file(),
        max_gap=8,
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(pieces_df).collect()
    }
    assert all(len(ids).bit_count() == 1 for ids in sequences.values())
    restored = [
        (
            str(group[0]["doc_id"]),
            [
                i
                for p in group
                for i in sequences[p["sequence_id"]][p["offset"] :][: p["length"]]
            ],
        )
        for group in group_rows(
            pieces_df.toArrow().to_pylist(), "example_id", "start"
        ).values()
    ]
    assert sorted(restored) == sorted(
        (str(doc_id), [*ids_of(text), 0]) for doc_id, text in zip(doc_ids, texts)
    )


def test_instruction_examples_are_packed_within_limits_without_splitting(frame, ids_of):
    # Synthetic prompts and answers.
    rng = random.Random(0)
    limits = SequenceLimits(tokens=256, segments=6, loss_tokens=100)
    rows = [
        (
            i,
            generate_text(i, rng.randint(0, 25)) or None,
            generate_text(-i, rng.randint(0, 15)),
        )
        for i in range(1500)
    ]
    examples_df = frame("doc_id long, question string, text string", rows).coalesce(1)
    pieces = (
        pack_examples(examples_df, tokenizer_file(), limits, prompt="question")
        .toArrow()
        .to_pylist()
    )
    assert {p["doc_id"]: p["loss_tokens"] for p in pieces} == {
        i: len(ids_of(answer)) + 1 for i, _, answer in rows
    }
    sequences = group_rows(pieces, "sequence_id", "offset").values()
    utilization = np.divide(
        [
            np.sum([(p["length"], 1, p["loss_tokens"]) for p in seq], 0)
            for seq in sequences
        ],
        (256, 6, 100),
    )
    assert (
        len(pieces) == len(rows)
        and utilization.max() <= 1
        and utilization.mean(axis=0).max() > 0.93
    )


def test_packs_complementary_examples_together_and_splits_oversized_examples():
    def pack_and_get_keys(sizes: list[tuple[int, int]]) -> list[list[int]]:
        pieces = [
            Piece(i, i, length, 0, prompt_len, bytes(4 * length))
            for i, (length, prompt_len) in enumerate(sizes)
        ]
        return [
            [piece.key for piece in sequence]
            for sequence in pack_pieces(pieces, SequenceLimits(100, 4, 50), None)
        ]

    assert pack_and_get_keys([(50, 45), (50, 45), (50, 5), (50, 5)]) == [[2, 0], [3, 1]]
    assert pack_and_get_keys([(160, 10)]) == [[0], [0], [0]]


def test_empty_table(documents):
    assert pack_examples(documents([]), tokenizer_file()).collect() == []
