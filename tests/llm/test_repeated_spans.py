import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablecast.llm.anchors import AnchorSelector
from tablecast.llm.queries import repeated_span_report
from tablecast.llm.repeated_spans import remove_repeated_spans
from tablecast.llm.suffix_sort import MODULUS, SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    with_clashing_columns,
)


def reference_span_removal(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple], bytes]]:
    """Return each text's removed spans and remaining bytes by counting all sliding windows of ``length`` bytes."""
    contents = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [hash(content[i : i + length]) for i in range(len(content) - length + 1)]
        for content in contents
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    results = []
    for content, doc_hashes in zip(contents, hashes_by_doc):
        duplicate_mask = np.zeros(len(content), bool)
        for start in (
            i for i, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            duplicate_mask[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                list(map(tuple, spans)),
                np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return results


def extract_removal_results(rows: list[dict]) -> list[tuple[list[tuple], bytes]]:
    return [
        ([tuple(span.values()) for span in row["removed"]], row["kept_bytes"])
        for row in rows
    ]


def test_report_matches_brute_force_reference(spark, medium_dir, corpus):
    expected = reference_span_removal([row["text"] for row in corpus], 400)
    rows = collect_sorted(repeated_span_report(spark, medium_dir))
    for row, document, (spans, kept_bytes) in zip(rows, corpus, expected, strict=True):
        size = len(document["text"].encode())
        assert list(row.values())[1:] == [
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]


def test_handles_edge_cases_boundary_lengths_and_periodic_texts(documents):
    exact = generate_text(3, 99)[:400]
    short = generate_text(4, 99)[:399]
    split = generate_text(5, 99)
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    texts = [
        *EDGE_CASE_TEXTS,
        exact,
        f"é{exact}è",
        f"<{short}>",
        f"[{short}]",
        split,
        split[:300],
        split[300:],
        thue_morse,
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "cd" * 40_000,
        "x" + "cd" * 200,
        generate_text(6, 20) * 30,
    ]
    result_df = remove_repeated_spans(
        with_clashing_columns(documents(texts), "content", "start", "removed")
    )
    assert extract_removal_results(collect_sorted(result_df)) == reference_span_removal(
        texts, 400
    )


@pytest.mark.parametrize(
    ("length", "bucket_rows", "alphabet"),
    [(40, 8, "abcdefgh"), (17, 1000, "ab"), (1, 2, "aé")],
)
def test_removes_shared_passages_for_any_bucket_size(
    documents, as_on_a_cluster, length, bucket_rows, alphabet
):
    rng = random.Random(length)

    def make_noise(max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    passage = "".join(rng.choices(alphabet, k=4 * length))
    substrings = (
        passage[rng.randrange(2 * length) :][: rng.randint(0, 3 * length)]
        for _ in range(3 * length)
    )
    texts = [
        make_noise(length) + substring + make_noise(length) for substring in substrings
    ]
    for _ in range(2 * length):
        texts.append(
            "".join(
                rng.choice(alphabet) if rng.random() < 2 / length else char
                for char in passage[::-1]
            )
        )
    texts += [
        make_noise(3) + make_noise(5) * rng.randint(0, length) + make_noise(3)
        for _ in range(length)
    ] + ["Z"]
    result_df = remove_repeated_spans(documents(texts), length, bucket_rows=bucket_rows)
    assert extract_removal_results(collect_sorted(result_df)) == reference_span_removal(
        texts, length
    )


def test_handles_duplicate_rows_null_ids_and_empty_table(documents):
    result_df = remove_repeated_spans(
        documents([generate_text(7, 99)] * 2, [None, None])
    )
    assert [row.kept_bytes for row in result_df.collect()] == [b"", b""]
    assert remove_repeated_spans(documents([])).collect() == []


@pytest.mark.parametrize("modulus", [MODULUS, 251])
def test_suffixes_are_sorted_despite_hash_collisions(modulus):
    symbols = np.random.default_rng(0).integers(1, 3, size=(90, 12)).astype(np.uint16)
    suffix_array = SuffixArray(symbols, np.array([0, 1, 4, 90]), modulus)
    rows = symbols[suffix_array.order].tolist()
    assert rows == [
        row for bucket in np.split(symbols, [1, 4]) for row in sorted(bucket.tolist())
    ]
    expected_lcp = [
        np.cumprod(np.equal(rows[i - 1], rows[i])).sum() if i not in (0, 1, 4) else -1
        for i in range(90)
    ]
    assert suffix_array.common.tolist() == expected_lcp


def test_periodic_text_has_few_anchors():
    segments = pa.record_batch(
        {"text_id": [b"id"], "start": [0], "content": [b"=" * 1_000_000]}
    )
    assert len(AnchorSelector(400, 200, 0).anchors(segments)["gram"]) < 300


def test_span_length_is_measured_in_bytes_not_words(documents, spark, tmp_path):
    short = generate_text(8, 99)[:399]
    long = generate_text(9, 99)[:400]
    assert min(len(short.split()), len(long.split())) > 50
    documents([f"<{short}>", f"[{short}]", f"<{long}>", f"[{long}]"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = collect_sorted(repeated_span_report(spark, str(tmp_path)))
    assert [(row["n_bytes"], row["n_removed"]) for row in report] == [
        (401, 0),
        (401, 0),
        (402, 400),
        (402, 400),
    ]
