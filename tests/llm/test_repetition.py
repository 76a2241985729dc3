import re
from collections import Counter

import pytest

from tablecast.llm.queries import repetition_report
from tablecast.llm.repetition import NGRAM_LIMITS, apply_repetition_rules
from tablecast.llm.texts import WORD_PATTERN
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    with_clashing_columns,
)


def reference_repetition_metrics(text: str | None) -> dict:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    word_chars = sum(map(len, words))
    line_chars = sum(map(len, lines))
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated_indices = {
        i + j
        for i in range(len(words))
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for j in range(3)
    }
    ratios = {
        "dup_line_share": (line_chars - sum(map(len, set(lines)))) / max(line_chars, 1)
    }
    for n in NGRAM_LIMITS:
        first_seen, covered_indices = {}, set()
        for i in range(len(words) - n + 1):
            if first_seen.setdefault(tuple(words[i : i + n]), i) < i:
                covered_indices.update(range(i, i + n))
        ratios[f"dup_{n}gram_share"] = sum(
            len(words[i]) for i in covered_indices
        ) / max(word_chars, 1)
    base_failed = len(words) < 50 or 2 * len(repeated_indices) > len(words)
    return ratios | {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": base_failed,
        "kept": not base_failed
        and all(
            ratio <= limit
            for ratio, limit in zip(ratios.values(), (0.2, *NGRAM_LIMITS.values()))
        ),
    }


def assert_metrics_match_reference(rows: list[dict], texts: list[str | None]) -> None:
    for row, text in zip(rows, texts, strict=True):
        expected = reference_repetition_metrics(text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_report_matches_reference_metrics(spark, medium_dir, corpus):
    assert_metrics_match_reference(
        collect_sorted(repetition_report(spark, medium_dir)),
        [row["text"] for row in corpus],
    )


def test_handles_edge_case_texts_and_column_name_collisions(documents, as_on_a_cluster):
    rows = collect_sorted(
        apply_repetition_rules(
            with_clashing_columns(documents(EDGE_CASE_TEXTS), "kept", "n_words")
        )
    )
    assert_metrics_match_reference(rows, EDGE_CASE_TEXTS)
    assert {row["a.b"] for row in rows} == {"mine"}


def test_rejects_on_ngram_coverage_alone_and_keeps_text_at_repeat_threshold(documents):
    passage = generate_text(3, 20)
    half_repeated = " ".join(
        f"{generate_text(i % 10, 3)} {generate_text(100 + i, 3)}" for i in range(20)
    )
    rows = collect_sorted(
        apply_repetition_rules(
            documents([f"{passage} {generate_text(4, 60)} {passage}", half_repeated])
        )
    )
    assert [(row["base_failed"], row["kept"]) for row in rows] == [
        (False, False),
        (False, True),
    ]
    assert 2 * rows[1]["n_repeat_words"] == rows[1]["n_words"]


def test_empty_table_and_null_ids(documents):
    assert apply_repetition_rules(documents([])).collect() == []
    assert [
        row.n_words
        for row in apply_repetition_rules(
            documents(["a b"] * 2, [None, None])
        ).collect()
    ] == [2, 2]
