import random
import re
from itertools import combinations

import pytest

from tablecast.llm import near_duplicates
from tablecast.llm.frames import map_groups, possibly_in
from tablecast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tablecast.llm.queries import near_duplicate_groups
from tablecast.llm.sketches import SimilarityConfig
from tablecast.llm.texts import WORD_PATTERN
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    find_connected_components,
    with_clashing_columns,
)


def reference_near_duplicates(texts: list[str | None], width: int) -> list[tuple]:
    shingles = []
    for text in texts:
        words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        shingles.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    sizes = list(map(len, shingles))
    candidates = (
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if sizes[a] and 0.7 < sizes[b] / sizes[a] < 1.4
    )
    roots = find_connected_components(
        [
            (a, b)
            for a, b in candidates
            if 9 * len(shingles[a] & shingles[b]) >= 4 * (sizes[a] + sizes[b])
        ]
    )
    return [
        (i, len(doc_shingles), roots.get(i, i), roots.get(i, i) == i)
        for i, doc_shingles in enumerate(shingles)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(1 << 30)}"
    return " ".join(words)


def test_corpus_groups_match_all_pairs_reference(spark, medium_dir, corpus):
    actual = [
        tuple(row.values())
        for row in collect_sorted(near_duplicate_groups(spark, medium_dir))
    ]
    assert actual == reference_near_duplicates([row["text"] for row in corpus], 2)


@pytest.mark.parametrize(("width", "block_rows"), [(2, 16), (5, 256)])
def test_clusters_and_chains_near_threshold_match_reference(
    documents, as_on_a_cluster, width, block_rows
):
    rng = random.Random(width)
    texts = [*EDGE_CASE_TEXTS, "two  WORDS", "ÀB", "àb", *[generate_text(3, 60)] * 40]
    texts += [apply_random_edits(generate_text(4, 300), 1, rng) for _ in range(120)]
    texts += [
        apply_random_edits(generate_text(5, 100 * width), rng.randint(4, 9), rng)
        for _ in range(80)
    ]
    texts += [
        f"{generate_text(6, 12)} {generate_text(seed, rng.randint(1, 3), 3)}"
        for seed in range(80)
    ]
    texts += [
        " ".join(generate_text(7, 900).split()[start : start + 150])
        for start in range(0, 600, 12)
    ]
    rng.shuffle(texts)
    actual = find_near_duplicates(
        documents(texts), SimilarityConfig(shingle_words=width), block_rows=block_rows
    )
    assert [
        tuple(row.values()) for row in collect_sorted(actual)
    ] == reference_near_duplicates(texts, width)


def test_matches_pairs_at_threshold_but_not_below(documents):
    texts = []
    for i, size in enumerate((5, 10, 60, 65, 80, 500, 5000) * 2):
        words = [f"{i}.{position}" for position in range(size)]
        texts += [" ".join(words), " ".join(words[: size * 4 // 5 - (i >= 7)])]
    is_kept = [
        row["kept"]
        for row in collect_sorted(
            find_near_duplicates(documents(texts), SimilarityConfig(shingle_words=1))
        )
    ]
    assert is_kept == [True, False] * 7 + [True, True] * 7


def test_keeps_one_row_per_group_and_preserves_columns(documents):
    text_a = generate_text(8, 200)
    text_b = generate_text(9, 200)
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a + " more"),
        (7, text_b),
        (None, text_b),
        (1, None),
        (2, None),
        (3, ""),
    ]
    docs = with_clashing_columns(
        documents([text for _, text in rows], [key for key, _ in rows]),
        "kept",
        "digest",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [
        row["doc_id"] for row in collect_sorted(deduplicated) if row["kept"] == "mine"
    ] == [1, 2, 3, 5, 7, None]


def test_deduplicates_identical_rows_before_pairwise_comparison(documents, monkeypatch):
    group_sizes = []

    def spy_map_groups(df, key, *args):
        group_sizes.extend(size for _, size in df.groupBy(key).count().collect())
        return map_groups(df, key, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    text = generate_text(8, 200)
    actual = collect_sorted(
        find_near_duplicates(
            documents([text + " more", *[text] * 900], [1, *[2] * 900])
        )
    )
    assert [row["component_id"] for row in actual] == [1] * 901
    assert max(group_sizes) == 2


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicates(documents([])).collect() == []


@pytest.mark.parametrize("broadcast_values", [1000, 20])
def test_large_group_joins_only_non_broadcast_values(
    documents, monkeypatch, broadcast_values
):
    join_row_counts = []

    def spy_possibly_in(df, lookup, key, *args):
        filtered = possibly_in(df, lookup, key, *args)
        join_row_counts.extend([filtered.count()] if key == "value" else [])
        return filtered

    monkeypatch.setattr(near_duplicates, "possibly_in", spy_possibly_in)
    monkeypatch.setattr(near_duplicates, "BROADCAST_VALUES", broadcast_values)
    texts = [
        f"{generate_text(seed, 200)} end{i}"
        for seed, num_copies in ((8, 40), (9, 25))
        for i in range(num_copies)
    ]
    texts += [f"{generate_text(6, 15)} end{i}" for i in range(50)]
    actual = find_near_duplicates(documents(texts), block_rows=16)
    assert [
        tuple(row.values()) for row in collect_sorted(actual)
    ] == reference_near_duplicates(texts, 5)
    assert bool(sum(join_row_counts)) == (broadcast_values < 1000)
