"""Test helpers, including synthetic text and the edge cases that every operator must handle."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def generate_text(seed: int, num_words: int, vocab_size: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "naïve café 😀 文字\xa0no-break\u2003em \x1f\x00 end",
    "line\nline\n\n\nline \nline\r\n \n \n# $5 <b>",
    "la " * 70,
    generate_text(1, 80),
    generate_text(1, 80),
    generate_text(2, 200_000, 500),
]


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and intermediate columns, plus a dotted name."""
    return df.withColumns(
        {
            name: lit("mine")
            for name in (*names, "a.b", "count", "value", "node", "key", "size")
        }
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def find_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its connected component, using union-find."""
    parents = {node: node for edge in edges for node in edge}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
