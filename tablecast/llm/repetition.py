"""Repetition quality filters based on the fraction of a text in duplicate word n-grams and duplicate lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablecast.llm.arrays import sizes_to_offsets, count_per_group, flag_duplicates
from tablecast.llm.frames import Columns, text_or_empty, with_computed_columns
from tablecast.llm.texts import HASH_BASE, WORD_PATTERN, Texts, Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
# Maximum fraction of characters in duplicate n-grams, keyed by n. Thresholds are from Rae et al. (2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Add repetition metrics and filter flags for each full text, in one pass without a shuffle. Added columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in :data:`SYMBOLS`).
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``dup_line_share``: the characters in those lines, as a fraction of the characters in all non-blank lines.
    - ``n_repeat_words``: the number of words in trigrams that occur more than once, including the first occurrence.
    - ``dup_<n>gram_share``: the fraction of ``word_chars`` in n-grams that occurred earlier in the text.
    - ``base_failed`` (too few words, or too many repeated words) and ``kept`` (all rules pass).

    Thresholds are inclusive. Null and empty texts score zero on every metric and fail the minimum word count.
    Duplicate rows are evaluated independently.
    """
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    limits = {"dup_line_share": rules.max_line_share}
    limits |= {
        f"dup_{n}gram_share": limit for n, limit in rules.max_ngram_shares.items()
    }
    fields = [
        *(f"{name} long" for name in count_cols),
        "base_failed boolean",
        "kept boolean",
    ]
    fields += [f"{name} double" for name in limits]

    def evaluate_batch(strings: pa.Array) -> Columns:
        metrics = _compute_word_metrics(
            Texts.of(strings), max([REPEAT_WINDOW, *rules.max_ngram_shares])
        )
        metrics |= _compute_line_metrics(strings)
        too_repetitive = (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"]
        )
        failed = (metrics["n_words"] < rules.min_words) | too_repetitive
        within_limits = np.all(
            [metrics[name] <= limit for name, limit in limits.items()], axis=0
        )
        return metrics | {"base_failed": failed, "kept": within_limits & ~failed}

    return with_computed_columns(
        docs, evaluate_batch, ", ".join(fields), text_or_empty(text_col)
    )


def find_repeated_ngrams(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n with the start indices of n-grams repeated within a text, with and without first occurrences.

    Each n-gram's rolling hash extends the hash of its first n - 1 words, and is only computed if that prefix repeats.
    """
    symbols = words.symbols()
    remaining = words.remaining()
    starts = np.arange(len(symbols))
    hashes = np.zeros_like(symbols)
    for n in range(1, max_n + 1):
        in_bounds = remaining[starts] >= n
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * HASH_BASE + symbols[starts + n - 1]
        is_repeated, seen_before = flag_duplicates(hashes)
        yield n, starts[is_repeated], starts[seen_before]
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]


def _compute_word_metrics(texts: Texts, max_n: int) -> dict[str, np.ndarray]:
    words = texts.words()
    continuation_counts = count_per_group(
        texts.data >> 6 == 0b10, np.append(words.starts, len(texts.data))
    )
    char_offsets = sizes_to_offsets(words.ends - words.starts - continuation_counts)
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_symbols": count_per_group(
            np.isin(np.arange(256), list(SYMBOLS))[texts.data], texts.bounds
        ),
    }

    def compute_coverage(
        starts: np.ndarray, n: int, prefix_sums: np.ndarray
    ) -> np.ndarray:
        ends = np.minimum(starts + n, np.append(starts[1:], len(words.starts)))
        span_sizes = prefix_sums[ends] - prefix_sums[starts]
        return np.bincount(words.owners[starts], span_sizes, len(texts)).astype(
            np.int64
        )

    for n, repeat_starts, dup_starts in find_repeated_ngrams(words, max_n):
        metrics[f"dup_{n}gram_share"] = compute_coverage(
            dup_starts, n, char_offsets
        ) / np.maximum(metrics["word_chars"], 1)
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = compute_coverage(
                repeat_starts, n, np.arange(len(char_offsets))
            )
    return metrics


def _compute_line_metrics(strings: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(strings, "\n")
    has_word = pc.match_substring_regex(line_lists.flatten(), WORD_PATTERN)
    lines = line_lists.flatten().filter(has_word)
    text_ids = line_lists.value_parent_indices().filter(has_word).to_numpy()
    line_lengths = pc.utf8_length(lines).to_numpy()
    _, seen_before = flag_duplicates(
        text_ids << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    total_chars = np.maximum(np.bincount(text_ids, line_lengths, len(strings)), 1)
    return {
        "n_dup_lines": np.bincount(text_ids[seen_before], minlength=len(strings)),
        "dup_line_share": np.bincount(
            text_ids[seen_before], line_lengths[seen_before], len(strings)
        )
        / total_chars,
    }
