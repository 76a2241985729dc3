"""A document quality classifier using multiple-instance learning, with attention pooling over passages."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from tablecast.llm.arrays import (
    sizes_to_offsets,
    flag_duplicates,
    list_array,
    offsets_to_group_ids,
)
from tablecast.llm.attention import AttentionPooling, fit_pooling
from tablecast.llm.descent import Parameters
from tablecast.llm.frames import (
    Columns,
    bounded_sample,
    column,
    text_or_empty,
    text_slices,
    with_computed_columns,
)
from tablecast.llm.repetition import REPEAT_WINDOW, find_repeated_ngrams
from tablecast.llm.texts import Texts
from tablecast.operators.skew import attach
from tablecast.runtime import SEED

PASSAGE_WORDS = 64
MAX_TRAINING_DOCUMENTS = 8000
MAX_TRAINING_BYTES = 24 << 20
_WORD_BUCKETS = 128
_MAX_WORD_LENGTH = 24


@dataclass(frozen=True)
class QualityModel:
    parameters: Parameters

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        max_bytes: int = MAX_TRAINING_BYTES,
    ) -> "QualityModel":
        """Train on a seeded sample of whole labelled texts, capped at ``max_documents`` and ``max_bytes`` in total.

        Null keys and labels other than 0 and 1 are ignored. Multiple labels for a key are averaged, and rows are
        deduplicated by key and text. With no labels, the model scores every text 0.5.
        """
        targets = labels.select(
            column(key).alias("key"), column(label).cast("double").alias("label")
        )
        targets = (
            targets.filter("label IN (0, 1)")
            .groupBy("key")
            .agg(avg("label").alias("label"))
        )
        texts = docs.select(column(key).alias("key"), text_or_empty(text).alias("text"))
        texts = texts.withColumn("draw", xxhash64(lit(SEED), "key", "text"))
        labelled = attach(
            texts.select("key", "draw", octet_length("text").alias("bytes")),
            targets,
            ["key"],
            "inner",
        )
        sample_keys = bounded_sample(
            labelled, col("draw"), col("bytes"), max_documents, max_bytes
        )
        sample = texts.join(
            broadcast(sample_keys.select("draw", "label")), "draw"
        ).dropDuplicates(["draw"])
        sample = sample.select("draw", "text", "label").toArrow().sort_by("draw")

        strings = sample["text"].combine_chunks()
        batches = [
            encode_passages(strings[chunk])
            for chunk in [slice(0), *text_slices(strings)]
        ]
        passages = np.concatenate([features for features, _ in batches])
        offsets = sizes_to_offsets(
            np.concatenate([np.diff(offsets) for _, offsets in batches])
        )
        return cls(fit_pooling(passages, offsets, sample["label"].to_numpy()))

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``attention`` (the weight of each passage, in order).

        All passages are encoded, without a shuffle. A null or empty text is treated as a single empty passage.
        """
        parameters = self.parameters

        def score_batch(strings: pa.Array) -> Columns:
            passages, offsets = encode_passages(strings)
            pooling = AttentionPooling(parameters, passages, offsets)
            return {
                "score": pooling.scores,
                "attention": list_array(pooling.weights, offsets),
            }

        return with_computed_columns(
            docs,
            score_batch,
            "score double, attention array<double>",
            text_or_empty(text),
        )


def encode_passages(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages of at most :data:`PASSAGE_WORDS` words; return features and per-text offsets.

    The features are square roots of the relative frequencies of byte values, word lengths, hashed words, and words
    that repeat the previous word, another word in the passage, or an n-gram anywhere in the text.
    """
    texts = Texts.of(strings)
    words = texts.words()
    word_counts = np.diff(words.bounds)
    passage_counts = np.maximum(1, -(-word_counts // PASSAGE_WORDS))
    offsets = sizes_to_offsets(passage_counts)
    text_ids = offsets_to_group_ids(offsets)
    passage_indices = np.arange(offsets[-1]) - offsets[text_ids]
    first_words = (
        words.bounds[text_ids]
        + passage_indices * word_counts[text_ids] // passage_counts[text_ids]
    )
    first_bytes = np.where(
        passage_indices > 0,
        np.append(words.starts, 0)[first_words],
        texts.bounds[text_ids],
    )
    word_offsets = np.append(first_words, len(words.starts))
    byte_offsets = np.append(first_bytes, len(texts.data))

    passage_word_keys = offsets_to_group_ids(word_offsets) << 32 | words.codes
    repeated_ngram_mask = np.zeros(len(words.codes), bool)
    *_, (_, ngram_positions, _) = find_repeated_ngrams(words, REPEAT_WINDOW)
    repeated_ngram_mask[ngram_positions] = True
    repeats = (
        np.diff(passage_word_keys, prepend=-1) == 0,
        flag_duplicates(passage_word_keys)[1],
        repeated_ngram_mask,
    )
    features = [
        _normalized_histograms(texts.data, 256, byte_offsets),
        _normalized_histograms(
            np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
            word_offsets,
        ),
        _normalized_histograms(
            (words.hashes() % _WORD_BUCKETS).astype(np.int64),
            _WORD_BUCKETS,
            word_offsets,
        ),
        *(_normalized_histograms(flags, 2, word_offsets) for flags in repeats),
        np.diff(word_offsets)[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(features), dtype=np.float32), offsets


def _normalized_histograms(
    values: np.ndarray, n_bins: int, offsets: np.ndarray
) -> np.ndarray:
    sizes = np.diff(offsets)
    counts = np.bincount(
        np.repeat(np.arange(len(sizes)) * n_bins, sizes) + values,
        minlength=len(sizes) * n_bins,
    )
    return counts.reshape(-1, n_bins) / np.maximum(sizes, 1)[:, None]
