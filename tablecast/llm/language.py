"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tablecast.errors import InputError
from tablecast.llm.arrays import sizes_to_offsets, count_per_group
from tablecast.llm.frames import (
    Columns,
    arrow_schema,
    column,
    record_batch,
    text_or_empty,
    text_slices,
    with_computed_columns,
)

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 25
_COUNT_SCHEMA = "language int, bucket int, count long"
_DOC_COUNT_BUCKET = -1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharacterNgrams:
    """Lowercase character n-grams of length 1 to ``longest``. Each run of non-letters becomes one separator."""

    longest: int = 4
    bits: int = 17

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def letters(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated, normalized code points of all texts and their offsets.

        Each text is padded with a separator (0) at both ends. A text with no letters becomes a single separator.
        """
        padded = [f" {text} " for text in strings.to_pylist()]
        offsets = sizes_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        lowercase_table = np.bincount(code_points).astype(np.uint32)
        alphabet = np.flatnonzero(lowercase_table)
        lowercase_table[alphabet] = [
            ord(char.lower()[0]) if char.isalpha() else 0 for char in map(chr, alphabet)
        ]
        letters = lowercase_table.take(code_points)
        is_extra_separator = letters == 0
        is_extra_separator[1:] &= letters[:-1] == 0
        is_extra_separator[offsets[:-1]] = False
        return letters[~is_extra_separator], offsets - sizes_to_offsets(
            count_per_group(is_extra_separator, offsets)
        )

    def hashed(self, letters: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each position's hash bucket per n-gram length, or ``buckets`` if the n-gram crosses a text boundary.

        With ``offsets`` as row pointers, these are the column indices of a sparse texts-by-buckets count matrix.
        """
        hashes = np.ones(len(letters), np.uint32)
        invalid_positions = np.empty(0, np.int64)
        for shift in range(self.longest):
            shifted = letters[shift:]
            hashes[: len(shifted)] += shifted
            hashes *= _HASH_MULTIPLIER
            buckets = (hashes >> (32 - self.bits)).astype(np.intp)
            buckets[invalid_positions] = self.buckets
            yield buckets
            invalid_positions = np.append(
                invalid_positions, np.maximum(offsets[1:] - shift - 1, offsets[:-1])
            )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: CharacterNgrams

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        language_col: str = "lang",
        ngrams: CharacterNgrams = CharacterNgrams(),
        smoothing: float = 0.1,
    ) -> "LanguageModel":
        """Train on the n-gram counts of all labelled texts with at least one letter. Rows are not deduplicated.

        Counts are pre-aggregated per partition, so only the model's cells are shuffled. Raises :class:`InputError`
        if the model would exceed :data:`MAX_MODEL_CELLS`.
        """
        labelled = docs.select(
            text_or_empty(text_col).alias("text"),
            column(language_col).cast("string").alias("language"),
        ).dropna()
        max_languages = MAX_MODEL_CELLS // ngrams.buckets
        languages = sorted(
            lang
            for (lang,) in labelled.select("language")
            .distinct()
            .limit(max_languages + 1)
            .collect()
        )
        if len(languages) > max_languages:
            raise InputError(
                f"{language_col} has more than {max_languages} values; hash the n-grams into fewer bits"
            )
        totals = (
            _count_ngrams(labelled, languages, ngrams)
            .groupBy("language", "bucket")
            .agg(F.sum("count"))
            .toArrow()
        )
        language_ids, buckets, values = (array.to_numpy() for array in totals.columns)
        counts = np.zeros((len(languages), ngrams.buckets + 1))
        counts[language_ids, buckets] = values

        observed_ids = np.flatnonzero(counts[:, _DOC_COUNT_BUCKET])
        doc_counts = counts[observed_ids, _DOC_COUNT_BUCKET]
        smoothed = counts[observed_ids, :_DOC_COUNT_BUCKET] + smoothing
        log_probabilities = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        return cls(
            tuple(languages[i] for i in observed_ids),
            np.log(doc_counts / doc_counts.sum()),
            log_probabilities,
            ngrams,
        )

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the most likely language of the full text as ``lang_pred`` and its posterior probability as ``score``.

        Ties go to the first language in code-point order. Null texts and texts with no letters get
        :data:`UNDETERMINED` with score 0, as do all texts if the model has no languages.
        """
        if not self.languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            np.pad(self.log_probabilities, ((0, 0), (0, 1)))
        )
        languages = [*self.languages, UNDETERMINED]
        log_priors = self.log_priors
        ngrams = self.ngrams

        def classify(strings: pa.Array) -> Columns:
            letters, offsets = ngrams.letters(strings)
            indices = list(ngrams.hashed(letters, offsets))
            terms = (
                sum(map(weights.take, indices)) for weights in broadcast_weights.value
            )
            log_likelihoods = np.column_stack(
                [
                    np.add.reduceat(term, offsets[:-1], dtype=np.float64)
                    for term in terms
                ]
            )
            # Each position is counted once per n-gram length, so rescale to avoid overconfident scores.
            logits = log_likelihoods / ngrams.longest + log_priors
            posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            has_letter = np.diff(offsets) > 1
            predicted_ids = np.where(
                has_letter, logits.argmax(axis=1), len(languages) - 1
            )
            return {
                "lang_pred": pa.array(languages).take(predicted_ids),
                "score": posterior * has_letter,
            }

        return with_computed_columns(
            docs, classify, "lang_pred string, score double", text_or_empty(text_col)
        )


def _count_ngrams(
    labelled: DataFrame, languages: list[str], ngrams: CharacterNgrams
) -> DataFrame:
    output_schema = arrow_schema(_COUNT_SCHEMA)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(ngrams.buckets + 1, np.int64))
        doc_counts = Counter()
        for batch in batches:
            for lang in batch["language"].unique().to_pylist():
                strings = batch["text"].filter(pc.equal(batch["language"], lang))
                for row_slice in text_slices(strings):
                    letters, offsets = ngrams.letters(strings[row_slice])
                    doc_counts[lang] += np.count_nonzero(np.diff(offsets) > 1)
                    for buckets in ngrams.hashed(letters, offsets):
                        buckets[offsets[:-1][np.diff(offsets) == 1]] = ngrams.buckets
                        counts[lang] += np.bincount(
                            buckets, minlength=ngrams.buckets + 1
                        )
        for lang, row in counts.items():
            row[_DOC_COUNT_BUCKET] = doc_counts[lang]
            nonzero = np.flatnonzero(row)
            columns = {
                "language": np.full(len(nonzero), languages.index(lang)),
                "bucket": nonzero,
                "count": row[nonzero],
            }
            yield record_batch(columns, output_schema)

    return labelled.mapInArrow(count_partition, _COUNT_SCHEMA)
