"""Encode full texts as token ids using a serialized ``tokenizers`` tokenizer."""

import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tablecast.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    chunk_offsets,
    flatten,
    list_array,
)
from tablecast.llm.texts import Texts, is_space

CACHE_BYTES = 48 << 20
_ENCODE_BATCH_BYTES = 1 << 14
# UTF-8 lead bytes of non-ASCII whitespace characters, which are two or three bytes long.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)


class TextEncoder:
    """Encodes batches of texts without adding special tokens.

    Byte-level BPE never merges across word boundaries, so with such a tokenizer each distinct word is encoded once
    and cached, up to ``memo_bytes``. Other tokenizers encode full texts. Both paths produce the same token ids.
    """

    def __init__(self, definition: str, memo_bytes: int = CACHE_BYTES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._memo_bytes = memo_bytes
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and per-text offsets. The input must not contain nulls."""
        if self._token_bytes is None:
            encodings = self._tokenizer.encode_batch_fast(
                strings.to_pylist(), add_special_tokens=False
            )
            return flatten(
                pa.array([encoding.ids for encoding in encodings], self._word_ids.type)
            )
        texts = Texts.of(strings)
        word_offsets = _find_word_ends(texts)
        words = binary_array(texts.data, word_offsets).dictionary_encode()
        ids, token_offsets = flatten(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids, token_offsets[np.searchsorted(word_offsets, texts.bounds)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Build the hash table from the batch's words and probe it with the cache to keep the table small.
        batch_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        chunks = pairwise(chunk_offsets(Texts.of(misses).bounds, _ENCODE_BATCH_BYTES))
        word_ids = pa.concat_arrays(
            [
                self._word_ids,
                *(self._encode_words(misses[start:end]) for start, end in chunks),
            ]
        )
        if self._words.nbytes + misses.nbytes + word_ids.nbytes <= self._memo_bytes:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, misses]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        return list_array(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), Texts.of(words).bounds
            ),
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if the tokenizer cannot be applied word by word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    added_tokens = tokenizer.get_added_tokens_decoder()
    can_encode_by_word = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space
            or tokenizer.normalizer
            or tokenizer.truncation
            or tokenizer.padding
        )
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
        and all(
            token.content.split() == [token.content] for token in added_tokens.values()
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens.values())
    )
    if not can_encode_by_word:
        return None
    sizes = np.zeros(max(chain(vocabulary.values(), added_tokens)) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    sizes[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return sizes


def _find_word_ends(texts: Texts) -> np.ndarray:
    """Return safe split offsets: text boundaries, and whitespace that follows a known non-whitespace character."""
    space_offsets = np.flatnonzero(is_space(texts.data))
    prev1, prev2, prev3 = (
        texts.data.take(space_offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    may_follow_space = (
        (prev1 <= 0x20)
        | (prev2 == _TWO_BYTE_SPACE_LEAD)
        | np.isin(prev3, _THREE_BYTE_SPACE_LEADS)
    )
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[space_offsets[~may_follow_space]] = is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
