"""Text batches stored as a contiguous UTF-8 byte array, with vectorized word splitting."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tablecast.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    offsets_to_group_ids,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_BASE = np.uint64(0xD6E8FEB86659FD93)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The words of a batch in order, with their byte ranges, source text indices and ``vocabulary`` codes."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def symbols(self) -> np.ndarray:
        """Return a 64-bit id for each word, shared only by identical words in the same text."""
        return splitmix64(self.owners << 32 | self.codes)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.bounds[1:][self.owners] - np.arange(len(self.owners))


@dataclass(frozen=True)
class Texts:
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def ascii_lower(self) -> "Texts":
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.bounds)

    def words(self) -> Words:
        in_word = ~is_space(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        encoded = binary_array(
            self.data[in_word], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        offsets = np.searchsorted(starts, self.bounds)
        return Words(
            starts,
            ends,
            offsets,
            offsets_to_group_ids(offsets),
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )
