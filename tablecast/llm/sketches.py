"""Shingling, bottom-k sketches and Jaccard similarity checks within size-bounded candidate groups."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tablecast.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten,
    list_array,
    offsets_to_group_ids,
    concat_ranges,
    splitmix64,
)
from tablecast.llm.frames import Columns, text_slices
from tablecast.llm.texts import Texts

SKETCH_SCHEMA = "n_shingles long, digest binary, sketch array<long>, bitmap binary"
_BITMAP_BITS = 256
_SENTINEL_HASH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings and comparison methods for near-duplicate text detection.

    Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    A sketch keeps the ``sketch_size`` smallest hashes of a set. The false negative rate is at most ``miss_rate`` for
    pairs exactly at the threshold, much lower for more similar pairs, and zero when the union fits in a sketch.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.least_overlap < 1:
            raise ValueError(
                "The sketches are too small to keep the miss rate at this similarity"
            )

    @property
    def least_overlap(self) -> int:
        """A lower bound on the shared hashes in a linked pair's union sketch, at confidence ``1 - miss_rate``."""
        n, p = self.sketch_size, self.percent / 100
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def shingle_sets(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets.

        A text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        words = Texts.of(strings).ascii_lower().words()
        word_hashes = words.hashes()
        remaining = words.remaining()
        hashes = word_hashes
        for shift in range(1, self.shingle_words):
            hashes = np.where(
                remaining > shift,
                splitmix64(hashes) + np.roll(word_hashes, -shift),
                hashes,
            )
        is_shingle_start = (remaining >= self.shingle_words) | (
            np.diff(words.owners, prepend=-1) > 0
        )
        hashes = hashes[is_shingle_start].view(np.int64)
        text_ids = words.owners[is_shingle_start]
        text_id_range = np.arange(len(strings) + 1)
        for start, end in pairwise(np.searchsorted(text_ids, text_id_range).tolist()):
            hashes[start:end].sort()
        is_distinct = (np.diff(text_ids, prepend=-1) > 0) | (
            hashes != np.roll(hashes, 1)
        )
        return hashes[is_distinct], np.searchsorted(
            text_ids[is_distinct], text_id_range
        )

    def sketch(self, strings: pa.Array) -> Columns:
        """Compute the :data:`SKETCH_SCHEMA` columns.

        ``digest`` is a hash of the full shingle set, and ``bitmap`` is a bit signature of the sketch.
        """
        hashes, offsets = self.shingle_sets(strings)
        sizes = np.minimum(np.diff(offsets), self.sketch_size)
        min_hashes = hashes[concat_ranges(offsets[:-1], sizes)]
        bits = np.zeros((len(strings), _BITMAP_BITS), bool)
        bits[
            offsets_to_group_ids(sizes_to_offsets(sizes)), min_hashes % _BITMAP_BITS
        ] = True
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "sketch": list_array(min_hashes, sizes_to_offsets(sizes)),
            "bitmap": binary_array(
                np.packbits(bits), np.arange(len(offsets)) * (_BITMAP_BITS // 8)
            ),
        }

    def screen(self, postings: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        """Add ``partner``: the smallest candidate node in the same group but a different component.

        Candidates are filtered on a bitmap upper bound of the sketch overlap, so this adds no false negatives.
        """
        nodes, components, sizes = (
            postings[name].to_numpy() for name in ("node", "component", "n_shingles")
        )
        bitmaps = (
            Texts.of(postings["bitmap"])
            .data.view(np.uint64)
            .reshape(len(nodes), -1)
            .T.copy()
        )
        sketch_sizes = np.minimum(sizes, self.sketch_size)
        group_ends = offsets[1:][offsets_to_group_ids(offsets)]
        partners = np.full(len(nodes), _SENTINEL_HASH)
        rows = np.arange(len(nodes))
        min_overlap = self.least_overlap
        for shift in range(1, np.diff(offsets).max()):
            rows = rows[rows + shift < group_ends[rows]]
            left = rows[components[rows] != components[rows + shift]]
            right = left + shift
            hamming_distance = sum(
                np.bitwise_count(word[left] ^ word[right]).astype(np.int16)
                for word in bitmaps
            )
            overlap = (sketch_sizes[left] + sketch_sizes[right] - hamming_distance) // 2
            smaller = np.minimum(sizes[left], sizes[right])
            larger = np.maximum(sizes[left], sizes[right])
            passes_estimate = (overlap >= min_overlap) & self._reaches(smaller, larger)
            is_candidate = np.where(
                larger > self.sketch_size,
                passes_estimate,
                self._reaches(overlap, smaller + larger - overlap),
            )
            for src, dst in (
                (left[is_candidate], right[is_candidate]),
                (right[is_candidate], left[is_candidate]),
            ):
                partners[src] = np.minimum(partners[src], nodes[dst])
        return postings.append_column(
            "partner", pa.array(partners, mask=partners == _SENTINEL_HASH)
        )

    def confirm(self, batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        """Return edges that merge components within each group, verified against the full shingle sets.

        Already connected rows are skipped, so a group of near-duplicates takes one pass, not an all-pairs comparison.
        """
        nodes = batch["node"].to_numpy()
        components = batch["component"].to_numpy()
        texts = batch["text"]
        shingles = pa.concat_arrays(
            [
                list_array(*self.shingle_sets(texts[chunk]))
                for chunk in text_slices(texts)
            ]
        )
        edges = [
            (nodes[start + src], nodes[start + dst])
            for start, end in pairwise(offsets.tolist())
            for src, dst in self._spanning_links(
                *flatten(shingles[start:end]), components[start:end]
            )
        ]
        return dict(
            zip(
                ("node", "parent"),
                np.array(edges, np.int64).reshape(-1, 2).T,
                strict=True,
            )
        )

    def _spanning_links(
        self, hashes: np.ndarray, offsets: np.ndarray, components: np.ndarray
    ) -> list[tuple[int, int]]:
        sizes = np.diff(offsets)
        components = components.copy()
        edges = []
        positions = offsets[:-1, None] + np.arange(self.sketch_size)
        sketches = np.where(
            positions < offsets[1:, None],
            hashes.take(positions, mode="clip"),
            _SENTINEL_HASH,
        )
        codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        row_by_code = np.full(len(codes), -1, np.int32)
        for row in range(len(sizes) - 1):
            candidates = row + np.flatnonzero(components[row:] != components[row])
            if len(candidates):
                candidates = candidates[
                    self._passes_estimate(
                        sketches[row, : sizes[row]], sketches[candidates]
                    )
                ]
            if len(candidates):
                row_by_code[codes[offsets[row] : offsets[row + 1]]] = row
                is_shared = (
                    row_by_code[
                        codes[concat_ranges(offsets[candidates], sizes[candidates])]
                    ]
                    == row
                )
                overlap = np.add.reduceat(
                    is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
                )
                matches = candidates[
                    self._reaches(overlap, sizes[row] + sizes[candidates] - overlap)
                ]
                matched_components, first_indices = np.unique(
                    components[matches], return_index=True
                )
                components[np.isin(components, matched_components)] = components[row]
                edges += [(row, other) for other in matches[first_indices]]
        return edges

    def _passes_estimate(
        self, sketch: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Check whether enough of the bottom-k hashes of each pair's union are in both sets (Broder, 1997)."""
        positions = np.searchsorted(sketch, candidates)
        is_shared = sketch.take(positions, mode="clip") == candidates
        rank_in_union = (
            np.arange(self.sketch_size)
            + positions
            - (is_shared.cumsum(axis=1) - is_shared)
        )
        overlap = (is_shared & (rank_in_union < self.sketch_size)).sum(axis=1)
        union_size = (
            len(sketch)
            + (candidates != _SENTINEL_HASH).sum(axis=1)
            - is_shared.sum(axis=1)
        )
        return np.where(
            union_size > self.sketch_size,
            overlap >= self.least_overlap,
            self._reaches(overlap, union_size),
        )

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return 100 * numerator >= self.percent * denominator
