"""Sparse, content-defined suffix sampling with minimizers, so identical text windows select the same anchor."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tablecast.llm.arrays import binary_array, sizes_to_offsets, concat_ranges
from tablecast.llm.frames import Columns
from tablecast.llm.suffix_sort import SuffixArray, find_closest_pairs
from tablecast.llm.texts import Texts

ANCHOR_SCHEMA = "text_id binary, segment int, gram long, start int, anchor int, end int"
MATCH_SCHEMA = "text_id binary, start int, end int, content binary"
_WINDOWS_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class AnchorSelector:
    """Anchor each ``window`` of bytes at its minimizer: the lowest-hash n-gram among its first ``choices`` positions.

    Consecutive windows usually share an anchor; the bytes they cover form its context. ``seed`` selects the hash.
    """

    window: int
    choices: int
    seed: int

    @property
    def gram(self) -> int:
        return self.window - self.choices + 1

    def anchors(self, segments: pa.RecordBatch) -> Columns:
        """Return the anchors of ``(text_id, start, content)`` segments, with n-gram hashes and context boundaries.

        A periodic run would produce one anchor per period, so it is emitted once as a span with a null ``gram``.
        """
        texts = Texts.of(segments["content"])
        window_starts, anchors, hashes = self._minimizers(texts.data)
        segment_ids = np.searchsorted(texts.bounds, anchors, "right") - 1
        starts = np.maximum(window_starts, texts.bounds[segment_ids])
        ends = np.minimum(
            np.append(window_starts + self.window - 1, len(texts.data))[1:],
            texts.bounds[segment_ids + 1],
        )
        candidates = np.stack((segment_ids, hashes, starts, anchors, ends))[
            :, ends - starts >= self.window
        ]
        candidates, periodic_spans = self._fold_periods(texts.data, candidates)
        segment_ids, hashes, *positions = np.concatenate(
            (candidates, periodic_spans), axis=1
        )
        segment_starts = segments["start"].to_numpy()[segment_ids]
        return {
            "text_id": segments["text_id"].take(segment_ids),
            "segment": segment_starts,
            "gram": pa.array(
                hashes, mask=np.arange(len(hashes)) >= candidates.shape[1]
            ),
            **dict(
                zip(
                    ("start", "anchor", "end"),
                    positions - texts.bounds[segment_ids] + segment_starts,
                    strict=True,
                )
            ),
        }

    def matches(self, contexts: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        """Find duplicate spans within each bucket by sorting its contexts forward and backward from the anchor.

        A ``partial`` bucket also returns segments, with their ``content``, that cover one copy of each distinct
        window, since those windows may have duplicates in other parts of the bucket.
        """
        texts, starts, anchors = Texts.of(contexts["content"]), *(
            contexts[n].to_numpy() for n in ("start", "anchor")
        )
        prefix_lens = anchors - starts
        suffix_lens = np.diff(texts.bounds) - prefix_lens
        anchor_offsets = texts.bounds[:-1] + prefix_lens
        forward = SuffixArray(
            _to_padded_rows(texts.data, anchor_offsets, suffix_lens, self.window),
            offsets,
        )
        backward = SuffixArray(
            _to_padded_rows(
                texts.data[::-1],
                len(texts.data) - anchor_offsets,
                prefix_lens,
                self.choices,
            ),
            offsets,
        )
        earlier, later = find_closest_pairs(forward, backward)
        left_lens = np.minimum(backward.extensions(earlier, later), prefix_lens[later])
        right_lens = np.minimum(forward.extensions(earlier, later), suffix_lens[later])
        earlier, later, left_lens, right_lens = np.stack(
            (earlier, later, left_lens, right_lens)
        )[:, left_lens + right_lens >= self.window]

        max_extensions = np.zeros((2, len(anchors)), np.int64)
        for rows in (earlier, later):
            np.maximum.at(max_extensions[0], rows, left_lens)
            np.maximum.at(max_extensions[1], rows, right_lens)
        matched_rows = np.flatnonzero(max_extensions[1])
        duplicate_spans = np.vstack((matched_rows, max_extensions[:, matched_rows]))

        partial_rows = np.flatnonzero(contexts["partial"])
        partial_spans = np.stack(
            (partial_rows, prefix_lens[partial_rows], suffix_lens[partial_rows])
        )
        distinct_spans = self._first_windows(
            partial_spans, np.stack((later, left_lens, right_lens))
        )
        sizes = distinct_spans[1] + distinct_spans[2]
        content = binary_array(
            texts.data[
                concat_ranges(
                    anchor_offsets[distinct_spans[0]] - distinct_spans[1], sizes
                )
            ],
            sizes_to_offsets(sizes),
        )
        rows, left_lens, right_lens = np.concatenate(
            (duplicate_spans, distinct_spans), axis=1
        )
        return {
            "text_id": contexts["text_id"].take(rows),
            "start": anchors[rows] - left_lens,
            "end": anchors[rows] + right_lens,
            "content": pa.concat_arrays(
                [pa.nulls(len(matched_rows), content.type), content]
            ),
        }

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        """Return the first window, anchor position and n-gram hash for each run of windows sharing an anchor."""
        chunk_size = _WINDOWS_PER_CHUNK + self.window - 1
        base = int(np.random.default_rng(self.seed).integers(1 << 60)) * 8 + 5
        powers, inverse_powers = (
            np.cumprod(np.full(chunk_size, factor, np.uint64))
            for factor in (base, pow(base, -1, 1 << 64))
        )
        positions = np.arange(chunk_size)
        position_mask = (1 << chunk_size.bit_length()) - 1
        runs = [np.empty((3, 0), np.int64)]
        for chunk_start in range(0, len(data) - self.window + 1, _WINDOWS_PER_CHUNK):
            chunk = data[chunk_start : chunk_start + chunk_size]
            prefix_hashes = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * powers[: len(chunk)], out=prefix_hashes[1:])
            hashes = prefix_hashes[self.gram :] - prefix_hashes[: -self.gram]
            hashes = (hashes * inverse_powers[: len(hashes)] * np.uint64(base)).view(
                np.int64
            )
            anchors = (
                _sliding_minimum(
                    hashes & ~position_mask | positions[: len(hashes)], self.choices
                )
                & position_mask
            )
            run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
            runs.append(
                np.stack(
                    (
                        chunk_start + run_starts,
                        chunk_start + anchors[run_starts],
                        hashes[anchors[run_starts]],
                    )
                )
            )
        return np.concatenate(runs, axis=1)

    def _fold_periods(
        self, data: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Detect periodic runs and drop anchors whose context also occurs one period earlier."""
        segment_ids, hashes, starts, anchors, ends = candidates
        strides = np.diff(anchors) * (
            (np.diff(segment_ids) == 0) & (hashes[1:] == hashes[:-1])
        )
        run_boundaries = np.flatnonzero(np.diff(strides, prepend=0, append=0))
        run_starts = run_boundaries[:-1]
        run_ends = run_boundaries[1:]
        is_long_run = (strides[run_starts] > 0) & (
            anchors[run_ends] + self.gram - anchors[run_starts]
            >= self.window + strides[run_starts]
        )
        keep_mask = np.ones(len(anchors), bool)
        periodic_spans = []
        for first, last in zip(
            run_starts[is_long_run], run_ends[is_long_run], strict=True
        ):
            period = strides[first]
            start = anchors[first]
            end = anchors[last] + self.gram
            if np.array_equal(data[start : end - period], data[start + period : end]):
                keep_mask[first:last] = (starts[first:last] < start + period) | (
                    ends[first:last] > end
                )
                periodic_spans.append((segment_ids[first], 0, start, start, end))
        return (
            candidates[:, keep_mask],
            np.array(periodic_spans, np.int64).reshape(-1, len(candidates)).T,
        )

    def _first_windows(
        self, contexts: np.ndarray, duplicates: np.ndarray
    ) -> np.ndarray:
        """Return runs of windows in ``contexts`` but not in ``duplicates``; all spans are (row, left_len, right_len)."""
        duplicates = duplicates[:, np.isin(duplicates[0], contexts[0])]
        coverage_deltas = np.zeros((contexts.shape[1], self.choices + 1), np.int32)
        for (rows, left_lens, right_lens), sign in ((contexts, 1), (duplicates, -1)):
            context_indices = np.searchsorted(contexts[0], rows)
            np.add.at(
                coverage_deltas, (context_indices, self.window - right_lens), sign
            )
            np.add.at(coverage_deltas, (context_indices, left_lens + 1), -sign)
        context_indices, run_boundaries = np.nonzero(
            np.diff(coverage_deltas.cumsum(axis=1) > 0, prepend=False)
        )
        return np.stack(
            (
                contexts[0][context_indices[::2]],
                run_boundaries[1::2] - 1,
                self.window - run_boundaries[::2],
            )
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _to_padded_rows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Convert byte slices to zero-padded rows, shifting byte values to the range 1 to 256."""
    rows = (
        sliding_window_view(np.pad(data, (0, width)), width)[starts].astype(np.uint16)
        + 1
    )
    return rows * (np.arange(width) < sizes[:, None])
