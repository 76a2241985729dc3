"""Sort suffixes using prefix hashes and find long matches between them."""

from itertools import count

import numpy as np

from tablecast.llm.arrays import offsets_to_group_ids

MODULUS = (1 << 61) - 1


class SuffixArray:
    """A suffix array over bucketed suffixes, given as the zero-padded rows of a matrix.

    Suffixes are compared in logarithmic time by binary searching polynomial prefix hashes for their longest common
    prefix (LCP). A single merge sort orders all buckets at once. Results are verified against the symbols and
    recomputed with a different base after a hash collision.

    ``order`` holds the sorted row indices. ``common[i]`` is the LCP length of the rows at sorted positions ``i - 1``
    and ``i``, or -1 at the start of a bucket.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, modulus: int = MODULUS
    ):
        self._symbols = symbols
        self._modulus = modulus
        self._seeds = count()
        self._width = symbols.shape[1]
        inner_positions = np.setdiff1d(np.arange(len(symbols)), offsets)
        self._rehash()
        while True:
            self.order = self._mergesort(offsets)
            prev_rows = self.order[inner_positions - 1]
            next_rows = self.order[inner_positions]
            lengths = self.extensions(prev_rows, next_rows)
            if not self._precedes(next_rows, prev_rows, lengths).any():
                break
            self._rehash()
        self.common = np.full(len(symbols), -1)
        self.common[inner_positions] = lengths

    def extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of rows, verified against the symbols."""
        lengths = np.zeros(len(left), np.int64)
        unverified = np.arange(len(left))
        while True:
            lengths[unverified] = self._hashed_extensions(
                left[unverified], right[unverified]
            )
            in_prefix = np.arange(self._width) < lengths[unverified, None]
            mismatches = (
                self._symbols[left[unverified]] != self._symbols[right[unverified]]
            )
            unverified = unverified[(mismatches & in_prefix).any(axis=1)]
            if not len(unverified):
                return lengths
            self._rehash()

    def _rehash(self) -> None:
        base = int(np.random.default_rng(next(self._seeds)).integers(2, self._modulus))
        powers = np.array(
            [pow(base, exponent, self._modulus) for exponent in range(self._width)],
            np.uint64,
        )
        self._hashes = np.zeros((len(self._symbols), self._width + 1), np.uint64)
        np.multiply(self._symbols, powers, out=self._hashes[:, 1:])
        np.cumsum(self._hashes, axis=1, out=self._hashes)

    def _hashed_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hashes = self._hashes.ravel()
        left = left * (self._width + 1)
        right = right * (self._width + 1)
        lengths = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._width.bit_length())):
            probe_lengths = np.minimum(lengths + (1 << bit), self._width)
            lengths = np.where(
                hashes[left + probe_lengths] == hashes[right + probe_lengths],
                probe_lengths,
                lengths,
            )
        return lengths

    def _precedes(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        positions = np.minimum(lengths, self._width - 1)
        return self._symbols[left, positions] < self._symbols[right, positions]

    def _mergesort(self, offsets: np.ndarray) -> np.ndarray:
        """Merge sort each bucket bottom-up, binary searching the left run to position each element of the right run."""
        order = np.arange(len(self._symbols))
        index_in_bucket = order - offsets[offsets_to_group_ids(offsets)]
        for level in range(int(np.diff(offsets).max() - 1).bit_length()):
            run_length = 1 << level
            in_right_run = index_in_bucket & run_length != 0
            right_positions = np.flatnonzero(in_right_run)
            index_in_run = index_in_bucket[right_positions] & (run_length - 1)
            low = right_positions - index_in_run - run_length
            high = right_positions - index_in_run
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                right_rows = order[right_positions[active]]
                left_rows = order[middle]
                is_less = self._precedes(
                    right_rows,
                    left_rows,
                    self._hashed_extensions(right_rows, left_rows),
                )
                high[active[is_less]], low[active[~is_less]] = (
                    middle[is_less],
                    middle[~is_less] + 1,
                )
            # The running maximum is a no-op unless a hash collision has made the comparisons inconsistent.
            from_right = np.zeros(len(order), bool)
            from_right[np.maximum.accumulate(low) + index_in_run] = True
            order[from_right], order[~from_right] = (
                order[right_positions],
                order[~in_right_run],
            )
        return order


def find_closest_pairs(
    forward: SuffixArray, backward: SuffixArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a small set of row pairs covering every match that extends forward and backward from the rows' anchors.

    Rows that share a forward prefix of a given length form an LCP interval in the forward suffix array. Within that
    interval, rows that also share a backward prefix of a given length are adjacent in backward order, so each row
    except the first is paired with its predecessor in that order.
    """
    n_rows = len(forward.order)
    backward_rank = np.argsort(backward.order)
    rows, lcp = forward.order, forward.common
    predecessor = np.full(n_rows, -1)
    pairs = [np.empty((2, 0), np.int64)]
    while (has_neighbour := (lcp >= 0) | np.append(lcp[1:] >= 0, False)).any():
        rows = rows[has_neighbour]
        lcp = lcp[has_neighbour]
        is_start = lcp < 0
        interval_ids = np.cumsum(is_start) - 1
        sorted_rows = rows[np.argsort(interval_ids * n_rows + backward_rank[rows])]
        prev_rows = sorted_rows[:-1][~is_start[1:]]
        next_rows = sorted_rows[1:][~is_start[1:]]
        pairs.append(
            np.stack((prev_rows, next_rows))[:, predecessor[next_rows] != prev_rows]
        )
        predecessor[next_rows] = prev_rows
        min_lcp = np.minimum.reduceat(
            np.where(is_start, lcp.max(), lcp), np.flatnonzero(is_start)
        )
        lcp = np.where(lcp == min_lcp[interval_ids], -1, lcp)
    return tuple(np.concatenate(pairs, axis=1))
