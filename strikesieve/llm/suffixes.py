"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only a sample of the suffixes is ranked up front: those whose position modulo `COVER_PERIOD` is in `DIFFERENCE_COVER`.
Every residue is the difference of two cover elements, so any two suffixes reach sampled positions after the same
small shift. Two suffixes that share their first `COVER_PERIOD` bytes can therefore be ordered with two rank lookups.
"""

from collections.abc import Iterator

import numpy as np

from strikesieve.llm.arrays import run_start_mask, sorted_unique

COVER_PERIOD = 16
DIFFERENCE_COVER = (0, 1, 2, 5, 8)
MIN_DEPTH = 2 * COVER_PERIOD


def _find_cover_shift(left: int, right: int) -> int:
    return next(
        shift
        for shift in range(COVER_PERIOD)
        if {(left + shift) % COVER_PERIOD, (right + shift) % COVER_PERIOD}
        <= set(DIFFERENCE_COVER)
    )


_COVER_SHIFTS = np.array(
    [
        [_find_cover_shift(left, right) for right in range(COVER_PERIOD)]
        for left in range(COVER_PERIOD)
    ]
)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(COVER_PERIOD))


class SuffixSorter:
    """Sorts suffixes of `data` by their first `depth` bytes. Each suffix must be at least `depth` bytes long."""

    def __init__(self, data: np.ndarray, depth: int):
        padded = np.concatenate([data, np.zeros(2 * COVER_PERIOD, np.uint8)])
        self._words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,)).astype(
            np.uint64
        )
        # Sample ranks must not depend on bytes past `depth` at any shift. The remaining bytes are compared directly.
        rank_depth = (depth - COVER_PERIOD + 1) // COVER_PERIOD * COVER_PERIOD
        self._tail = [*range(rank_depth, depth - 8, 8), depth - 8]
        self._sample_ranks = self._head_ranks(
            np.add.outer(
                np.arange(0, len(data), COVER_PERIOD), DIFFERENCE_COVER
            ).ravel()
        )
        prefix_length = COVER_PERIOD
        while prefix_length < rank_depth:
            step = min(prefix_length, rank_depth - prefix_length)
            shifted_ranks = np.roll(
                self._sample_ranks, -(step // COVER_PERIOD) * len(DIFFERENCE_COVER)
            )
            self._sample_ranks = _ranks(self._sample_ranks << 32 | shifted_ranks)
            prefix_length = prefix_length + step

    def sorted_buckets(
        self, starts: np.ndarray, bucket_size: int = 2**16
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array of `starts` by bucket, with a mask of suffixes that differ from their predecessor.

        Equal suffixes are ordered by position.
        """
        prefixes = self._words[starts]
        splitters = sorted_unique(np.sort(prefixes)[bucket_size::bucket_size])
        bucket_ids = splitters.searchsorted(prefixes)
        for bucket_id in range(len(splitters) + 1):
            bucket = starts[bucket_ids == bucket_id]
            sorted_keys = np.sort(self._bucket_ranks(bucket) << 32 | bucket)
            yield sorted_keys & 0xFFFFFFFF, run_start_mask(sorted_keys >> 32)

    def _head_ranks(self, starts: np.ndarray) -> np.ndarray:
        return _ranks(
            _ranks(self._words[starts]) << 32 | _ranks(self._words[starts + 8])
        )

    def _bucket_ranks(self, starts: np.ndarray) -> np.ndarray:
        """Rank suffixes by prefix, then break all ties with a vectorized three-way quicksort."""
        ranks = self._head_ranks(starts)
        size = len(starts)
        tied = np.random.default_rng(0).permutation(
            np.flatnonzero(np.bincount(ranks)[ranks] > 1)
        )
        pivots = np.empty(size, np.int64)
        while len(tied):
            group, suffixes = ranks[tied], starts[tied]
            pivots[group] = suffixes
            order = self._compare(suffixes, pivots[group])
            n_less, n_equal = (
                np.bincount(group[order == sign], minlength=size)[group]
                for sign in (-1, 0)
            )
            ranks[tied] += (order >= 0) * n_less + (order > 0) * n_equal
            tied = tied[order != 0]
        return ranks

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first `COVER_PERIOD` bytes, returning -1, 0 or 1 for each."""
        shift = _COVER_SHIFTS[left % COVER_PERIOD, right % COVER_PERIOD]
        order = np.sign(self._rank_at(left + shift) - self._rank_at(right + shift))
        for offset in self._tail:
            tied = np.flatnonzero(order == 0)
            left_words = self._words[left[tied] + offset]
            right_words = self._words[right[tied] + offset]
            order[tied] = (left_words > right_words).astype(np.int64) - (
                left_words < right_words
            )
        return order

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._sample_ranks[
            positions // COVER_PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % COVER_PERIOD]
        ]


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Return each key's rank, defined as the number of strictly smaller keys."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.maximum.accumulate(
        np.arange(len(keys)) * run_start_mask(keys[order])
    )
    return ranks
