"""Minimizer-based bucketing of suffixes, so that adjacent suffixes are shuffled together.

A suffix's anchor is its minimizer: the k-mer with the smallest hash in its first `depth` bytes, leftmost on ties.
Suffixes that share those bytes have the same anchor, as do dozens of consecutive suffixes of a text. Each such run
is shuffled as a single span of text instead of once per suffix.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from strikesieve.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    splitmix64,
    parent_indices,
    iter_batch_slices,
    concat_ranges,
)

_CHUNK_BYTES = 2**19
# Number of positions hashed at a time, small enough to fit in the CPU cache.
_CACHE_BLOCK_POSITIONS = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)


class SuffixRuns(NamedTuple):
    """Runs of `count` consecutive suffixes from `start`, whose anchor hashes to `bucket` and is at byte offset `lead`."""

    bucket: np.ndarray
    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray


def iter_anchored_runs(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int
) -> Iterator[SuffixRuns]:
    """Yield the suffix runs of `data` for each `range(start, end)`, in input order and in batches of bounded size."""
    n_chunks = -((starts - ends) // _CHUNK_BYTES)
    range_idx = parent_indices(sizes_to_offsets(n_chunks))
    chunk_starts = (
        starts[range_idx]
        + concat_ranges(np.zeros_like(starts), n_chunks) * _CHUNK_BYTES
    )
    sizes = np.minimum(ends[range_idx] - chunk_starts, _CHUNK_BYTES) + depth - 1
    for batch_slice in iter_batch_slices(sizes, _CHUNK_BYTES):
        chunks = [
            data[start : start + size]
            for start, size in zip(
                chunk_starts[batch_slice].tolist(), sizes[batch_slice].tolist()
            )
        ]
        offsets = sizes_to_offsets(sizes[batch_slice])
        runs = _compute_runs(np.concatenate(chunks), offsets, depth)
        chunk_idx = offsets.searchsorted(runs.start, "right") - 1
        within_chunk = runs.start + depth <= offsets[chunk_idx + 1]
        rebased_runs = runs._replace(
            start=runs.start - offsets[chunk_idx] + chunk_starts[batch_slice][chunk_idx]
        )
        yield SuffixRuns(*(column[within_chunk] for column in rebased_runs))


def _compute_runs(data: np.ndarray, offsets: np.ndarray, depth: int) -> SuffixRuns:
    """Compute the suffix runs of concatenated chunks. Suffixes that cross a chunk boundary go in separate runs."""
    n_suffixes = len(data) - depth + 1
    is_boundary = np.zeros(n_suffixes + 1, bool)
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - depth + 1] = True
    block_runs = []
    for block_start in range(0, n_suffixes, _CACHE_BLOCK_POSITIONS):
        hashes, minimizers = _compute_minimizers(
            data[block_start : block_start + _CACHE_BLOCK_POSITIONS + depth - 1], depth
        )
        starts = np.flatnonzero(
            run_start_mask(minimizers)
            | is_boundary[block_start : block_start + len(minimizers)]
        )
        anchors = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
        block_runs.append(
            (
                splitmix64(hashes[anchors]).view(np.int64),
                block_start + starts,
                anchors - starts,
            )
        )
    bucket, start, anchor_offset = map(np.concatenate, zip(*block_runs))
    return SuffixRuns(bucket, start, np.diff(start, append=n_suffixes), anchor_offset)


def _compute_minimizers(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-mer hash at every position, and each suffix's minimum hash with its position in the low bits."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * 0x9E3779B97F4A7C15
    kmer_length = 8
    while 2 * kmer_length <= depth // 3:
        hashes = (
            (hashes ^ hashes >> 32)[:-kmer_length] + hashes[kmer_length:]
        ) * 0xBF58476D1CE4E5B9
        kmer_length *= 2
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    while step := min(window_size, depth - kmer_length + 1 - window_size):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        window_size = window_size + step
    return hashes, minimizers
