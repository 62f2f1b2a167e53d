"""Word shingle sets and MinHash signatures."""

from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from strikesieve.llm.arrays import (
    sizes_to_offsets,
    splitmix64,
    iter_batch_slices,
    concat_ranges,
    sorted_unique,
)
from strikesieve.llm.words import TokenizedTexts

# Shingles per block, sized so the block stays in the CPU cache while it is hashed once per coordinate.
_CACHE_BLOCK_SHINGLES = 2**15


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit fingerprints, in a flat array with per-text offsets.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than `shingle_words`
    words produces a single shingle of all its words, or none if it has no words.
    """
    words = TokenizedTexts.between_spaces(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.ids]
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], n_shingles)
    text_ends = np.repeat(words.bounds[1:], n_shingles)
    fingerprints = np.zeros(len(shingle_starts), np.uint64)
    for positions in (shingle_starts + offset for offset in range(shingle_words)):
        fingerprints = np.where(
            positions < text_ends,
            splitmix64(fingerprints + word_hashes.take(positions, mode="clip")),
            fingerprints,
        )
    shingle_sets = [
        sorted_unique(fingerprints[start:end])
        for start, end in pairwise(sizes_to_offsets(n_shingles).tolist())
    ]
    return np.concatenate(shingle_sets), sizes_to_offsets(
        np.array([len(shingles) for shingles in shingle_sets])
    )


def compute_minhash_signatures(
    fingerprints: np.ndarray, offsets: np.ndarray, n_coordinates: int
) -> np.ndarray:
    """Return one row per set with its minimum hash under each of `n_coordinates` permutations. Empty sets get zeros."""
    multipliers = splitmix64(np.arange(1, n_coordinates + 1, dtype=np.uint64)) | 1
    signatures = np.zeros((len(offsets) - 1, n_coordinates), np.uint64)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    for batch_slice in iter_batch_slices(
        np.diff(offsets)[nonempty_rows], _CACHE_BLOCK_SHINGLES
    ):
        rows = nonempty_rows[batch_slice]
        shingles, starts = (
            fingerprints[offsets[rows[0]] : offsets[rows[-1] + 1]],
            offsets[rows] - offsets[rows[0]],
        )
        signatures[rows] = np.transpose(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )
    return signatures.view(np.int64)


def compute_match_threshold(
    n_coordinates: int, similarity: float, miss_probability: float
) -> int:
    """Return the highest match threshold whose false negative rate at `similarity` is at most `miss_probability`."""
    cumulative_probability = 0.0
    for n_matches in range(n_coordinates):
        cumulative_probability += (
            comb(n_coordinates, n_matches)
            * similarity**n_matches
            * (1 - similarity) ** (n_coordinates - n_matches)
        )
        if cumulative_probability > miss_probability:
            return n_matches
    return n_coordinates


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the elements common to two sorted sets. `right` must not be empty."""
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
