"""Document-level features for text quality filtering in any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strikesieve.llm.arrays import (
    run_start_mask,
    flatten_bytes,
    splitmix64,
    parent_indices,
    run_offsets,
    segment_sums,
)
from strikesieve.llm.words import TokenizedTexts

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "'\"()-",
    "|",
    "#$%&*@^~",
    "<>[]{}=+/\\_`",
    "".join(chr(code) for code in range(32) if chr(code) not in "\t\r\n"),
)
# Lowercase letters and all non-ASCII bytes fall into the default class, 0.
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_N_CLASSES = len(_CHARACTER_CLASSES) + 1
_HASH_BITS = 40


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: the word count, followed by ratios in [0, 1] that are 0 for an empty text."""
    words = TokenizedTexts.between_spaces(texts)
    lines = TokenizedTexts.of(pc.split_pattern(texts, "\n"))
    ratios = [
        *_character_class_ratios(texts),
        *_word_shape_ratios(words),
        _consecutive_repeat_ratio(words),
    ]
    for tokens, ngram_size in ((words, 1), (words, 2), (words, 5), (lines, 1)):
        ratios += _ngram_repetition_ratios(tokens, ngram_size)
    return np.column_stack([np.diff(words.bounds), *ratios])


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    counts = np.bincount(
        parent_indices(offsets) * _N_CLASSES + _CLASS_OF_BYTE[data],
        minlength=len(texts) * _N_CLASSES,
    )
    return counts.reshape(-1, _N_CLASSES).T / np.maximum(np.diff(offsets), 1)


def _word_shape_ratios(words: TokenizedTexts) -> list[np.ndarray]:
    """Return the fraction of words with each shape.

    The shapes are short alphabetic (a proxy for stop words), alphabetic, all caps, title case, no letters and too long.
    """
    trimmed = pc.utf8_trim(words.vocabulary, ".,;:'\"()")
    length = pc.utf8_length(trimmed).to_numpy()
    letters = pc.utf8_trim(trimmed, string.punctuation + string.digits)
    masks = (
        pc.utf8_is_alpha(trimmed),
        pc.utf8_is_upper(trimmed),
        pc.utf8_is_title(trimmed),
        pc.equal(letters, ""),
    )
    is_alpha, is_upper, is_title, has_no_letters = (
        mask.to_numpy(zero_copy_only=False) for mask in masks
    )
    shapes = (
        is_alpha & (length <= 3),
        is_alpha,
        is_upper & (length > 1),
        is_title,
        has_no_letters,
        length > 24,
    )
    return [
        segment_sums(shape[words.ids], words.bounds)
        / np.maximum(np.diff(words.bounds), 1)
        for shape in shapes
    ]


def _consecutive_repeat_ratio(words: TokenizedTexts) -> np.ndarray:
    """Return the fraction of words that equal the preceding word."""
    is_repeat = ~run_start_mask(words.ids) & ~run_start_mask(
        parent_indices(words.bounds)
    )
    return segment_sums(is_repeat, words.bounds) / np.maximum(np.diff(words.bounds), 1)


def _ngram_repetition_ratios(
    tokens: TokenizedTexts, ngram_size: int
) -> list[np.ndarray]:
    """Return the fractions of word or line n-grams that repeat any earlier n-gram, and the most frequent one."""
    text_ids = parent_indices(tokens.bounds)
    n_texts = len(tokens.bounds) - 1
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + ngram_size <= tokens.bounds[text_ids + 1]
    )
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size):
        hashes = splitmix64(
            hashes + tokens.ids[starts + offset].astype(np.uint64) + 0x9E3779B97F4A7C15
        )
    keys = np.sort(
        text_ids[starts] << _HASH_BITS | (hashes >> 64 - _HASH_BITS).view(np.int64)
    )
    key_offsets = run_offsets(keys)
    ngram_text_ids = keys[key_offsets[:-1]] >> _HASH_BITS
    repeat_counts = np.diff(key_offsets) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, ngram_text_ids, repeat_counts)
    n_ngrams = np.maximum(np.diff(tokens.bounds) - ngram_size + 1, 1)
    return [
        np.bincount(ngram_text_ids, repeat_counts, n_texts) / n_ngrams,
        max_repeats / n_ngrams,
    ]
