"""Token counting for a unigram tokenizer, without materializing the tokens.

An Aho-Corasick automaton finds all pieces in a word, ordered by end position and then longest first. The Viterbi pass
stores only the best score and its token count at each position, so it needs no lattice or backtracking. The behaviour
matches the unigram model in the `tokenizers` library: scores are summed as doubles, a path is replaced only by a
strictly better one (so ties go to the longest final piece), and an out-of-vocabulary character scores 10 below the
lowest-scoring piece.
"""

from collections.abc import Mapping
from functools import cached_property
from heapq import merge
from math import inf
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strikesieve.llm.arrays import segment_sums
from strikesieve.llm.batches import ColumnBatch, with_computed_columns
from strikesieve.llm.pieces import SentencePieceModel

_UNKNOWN_PENALTY = 10.0
# Limits for the per-task token count cache: maximum number of entries, and maximum word length in characters.
_REMEMBERED_WORDS = 500_000
_REMEMBERED_LENGTH = 32


def with_token_counts(
    documents_df: DataFrame, model: SentencePieceModel, *, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the length of the text's best segmentation, treating model scores as log-probabilities.

    Null and empty texts count as 0, and long texts are not truncated. Rows are processed independently, so duplicates
    and empty inputs need no special handling. All columns are preserved, except that an existing `n_tokens` is replaced.
    """
    counter = UnigramCounter(model.scores, byte_fallback=model.byte_ids is not None)

    def count_tokens(texts: pa.Array) -> ColumnBatch:
        words = model.words(texts)
        counts = np.fromiter(
            map(counter.count, words.vocabulary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        return [segment_sums(counts[words.ids], words.bounds)]

    return with_computed_columns(
        documents_df, [text_column], count_tokens, "n_tokens long"
    )


class UnigramCounter:
    """Counts the unigram tokens in a word.

    With `byte_fallback`, an unknown character counts as one token per byte. Otherwise, consecutive unknown characters
    count as a single token.
    """

    def __init__(self, scores: Mapping[str, float], *, byte_fallback: bool):
        self._scores = dict(scores)
        self._byte_fallback = byte_fallback
        self._letters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._remembered: dict[str, int] = {}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score, 1))
        automaton.make_automaton()
        return automaton

    def count(self, word: str) -> int:
        count = self._remembered.get(word)
        if count is None:
            count = self._viterbi(word)
            if len(self._remembered) == _REMEMBERED_WORDS:
                self._remembered.clear()
            if len(word) <= _REMEMBERED_LENGTH:
                self._remembered[word] = count
        return count

    def _viterbi(self, word: str) -> int:
        matches = self._automaton.iter(word)
        if not self._letters.issuperset(word):
            matches = merge(matches, self._unknown_matches(word), key=itemgetter(0))
        # Entry i is for the prefix `word[:i + 1]`. The last entry (index -1) is for the empty prefix.
        best_scores = [-inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown_end = None
        for end, (length, score, n_tokens) in matches:
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                if not n_tokens:
                    n_tokens = int(last_unknown_end != prev_end)
                    last_unknown_end = end
                best_scores[end], counts[end] = score, counts[prev_end] + n_tokens
        return counts[len(word) - 1]

    def _unknown_matches(self, word: str) -> list[tuple[int, tuple[int, float, int]]]:
        """Return matches for out-of-vocabulary characters. Adjacent matches with a token count of 0 are fused later."""
        unknown_chars = (
            (index, char)
            for index, char in enumerate(word)
            if char not in self._letters
        )
        return [
            (index, (1, self._unknown_score, len(char.encode()) * self._byte_fallback))
            for index, char in unknown_chars
        ]
