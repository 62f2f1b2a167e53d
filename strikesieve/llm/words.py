"""Dictionary-encoded words for a batch of texts, so that expensive operations run once per distinct word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strikesieve.llm.arrays import sizes_to_offsets, concat_ranges


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. The words of text `i` are `ids[bounds[i]:bounds[i + 1]]`, indexing `vocabulary`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> Self:
        """Build from one list of strings per text, dropping empty strings."""
        tokens = token_lists.flatten()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        offsets = sizes_to_offsets(is_non_empty)[
            sizes_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace."""
        return cls.of(pc.ascii_split_whitespace(texts))

    def replaced(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each word to its list of values, returning the flattened values and per-text offsets.

        `values` and `offsets` define one list per vocabulary entry.
        """
        sizes = np.diff(offsets)[self.ids]
        return (
            values[concat_ranges(offsets[self.ids], sizes)],
            sizes_to_offsets(sizes)[self.bounds],
        )


def plain_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase, NFKC-normalized alphanumeric words. Each ideograph or kana is a separate word."""
    raw_words = TokenizedTexts.between_spaces(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(raw_words.vocabulary, "NFKC"))
    cjk_padded = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    parts = TokenizedTexts.of(pc.split_pattern_regex(cjk_padded, r"[^\pL\pN\pM]+"))
    return TokenizedTexts(
        parts.vocabulary, *raw_words.replaced(parts.ids, parts.bounds)
    )
