"""Detect licenses in text using ordered regex rules.

Each text is normalized and tokenized into words. A keyword prefilter selects the rules to run, so most texts need no
regex matching. A detection nested inside another is dropped because the longer match is more specific. When
detections partially overlap, the lower-priority one is dropped.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate
from math import prod
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from strikesieve.llm.batches import ColumnBatch, with_computed_columns
from strikesieve.llm.license_rules import RULES, LicenseRule

# Every occurrence of these phrases is reported, regardless of which rules match.
KEY_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
_PHRASE_CONFIDENCE = 0.5

_DETECTIONS_SCHEMA = (
    "array<struct<start: long, end: long, label: string, confidence: double>>"
)
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


class Detection(NamedTuple):
    """A rule match over the word span [`start`, `end`). The rule's confidence is also its priority."""

    start: int
    end: int
    label: str
    confidence: float


def with_licenses(
    documents: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    phrases: Mapping[str, str] = KEY_PHRASES,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_words`, `mentions` (key phrase matches), `detections` (rule matches) and `score` columns.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Word indices are zero-based.
    The score, from 0 to 1, is the confidence that the text contains any license or rights statement.

    Null and empty texts have no words and score 0. Long texts are not truncated. If detections have the same span and
    priority, the earlier rule wins. Rows are processed independently, so duplicate rows and empty DataFrames need no
    special handling. Input columns are preserved unless they share a name with an output column.
    """
    rule_matcher = _KeywordRuleMatcher(rules)
    phrase_matcher = _KeywordRuleMatcher(
        LicenseRule(
            label, max(phrase.split(), key=len), re.escape(phrase), _PHRASE_CONFIDENCE
        )
        for phrase, label in phrases.items()
    )

    def scan_text(text: bytes) -> tuple[int, list[Detection], list[Detection], float]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        mentions = sorted(phrase_matcher.matches(words))
        detections = resolve_overlaps(rule_matcher.matches(words))
        max_confidence_by_label = {
            match.label: match.confidence
            for match in sorted(detections or mentions, key=lambda x: x.confidence)
        }
        return (
            len(words),
            mentions,
            detections,
            1.0
            - prod(1 - confidence for confidence in max_confidence_by_label.values()),
        )

    def compute_batch(texts: pa.Array) -> ColumnBatch:
        return list(zip(*map(scan_text, texts.cast(pa.large_binary()).to_pylist())))

    schema = f"n_words long, mentions {_DETECTIONS_SCHEMA}, detections {_DETECTIONS_SCHEMA}, score double"
    return with_computed_columns(documents, [text_column], compute_batch, schema)


def resolve_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Drop nested and lower-priority overlapping detections, and return the rest sorted by position.

    The input must be in rule order, which is the tie-breaker for identical spans of equal priority.
    """
    outermost: list[Detection] = []
    for detection in sorted(detections, key=lambda x: (x.start, -x.end, -x.confidence)):
        if not outermost or detection.end > outermost[-1].end:
            outermost.append(detection)
    resolved, confidence_by_word_idx = [], {}
    for detection in sorted(outermost, key=lambda x: -x.confidence):
        span = range(detection.start, detection.end)
        if all(
            confidence_by_word_idx.get(word_idx, 0) <= detection.confidence
            for word_idx in span
        ):
            resolved.append(detection)
            confidence_by_word_idx |= dict.fromkeys(span, detection.confidence)
    return sorted(resolved)


class _KeywordRuleMatcher:
    def __init__(self, rules: Iterable[LicenseRule]):
        self._rules = list(rules)
        # Use a lookahead to try every word position, so overlapping matches of the same rule are found.
        self._patterns = [f" (?=({rule.pattern}) )".encode() for rule in self._rules]
        self._gated_by = defaultdict(list)
        for rule_idx, rule in enumerate(self._rules):
            for keyword in rule.keywords.encode().split():
                self._gated_by[keyword].append(rule_idx)
        self._keywords = frozenset(self._gated_by)

    def matches(self, words: list[bytes]) -> Iterator[Detection]:
        candidate_indices = {
            rule_idx
            for keyword in self._keywords.intersection(words)
            for rule_idx in self._gated_by[keyword]
        }
        text = b" ".join([b"", *words, b""]) if candidate_indices else b""
        word_idx_by_offset = {}
        for rule_idx in sorted(candidate_indices):
            rule = self._rules[rule_idx]
            for match in re.finditer(self._patterns[rule_idx], text):
                word_idx_by_offset = word_idx_by_offset or _map_offsets_to_word_indices(
                    words
                )
                yield Detection(
                    word_idx_by_offset[match.start()],
                    word_idx_by_offset[match.end(1)],
                    rule.label,
                    rule.confidence,
                )


def _map_offsets_to_word_indices(words: list[bytes]) -> dict[int, int]:
    """Map the byte offset of each space in the joined text to the index of the following word."""
    return {
        offset: word_idx
        for word_idx, offset in enumerate(
            accumulate((len(word) + 1 for word in words), initial=0)
        )
    }
