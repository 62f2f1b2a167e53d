"""Detect training documents that contain test set items.

Items are indexed with BM25, with long items split into multiple index entries. Each passage of each document is run
as a query and retrieves all entries above a score threshold. BM25 ignores word order, so each hit is then verified by
the n-gram overlap of the item's question and answer with the text around the passage. A partial quote of an entry can
score below any useful threshold, so long exact matches are also looked up by n-gram fingerprint.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    splitmix64,
    concat_ranges,
)
from strikesieve.llm.batches import ColumnBatch, with_computed_columns
from strikesieve.llm.bm25 import InvertedIndex, with_impact_scores
from strikesieve.llm.words import TokenizedTexts, plain_words
from strikesieve.operators.execution import materialize

LEAKS_SCHEMA = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"

# Passages start every `_STRIDE` words and overlap by the maximum entry length, so a quoted entry always fits in one.
_ENTRY_WORDS, _STRIDE = 32, 64


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for deciding that a passage contains an item.

    The passage must reach `min_score`, as a fraction of the entry's BM25 score against itself. An item word overlaps
    if it is part of an n-gram of `run_words` words that also occurs in the text. Both the question and the answer must
    reach `min_overlap`, or just one of them if at least `quote_words` words overlap in total. An exact match of
    `quote_words` consecutive words is sufficient regardless of score and item length. Items shorter than
    `min_item_words` are skipped because they are indistinguishable from ordinary text.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    run_words: int = 3
    quote_words: int = 13
    min_item_words: int = 5


def with_leaks(
    documents: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    *,
    text_column: str = "text",
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Add `leaks`: the `(item_id, question, answer)` items found in the text, sorted by id, with score and overlaps.

    Matching ignores case, punctuation and whitespace. The index is shipped to the tasks, so documents are not
    shuffled. Item sets larger than `shard_bytes` are sharded, which adds one scan per shard but gives the same result.

    Null and empty texts have no leaks, and long texts are searched in full. A missing question or answer is not
    required to match and has a null overlap. Duplicate items count once; duplicate documents each get a result. All
    input columns are preserved, except that an existing `leaks` column is replaced. Either input may be empty.
    """
    schema = "question array<string>, answer array<string>"
    items = items.select(F.col("item_id").cast("long"), "question", "answer")
    items = with_computed_columns(
        items, ["question", "answer"], _tokenize_columns, schema
    ).distinct()
    items = items.filter(
        F.size("question") + F.size("answer") >= max(1, thresholds.min_item_words)
    )
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
    n_bytes = items.selectExpr(
        "coalesce(sum(octet_length(concat_ws(' ', question, answer))), 0)"
    ).first()[0]

    words_df = items.selectExpr("item", "concat(question, answer) AS words")
    terms_df = words_df.selectExpr(
        "item", "size(words) AS n", "posexplode(words) AS (place, term)"
    )
    terms_df = terms_df.selectExpr(
        f"struct(item, place * ceil(n / {_ENTRY_WORDS}) div n AS part) AS entry", "term"
    )
    postings_df = materialize(
        with_impact_scores(terms_df).select("entry.*", "term", "impact")
    )

    result_df = documents.withColumn("leaks", F.array().cast(LEAKS_SCHEMA))
    n_shards = ceil(n_bytes / shard_bytes)
    for shard_id in range(n_shards):
        in_shard = F.pmod(F.xxhash64("item"), n_shards) == shard_id
        if len(shard_items := items.filter(in_shard).toArrow()):
            shard = _IndexShard(
                shard_items, postings_df.filter(in_shard).toArrow(), thresholds
            )
            input_df = materialize(result_df) if shard_id else result_df
            result_df = with_computed_columns(
                input_df,
                [text_column, "leaks"],
                shard.add_leaks,
                f"leaks {LEAKS_SCHEMA}",
            )
    return result_df


def split_question_answer(benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """Split single-text benchmark items into `question` and `answer` columns.

    The answer is the text after the last question mark or `Answer:`. An item with neither is treated as a completion
    task, with its last quarter as the answer.
    """
    text = F.coalesce(text_column, F.lit(""))
    explicit_question = F.regexp_substr(text, F.lit(r"(?is)\A.*(?:\?|\banswer\s*:)"))
    completion_prompt = F.regexp_substr(
        F.left(text, F.ceil(F.length(text) * 0.75).cast("int")), F.lit(r"(?s)\A.*\s")
    )
    question = F.coalesce(explicit_question, completion_prompt, text)
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _tokenize_columns(*columns: pa.Array) -> ColumnBatch:
    return [
        to_list_array(words.vocabulary.take(words.ids), words.bounds)
        for words in map(plain_words, columns)
    ]


class _IndexShard:
    """A shard of the items and its search index, serialized and sent to each task."""

    def __init__(self, items: pa.Table, postings: pa.Table, thresholds: LeakThresholds):
        terms = postings["term"].combine_chunks().dictionary_encode()
        item_rows = (
            pc.index_in(postings["item"], items["item"]).to_numpy().astype(np.int64)
        )
        entry_keys, entry_ids = np.unique_inverse(
            item_rows << 32 | postings["part"].to_numpy()
        )
        self._items = items
        self._item_of = entry_keys >> 32
        self._rules = thresholds
        self._terms = {
            term: term_id for term_id, term in enumerate(terms.dictionary.to_pylist())
        }
        term_ids = terms.indices.to_numpy()
        impacts = postings["impact"].to_numpy()
        order = np.argsort(entry_ids)
        self._index = InvertedIndex(term_ids, entry_ids, impacts)
        self._postings = term_ids[order], entry_ids[order], impacts[order]
        self._posting_bounds = sizes_to_offsets(np.bincount(item_rows))

        texts = [item["question"] + item["answer"] for item in items.to_pylist()]
        token_ids = np.array(
            [self._terms[word] for text in texts for word in text], np.int64
        )
        ngram_item_rows, _, fingerprints = _ngram_fingerprints(
            token_ids,
            sizes_to_offsets(np.array(list(map(len, texts)))),
            thresholds.quote_words,
        )
        self._prints = np.sort(fingerprints)
        self._item_of_print = ngram_item_rows[np.argsort(fingerprints)]

    def add_leaks(self, texts: pa.Array, existing_leaks: pa.ListArray) -> ColumnBatch:
        words = plain_words(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        leaks = existing_leaks.to_pylist()
        confirmed = set()
        for score, row, start, item_row in self._retrieve(words, vocabulary):
            if (row, item_row) in confirmed:
                continue
            item = self._items.slice(item_row, 1).to_pylist()[0]
            margin = len(item["question"]) + len(item["answer"])
            word_ids = words.ids[words.bounds[row] : words.bounds[row + 1]]
            context = vocabulary[
                word_ids[
                    max(0, start - margin) : start + _STRIDE + _ENTRY_WORDS + margin
                ]
            ].tolist()
            if overlaps := self._verified(item["question"], item["answer"], context):
                confirmed.add((row, item_row))
                leaks[row].append(
                    {"item_id": item["item_id"], "score": score, **overlaps}
                )
        return [
            [
                sorted(
                    row_leaks,
                    key=lambda leak: (leak["item_id"] is None, leak["item_id"] or 0),
                )
                for row_leaks in leaks
            ]
        ]

    def _retrieve(
        self, words: TokenizedTexts, vocabulary: np.ndarray
    ) -> list[tuple[float, int, int, int]]:
        """Return `(score, text row, passage start, item row)` for each hit, in descending score order."""
        token_ids = np.array(
            [self._terms.get(word, -1) for word in vocabulary], np.int64
        )[words.ids]
        known_indices = np.flatnonzero(token_ids >= 0)
        passage_offsets = sizes_to_offsets(-(-np.diff(words.bounds) // _STRIDE))
        # Compute positions as if each text were padded to a multiple of the stride.
        positions = known_indices + np.repeat(
            (passage_offsets * _STRIDE - words.bounds)[:-1],
            np.diff(known_indices.searchsorted(words.bounds)),
        )
        passage_ids = positions // _STRIDE
        term_ids = token_ids[known_indices]
        has_previous = np.ones(passage_offsets[-1] + 1, bool)
        has_previous[passage_offsets] = False
        in_overlap = (positions % _STRIDE < _ENTRY_WORDS) & has_previous[passage_ids]
        queries = np.concatenate(
            [passage_ids, passage_ids[in_overlap] - 1]
        ), np.concatenate([term_ids, term_ids[in_overlap]])
        hits = []
        for passage_id, entry_id, score in self._index.search(
            *queries, self._rules.min_score
        ):
            row = int(passage_offsets.searchsorted(passage_id, "right")) - 1
            hits.append(
                (
                    round(score, 9),
                    row,
                    (passage_id - int(passage_offsets[row])) * _STRIDE,
                    int(self._item_of[entry_id]),
                )
            )
        for row, start, item_row in self._quotes(token_ids, words.bounds) - {
            hit[1:] for hit in hits
        }:
            text = token_ids[words.bounds[row] : words.bounds[row + 1]]
            hits.append(
                (
                    self._score(item_row, text[start : start + _STRIDE + _ENTRY_WORDS]),
                    row,
                    start,
                    item_row,
                )
            )
        return sorted(hits, reverse=True)

    def _quotes(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return `(text row, passage start, item row)` for each `quote_words`-gram matching an item's fingerprint."""
        rows, positions, fingerprints = _ngram_fingerprints(
            token_ids, offsets, self._rules.quote_words
        )
        first_match = self._prints.searchsorted(fingerprints)
        n_matches = self._prints.searchsorted(fingerprints, "right") - first_match
        matches = (
            rows.repeat(n_matches),
            (positions - positions % _STRIDE).repeat(n_matches),
            self._item_of_print[concat_ranges(first_match, n_matches)],
        )
        return set(zip(*(column.tolist() for column in matches)))

    def _score(self, item_row: int, passage: np.ndarray) -> float:
        """Return the passage's highest BM25 score across an item's entries."""
        start, end = self._posting_bounds[item_row : item_row + 2]
        term_ids, entry_ids, impacts = (column[start:end] for column in self._postings)
        return round(
            float(
                np.bincount(
                    entry_ids - entry_ids[0], impacts * np.isin(term_ids, passage)
                ).max()
            ),
            9,
        )

    def _verified(
        self, question: list[str], answer: list[str], text: list[str]
    ) -> dict[str, float] | None:
        thresholds = self._rules
        parts = {
            name: part
            for name, part in (
                ("question_overlap", question),
                ("answer_overlap", answer),
            )
            if part
        }
        overlap_counts = {
            name: _count_overlapping_words(part, text, thresholds.run_words)
            for name, part in parts.items()
        }
        overlaps = {
            name: overlap_counts[name] / len(part) for name, part in parts.items()
        }
        any_or_all = (
            any if sum(overlap_counts.values()) >= thresholds.quote_words else all
        )
        meets_threshold = any_or_all(
            overlap >= thresholds.min_overlap for overlap in overlaps.values()
        )
        return (
            overlaps
            if meets_threshold
            or _count_overlapping_words(question + answer, text, thresholds.quote_words)
            else None
        )


def _ngram_fingerprints(
    token_ids: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text row, position and fingerprint of each n-gram with no out-of-vocabulary (negative) token ids."""
    n_unknown = sizes_to_offsets(token_ids < 0)
    starts = np.flatnonzero(
        n_unknown[ngram_size:] == n_unknown[: max(0, len(n_unknown) - ngram_size)]
    )
    rows = offsets[:-1].searchsorted(starts, "right") - 1
    in_bounds = starts + ngram_size <= offsets[rows + 1]
    starts = starts[in_bounds]
    rows = rows[in_bounds]
    fingerprints = np.zeros(in_bounds.sum(), np.uint64)
    for i in range(ngram_size):
        fingerprints = splitmix64(
            fingerprints + token_ids[starts + i].astype(np.uint64)
        )
    return rows, starts - offsets[rows], fingerprints


def _count_overlapping_words(part: list[str], text: list[str], ngram_size: int) -> int:
    """Count the words of `part` in n-grams shared with `text`. A part shorter than `ngram_size` must match in full."""
    size = min(ngram_size, len(part))
    text_ngrams = set(zip(*(text[offset:] for offset in range(size))))
    starts = (
        start
        for start in range(len(part) - size + 1)
        if tuple(part[start : start + size]) in text_ngrams
    )
    return len({start + offset for start in starts for offset in range(size)})
