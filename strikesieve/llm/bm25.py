"""A BM25 index that retrieves every entry above a score threshold using block-max WAND (Ding and Suel, 2011)."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikesieve.llm.arrays import concat_ranges, run_offsets, sorted_unique
from strikesieve.operators.joins import skew_aware_join

_BLOCK_ENTRIES = 32
# Queries run in batches of up to 2**_QUERY_BITS. A query ID, block ID and cursor pack into one integer sort key.
_QUERY_BITS = 10
_BLOCK_BITS = 24
_CURSOR_BITS = 29
# Prevents rounding error in summed upper bounds from pruning a score that is exactly at the threshold.
_SCORE_TOLERANCE = 1e-9


def with_impact_scores(
    terms_df: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Compute each term's `impact`, its share of the entry's BM25 self-score, from `(entry, term)` occurrence rows.

    A query's score for an entry is the sum of the impacts of the matching terms, so it is 1 if all terms match.
    Entries must be of bounded length.
    """
    n_entries, n_terms = terms_df.agg(F.count_distinct("entry"), F.count("*")).first()
    term_freq_df = terms_df.groupBy("entry", "term").count()
    doc_freq_df = term_freq_df.groupBy("term").agg(F.count("*").alias("n_with"))
    idf = F.log1p((n_entries - F.col("n_with") + 0.5) / (F.col("n_with") + 0.5))
    entry_window = Window.partitionBy("entry")
    relative_length = F.sum("count").over(entry_window) * n_entries / max(n_terms, 1)
    weight = (
        idf
        * F.col("count")
        * (k1 + 1)
        / (F.col("count") + k1 * (1 - b + b * relative_length))
    )
    weighted_df = skew_aware_join(term_freq_df, doc_freq_df, ["term"]).withColumn(
        "weight", weight
    )
    return weighted_df.select(
        "entry",
        "term",
        (F.col("weight") / F.sum("weight").over(entry_window)).alias("impact"),
    )


class InvertedIndex:
    """Posting lists over integer term and entry IDs, split into blocks at the same entry boundaries in every list.

    A cursor points to one block of one posting list. Each list ends with an empty sentinel block past the last entry.
    """

    def __init__(
        self, term_ids: np.ndarray, entry_ids: np.ndarray, impacts: np.ndarray
    ):
        order = np.lexsort((entry_ids, term_ids))
        term_ids = term_ids[order].astype(np.int64)
        self._entry = entry_ids[order]
        self._impact = impacts[order]
        self._end = int(entry_ids.max()) // _BLOCK_ENTRIES + 1
        stride = self._end + 1
        all_term_ids = np.arange(term_ids[-1] + 1)
        posting_keys = term_ids * stride + self._entry // _BLOCK_ENTRIES
        self._keys = sorted_unique(
            np.concatenate([posting_keys, all_term_ids * stride + self._end])
        )
        self._block = self._keys % stride
        self._postings = np.append(
            posting_keys.searchsorted(self._keys), len(posting_keys)
        )
        self._first = self._keys.searchsorted(all_term_ids * stride)
        self._block_max = np.zeros(len(self._keys))
        np.maximum.at(
            self._block_max, self._keys.searchsorted(posting_keys), self._impact
        )
        self._list_max = np.maximum.reduceat(self._block_max, self._first)[
            self._keys // stride
        ]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every `(query, entry, score)` that meets a positive `threshold`, given parallel query and term IDs."""
        pairs = sorted_unique(query_ids << 32 | term_ids)
        for batch in np.split(pairs, run_offsets(pairs >> 32 + _QUERY_BITS)[1:])[:-1]:
            base_query_id = batch[0] >> 32
            for queries, entries, scores in self._walk(
                (batch >> 32) - base_query_id,
                self._first[batch & 0xFFFFFFFF],
                threshold,
            ):
                yield from zip(
                    (queries + base_query_id).tolist(),
                    entries.tolist(),
                    scores.tolist(),
                )

    def _walk(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Repeatedly advance each query to its pivot block, and score it if its block-max bound meets the threshold."""
        threshold -= _SCORE_TOLERANCE
        while len(cursors):
            packed = np.sort(
                (query_ids << _BLOCK_BITS | self._block[cursors]) << _CURSOR_BITS
                | cursors
            )
            query_ids = packed >> _BLOCK_BITS + _CURSOR_BITS
            cursors = packed & (1 << _CURSOR_BITS) - 1
            blocks = self._block[cursors]
            pivots = self._pivots(query_ids, cursors, blocks, threshold)

            lagging = np.flatnonzero(blocks < pivots)
            cursors[lagging] = self._keys.searchsorted(
                self._keys[cursors[lagging]] + (pivots - blocks)[lagging]
            )
            at_pivot = (self._block[cursors] == pivots) & (pivots < self._end)
            upper_bounds = np.bincount(query_ids, self._block_max[cursors] * at_pivot)
            candidates = np.flatnonzero(
                at_pivot & (upper_bounds >= threshold)[query_ids]
            )
            if len(candidates):
                yield self._scores(
                    query_ids[candidates], cursors[candidates], threshold
                )

            cursors += at_pivot
            active = self._block[cursors] < self._end
            query_ids = query_ids[active]
            cursors = cursors[active]

    def _pivots(
        self,
        query_ids: np.ndarray,
        cursors: np.ndarray,
        blocks: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Return each cursor's pivot: the first block where its query's cumulative list maxima meet the threshold."""
        offsets = run_offsets(query_ids)
        cumulative_bounds = np.concatenate([[0], np.cumsum(self._list_max[cursors])])
        pivot_idx = np.maximum(
            cumulative_bounds.searchsorted(cumulative_bounds[offsets[:-1]] + threshold)
            - 1,
            offsets[:-1],
        )
        return np.repeat(
            np.where(
                pivot_idx < offsets[1:], blocks.take(pivot_idx, mode="clip"), self._end
            ),
            np.diff(offsets),
        )

    def _scores(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        sizes = self._postings[cursors + 1] - self._postings[cursors]
        postings = concat_ranges(self._postings[cursors], sizes)
        slots = (
            np.repeat(query_ids * _BLOCK_ENTRIES, sizes)
            + self._entry[postings] % _BLOCK_ENTRIES
        )
        scores = np.bincount(slots, self._impact[postings])
        hits = np.flatnonzero((scores >= threshold) & (scores > 0))
        hit_query_ids, offset_in_block = np.divmod(hits, _BLOCK_ENTRIES)
        return (
            hit_query_ids,
            self._block[cursors[query_ids.searchsorted(hit_query_ids)]] * _BLOCK_ENTRIES
            + offset_in_block,
            scores[hits],
        )
