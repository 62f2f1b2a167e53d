"""Exact substring deduplication using a suffix array of the corpus, built one bucket at a time.

A suffix is a duplicate if its first `min_bytes` bytes also occur earlier, so suffixes are only sorted to that depth.

1. Partition suffixes into buckets by anchor (see `anchors`). Buckets with a single run need no sorting and are
   filtered out using hashes alone, before any text is shuffled.
2. Shuffle the text of the remaining runs, deduplicating identical substrings. Split oversized buckets until they fit.
3. Sort each bucket using a difference cover (see `suffixes`). Among equal suffixes, all but the earliest are duplicates.

Hashes are used only for partitioning. Equality is always determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikesieve.llm.anchors import iter_anchored_runs
from strikesieve.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    sorted_unique,
)
from strikesieve.llm.batches import (
    ColumnBatch,
    map_batches,
    map_groups,
    numbers,
    with_computed_columns,
)
from strikesieve.llm.identity import DOCUMENT_KEY, document_key_columns
from strikesieve.llm.suffixes import MIN_DEPTH, SuffixSorter
from strikesieve.operators.execution import materialize
from strikesieve.operators.scratch import ScratchSpace

_RANGE_SCHEMA = "doc long, variant long, start int, end int"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def with_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 100,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_runs: int = 2048,
) -> DataFrame:
    """Add `repeated_spans`: the maximal UTF-8 byte ranges covered by `min_bytes`-long substrings that also occur earlier.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same text. Substrings may overlap
    but never cross documents. Null or short texts have no spans, and long texts are not truncated. Null ids sort last.
    Rows with the same id and text count as one document and get the same spans; other id ties are broken by a hash of
    the text. Input columns are preserved, except that `repeated_spans` is overwritten. Empty input returns no rows.
    `bucket_runs` only affects task sizing.
    """
    if min_bytes < MIN_DEPTH:
        raise ValueError(f"min_bytes must be at least {MIN_DEPTH}")
    texts = documents.select(
        *document_key_columns(id_column, text_column), F.col(text_column).alias("text")
    )
    texts = texts.filter(F.octet_length("text") >= min_bytes)
    with ScratchSpace(documents.sparkSession) as scratch:
        candidates = scratch.table(_find_candidate_ranges(texts, min_bytes))
        schema = (
            "bucket long, lead int, bytes binary, doc long, variant long, start int"
        )
        runs = map_batches(
            texts.join(candidates, DOCUMENT_KEY),
            partial(_extract_candidate_runs, min_bytes),
            schema,
        )
        buckets = _split_skewed_buckets(runs, min_bytes, bucket_runs, scratch)
        earliest = map_groups(
            buckets,
            "bucket",
            partial(_find_earliest_suffixes, min_bytes),
            _RANGE_SCHEMA,
        )
        document_ranges = candidates.join(
            _collect_ranges_by_document(earliest, "earliest"), DOCUMENT_KEY, "left"
        )
        compute_spans = partial(_compute_repeated_spans, min_bytes)
        spans = materialize(
            with_computed_columns(
                document_ranges,
                ["contested", "earliest"],
                compute_spans,
                f"spans {_SPANS_SCHEMA}",
                consume=True,
            )
        )
    keyed_rows = documents.drop("repeated_spans").select(
        F.struct("*").alias("row"), *document_key_columns(id_column, text_column)
    )
    spans_or_empty = F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    return keyed_rows.join(spans, DOCUMENT_KEY, "left").select(
        "row.*", spans_or_empty.alias("repeated_spans")
    )


def with_kept_bytes(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `kept_bytes`, the bytes outside `repeated_spans`. The result may contain partial UTF-8 characters."""

    def remove_spans(texts: pa.Array, spans: pa.ListArray) -> ColumnBatch:
        return [[b"".join(segments) for segments in _iter_kept_segments(texts, spans)]]

    return with_computed_columns(
        documents, [text_column, "repeated_spans"], remove_spans, "kept_bytes binary"
    )


def remove_repeated_spans(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Remove `repeated_spans` from each text, including partially covered characters. Null texts become empty strings."""

    def remove_spans(texts: pa.Array, spans: pa.ListArray) -> ColumnBatch:
        return [
            [
                "".join(segment.decode(errors="ignore") for segment in segments)
                for segments in _iter_kept_segments(texts, spans)
            ]
        ]

    return with_computed_columns(
        documents,
        [text_column, "repeated_spans"],
        remove_spans,
        f"`{text_column}` string",
    )


def _collect_ranges_by_document(ranges: DataFrame, output_column: str) -> DataFrame:
    return ranges.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias(output_column)
    )


def _find_candidate_ranges(texts: DataFrame, depth: int) -> DataFrame:
    """Return each document's ranges of suffixes whose bucket contains more than one run."""
    runs = map_batches(
        texts,
        partial(_emit_run_buckets, depth),
        f"bucket long, shared boolean, {_RANGE_SCHEMA}",
    )
    with_counts = runs.withColumn(
        "n_runs", F.count("*").over(Window.partitionBy("bucket"))
    )
    return _collect_ranges_by_document(
        with_counts.filter("shared OR n_runs > 1"), "contested"
    )


def _emit_run_buckets(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield each run's bucket and position, flagging runs already known to share a bucket within this task.

    Only one flagged run needs the real bucket key for other tasks to detect the collision. The rest get synthetic keys
    to avoid skew, so a passage that occurs in every document adds only one row per task to each of its buckets.
    """
    emitted_buckets = np.empty(0, np.int64)
    for batch in batches:
        doc, variant = numbers(batch, *DOCUMENT_KEY)
        data, offsets = flatten_bytes(batch["text"])
        for runs in iter_anchored_runs(
            data, offsets[:-1], offsets[1:] - depth + 1, depth
        ):
            buckets, first_indices, inverse, counts = np.unique_all(runs.bucket)
            is_emitted = np.isin(buckets, emitted_buckets, assume_unique=True)
            is_shared = is_emitted | (counts > 1)
            row = offsets.searchsorted(runs.start, "right") - 1
            shuffle_keys = variant[row] + runs.start
            shuffle_keys[first_indices[~is_emitted]] = buckets[~is_emitted]
            start = runs.start - offsets[row]
            emitted_buckets = buckets[is_shared]
            yield shuffle_keys, is_shared[inverse], doc[row], variant[
                row
            ], start, start + runs.count


def _extract_candidate_runs(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield the bytes of each candidate run, keeping only the earliest of identical runs within a chunk."""
    for batch in batches:
        doc, variant = numbers(batch, *DOCUMENT_KEY)
        data, offsets = flatten_bytes(batch["text"])
        regions = [
            _merged(*ranges) + offset
            for ranges, offset in zip(_iter_range_arrays(batch["contested"]), offsets)
        ]
        view = memoryview(data)
        for runs in iter_anchored_runs(
            data,
            *np.hstack([regions[row] for row in np.lexsort((variant, doc))]),
            depth,
        ):
            first_index_by_bytes: dict[bytes, int] = {}
            for index, (run_start, count) in enumerate(
                zip(runs.start.tolist(), runs.count.tolist())
            ):
                first_index_by_bytes.setdefault(
                    bytes(view[run_start : run_start + count + depth - 1]), index
                )
            first_indices = list(first_index_by_bytes.values())
            row = offsets.searchsorted(runs.start[first_indices], "right") - 1
            start = runs.start[first_indices] - offsets[row]
            yield runs.bucket[first_indices], runs.lead[first_indices], list(
                first_index_by_bytes
            ), doc[row], variant[row], start


def _split_skewed_buckets(
    runs: DataFrame, depth: int, bucket_runs: int, scratch: ScratchSpace
) -> DataFrame:
    """Deduplicate runs to their earliest occurrence and split buckets until each has at most `bucket_runs` rows.

    The anchor of a common passage can occur in arbitrarily many contexts, which skews its bucket. Runs in such a bucket
    are split into narrower runs and rehashed on all the bytes shared by the suffixes in a run of that width. At width
    1, a bucket contains only identical substrings, which deduplicate to a single row.
    """
    bounded_dfs, width = [], depth
    while True:
        earliest = runs.groupBy("bucket", "lead", "bytes").agg(
            F.min(F.struct(*DOCUMENT_KEY, "start")).alias("place")
        )
        runs = scratch.table(earliest.select("bucket", "lead", "bytes", "place.*"))
        skewed_buckets = scratch.table(
            runs.groupBy("bucket").count().filter(F.col("count") > bucket_runs)
        )
        if width == 1 or skewed_buckets.isEmpty():
            return reduce(DataFrame.unionByName, bounded_dfs, runs)
        bounded_dfs.append(runs.join(skewed_buckets, "bucket", "left_anti"))
        width = max(1, width // 12)
        runs = _split_runs(
            runs.join(skewed_buckets, "bucket", "left_semi"), depth, width
        )


def _split_runs(runs: DataFrame, depth: int, width: int) -> DataFrame:
    """Split runs wherever the distance from a suffix to its anchor crosses a multiple of `width`."""
    last_suffix_sql = f"(length(bytes) - {depth})"
    distances_sql = f"sequence(int((lead - {last_suffix_sql}) div {width}) * {width}, lead, {width})"
    sub_runs = runs.selectExpr("*", f"explode({distances_sql}) AS distance").selectExpr(
        "*",
        f"greatest(0, lead - distance - {width - 1}) AS first",
        f"least({last_suffix_sql}, lead - distance) AS last",
    )
    return sub_runs.selectExpr(
        f"xxhash64(distance, substring(bytes, lead - distance + 1, {depth - width + 1})) AS bucket",
        "lead - first AS lead",
        f"substring(bytes, first + 1, last - first + {depth}) AS bytes",
        *DOCUMENT_KEY,
        "start + first AS start",
    )


def _find_earliest_suffixes(depth: int, block: pa.RecordBatch) -> ColumnBatch:
    """Sort the suffixes in a block of complete buckets and return the ranges of those that are first occurrences."""
    block = block.sort_by([(name, "ascending") for name in (*DOCUMENT_KEY, "start")])
    doc, variant, start = numbers(block, *DOCUMENT_KEY, "start")
    data, offsets = flatten_bytes(block["bytes"])
    is_earliest = np.zeros(len(data), bool)
    for suffixes, is_group_start in SuffixSorter(data, depth).sorted_buckets(
        concat_ranges(offsets[:-1], np.diff(offsets) - depth + 1)
    ):
        is_earliest[suffixes[is_group_start]] = True
    range_starts, range_ends = (
        np.flatnonzero(np.diff(is_earliest, prepend=False)).reshape(-1, 2).T
    )
    row = offsets.searchsorted(range_starts, "right") - 1
    shift = start[row] - offsets[row]
    return doc[row], variant[row], range_starts + shift, range_ends + shift


def _compute_repeated_spans(
    depth: int, contested: pa.ListArray, earliest: pa.ListArray
) -> ColumnBatch:
    """Return the byte spans covered by candidate (`contested`) suffixes that aren't first occurrences."""
    spans = []
    for candidate_ranges, earliest_ranges in zip(
        _iter_range_arrays(contested), _iter_range_arrays(earliest)
    ):
        candidate_ranges = _merged(*candidate_ranges).T.ravel()
        earliest_ranges = _merged(*earliest_ranges).T.ravel()
        boundaries = sorted_unique(np.concatenate([candidate_ranges, earliest_ranges]))
        repeat_indices = np.flatnonzero(
            candidate_ranges.searchsorted(boundaries, "right") % 2
            > earliest_ranges.searchsorted(boundaries, "right") % 2
        )
        spans.append(
            list(
                zip(
                    *_merged(
                        boundaries[repeat_indices],
                        boundaries[repeat_indices + 1] + depth - 1,
                    ).tolist()
                )
            )
        )
    return [spans]


def _iter_kept_segments(texts: pa.Array, spans: pa.ListArray) -> Iterator[list[bytes]]:
    for text, (span_starts, span_ends) in zip(
        texts.cast(pa.large_binary()).to_pylist(), _iter_range_arrays(spans)
    ):
        yield [
            text[start:end]
            for start, end in zip(
                [0, *span_ends.tolist()], [*span_starts.tolist(), len(text)]
            )
        ]


def _iter_range_arrays(
    range_lists: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start and end arrays for each list of ranges."""
    starts, ends = (
        column.to_numpy().astype(np.int64) for column in range_lists.flatten().flatten()
    )
    offsets = sizes_to_offsets(range_lists.value_lengths().fill_null(0).to_numpy())
    return (
        (starts[low:high], ends[low:high]) for low, high in pairwise(offsets.tolist())
    )


def _merged(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ranges and return a two-row array of starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return np.array([starts[is_gap[:-1]], ends[is_gap[1:]]])
