import hashlib
import random
import re

import numpy as np
import pytest

from strikesieve.llm import queries
from strikesieve.llm.repeats import (
    with_kept_bytes,
    with_repeated_spans,
    remove_repeated_spans,
)
from strikesieve.llm.suffixes import SuffixSorter
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    random_prose,
    read_texts_by_id,
)


def brute_force_repeated_spans(
    texts: dict[int, str], min_length: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                repeat_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans[doc_id] = [run.span() for run in re.finditer(b"x+", repeat_mask)]
    return spans


@pytest.mark.parametrize("depth", [32, 47, 100, 131])
def test_suffix_order_matches_naive_sort(depth):
    rng = random.Random(depth)
    data = (
        bytes(rng.choices(b"\x00\xff", [40, 1], k=3000))
        + b"abc" * 200
        + random_prose(1, 60).encode() * 3
    )
    starts = np.arange(len(data) - depth + 1)
    buckets = list(
        SuffixSorter(np.frombuffer(data, np.uint8), depth).sorted_buckets(
            starts, bucket_size=300
        )
    )
    order, is_new_prefix = (np.concatenate(parts).tolist() for parts in zip(*buckets))
    prefixes = [data[start : start + depth] for start in order]
    assert len(buckets) > 3
    assert order == sorted(
        starts.tolist(), key=lambda start: data[start : start + depth]
    )
    assert is_new_prefix == [
        prefix != previous for prefix, previous in zip(prefixes, [None, *prefixes])
    ]


def test_span_removal_matches_brute_force_on_sample_documents(spark, data_dir):
    texts, expected = read_texts_by_id(data_dir), []
    for doc_id, spans in brute_force_repeated_spans(texts, 100).items():
        data, bounds = texts[doc_id].encode(), [
            0,
            *(offset for span in spans for offset in span),
            None,
        ]
        kept_bytes = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


@pytest.mark.parametrize("length", [100, 40])
def test_finds_repeats_in_shared_passages_and_periodic_and_long_texts(spark, length):
    rng = random.Random(2)
    passage = random_prose(1, 50)
    long_text = random_prose(2, 90_000)
    at_threshold = "".join(rng.choices("xyz", k=length))
    below_threshold = "".join(rng.choices("uvw", k=length - 1))
    texts = [
        *(
            f"{random_prose(10 + seed, 20)} {passage[: 60 + 5 * seed]} {random_prose(90 + seed, 20)}"
            for seed in range(60)
        ),
        *(apply_random_edits(passage, seed, 1) for seed in range(20)),
        *(
            f"1{at_threshold}2",
            f"3{at_threshold}4",
            f"1{below_threshold}2",
            f"3{below_threshold}4",
            at_threshold[:30],
            at_threshold[30:],
        ),
        *(
            None,
            "",
            "a" * 5000,
            "ab" * 700,
            "é" * 300,
            long_text,
            long_text[515_000:535_000],
        ),
    ]
    texts_by_id = {(i * 37) % 101 - 50: text for i, text in enumerate(texts)}
    actual_df = with_repeated_spans(
        make_documents_df(spark, texts_by_id.items()), length, bucket_runs=3
    )
    assert dict(
        actual_df.select("doc_id", "repeated_spans").collect()
    ) == brute_force_repeated_spans(texts_by_id, length)


def test_handles_duplicate_and_null_ids_and_split_multibyte_characters(spark):
    shared_prefix = "".join(random.Random(3).choices("abcdefgh", k=120))
    docs_df = make_documents_df(
        spark,
        [
            (5, shared_prefix + "é!"),
            (5, shared_prefix + "é!"),
            (None, shared_prefix + "è?"),
            (6, None),
        ],
    )
    spans_df = with_repeated_spans(docs_df)
    assert spans_df.columns == [*docs_df.columns, "repeated_spans"]
    actual_df = remove_repeated_spans(with_kept_bytes(spans_df)).select(
        "doc_id", "text", "kept_bytes", "spans"
    )
    unchanged_row = (5, shared_prefix + "é!", (shared_prefix + "é!").encode(), "mine")
    assert_same_rows(
        actual_df,
        [
            unchanged_row,
            unchanged_row,
            (None, "?", b"\xa8?", "mine"),
            (6, "", b"", "mine"),
        ],
    )


def test_empty_table_has_no_repeated_spans(spark):
    assert (
        with_kept_bytes(with_repeated_spans(make_documents_df(spark, []))).collect()
        == []
    )
