import math
import random

import numpy as np
import pytest

from strikesieve.llm import queries
from strikesieve.llm.bm25 import InvertedIndex, with_impact_scores
from strikesieve.llm.decontamination import split_question_answer, with_leaks
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    random_prose,
    read_table_rows,
    read_texts_by_id,
    with_conflicting_columns,
)


def items(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, question string, answer string")
    )


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8])
def test_wand_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    frequency = 2 / np.arange(2, 402)
    impacts = (rng.random((300, 400)) < frequency) * rng.random((300, 400))
    impacts[rng.integers(0, 300, 400), np.arange(400)] = 0.5
    impacts /= impacts.sum(axis=1, keepdims=True)
    query_terms = rng.random((2500, 400)) < 3 * frequency
    entry_ids, term_ids = np.nonzero(impacts)
    scores = query_terms @ impacts.T
    expected = [
        (*hit, float(scores[*hit])) for hit in np.argwhere(scores >= threshold).tolist()
    ]
    actual = InvertedIndex(term_ids, entry_ids, impacts[entry_ids, term_ids]).search(
        *np.nonzero(query_terms), threshold
    )
    assert len(expected) > 100
    np.testing.assert_allclose(sorted(actual), expected)


def test_impact_scores_are_normalized_bm25_weights(spark):
    terms_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (2, "b")], "entry long, term string"
    )
    norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    a = math.log(2) * 2 * 2.2 / (2 + norm)
    b = math.log(1.2) * 2.2 / (1 + norm)
    assert_same_rows(
        with_impact_scores(terms_df),
        [(1, "a", a / (a + b)), (1, "b", b / (a + b)), (2, "b", 1.0)],
    )


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, data_dir
):
    passages = [row["text"] for row in read_table_rows(data_dir, "benchmark")]
    expected = [
        (doc_id, any(passage in text for passage in passages))
        for doc_id, text in read_texts_by_id(data_dir).items()
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )


@pytest.mark.parametrize("shard_bytes", [2**23, 2000])
def test_detects_leaks_despite_formatting_edits_and_surrounding_text(
    spark, shard_bytes
):
    # Synthetic benchmark items.
    question = "Which moon of Zorblat is the largest?"
    essay = random_prose(1, 50)
    story = random_prose(2, 400)
    test_set = [
        *[(1, question, "Old Grumbar")] * 2,
        (2, essay, None),
        (3, story, "no"),
        (4, "the", None),
    ]
    test_set += [
        (5, None, None),
        (None, "今天的天气怎么样", "很好"),
        (6, random_prose(3, 30), random_prose(4, 30)),
    ]
    cases = [
        (
            f"{random_prose(5, 61)} {question} It is old Grumbar. {random_prose(6, 80)}",
            [1],
        ),
        (f"{question} Nobody knows.", []),
        ("WHICH “moon” of\nZorblat—is the largest; old-Grumbar", [1]),
        (f"{random_prose(7, 40_000)} {essay}", [2]),
        (apply_random_edits(essay, 1, 4), [2]),
        (" ".join(random.Random(1).sample(essay.split(), 50)), []),
        (f"{essay} {essay} {story}", [2, 3]),
        (" ".join(story.split()[:40]), [3]),
        ("他问今天的天气怎么样，我说很好。", [None]),
        *((text, []) for text in (None, "", "?!", random_prose(8, 3000))),
    ]
    documents_df = make_documents_df(
        spark, [*enumerate(text for text, _ in cases), (None, essay), (None, essay)]
    )
    result_df = with_leaks(
        documents_df, items(spark, test_set), shard_bytes=shard_bytes
    )
    expected = [*enumerate(ids for _, ids in cases), (None, [2]), (None, [2])]
    assert_same_rows(
        result_df.select("doc_id", "leaks.item_id", "score"),
        [(*row, "mine") for row in expected],
    )


def test_detects_verbatim_overlap_regardless_of_offset_and_item_length(spark):
    # Synthetic benchmark items, two of which have the same text.
    short_words = random_prose(9, 56).split()
    long_words = random_prose(10, 400).split()
    test_set = [
        (i, " ".join(words[:42]), " ".join(words[42:]))
        for i, words in enumerate([short_words, long_words, long_words])
    ]
    cases = [
        (short_words[:20], [0]),
        (short_words[:12], []),
        (short_words[12:19], []),
        (short_words[19:26], []),
    ]
    cases += [([*short_words[:7], "gap", *short_words[7:14]], [])]
    cases += [
        (["filler"] * offset + long_words[offset : offset + 13] + ["filler"], [1, 2])
        for offset in range(388)
    ]
    documents_df = make_documents_df(
        spark, enumerate(" ".join(words) for words, _ in cases)
    )
    actual = sorted(
        with_leaks(documents_df, items(spark, test_set))
        .select("doc_id", "leaks")
        .collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in actual] == [
        ids for _, ids in cases
    ]
    assert 0 < min(leak.score for row in actual for leak in row.leaks) < 0.5


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        with_leaks(make_documents_df(spark, [(1, "some text")]), items(spark, []))
        .first()
        .leaks
        == []
    )
    assert (
        with_leaks(
            make_documents_df(spark, [(1, None)]),
            items(spark, [(1, random_prose(1, 9), "")]),
        )
        .first()
        .leaks
        == []
    )
    assert (
        with_leaks(
            make_documents_df(spark, []), items(spark, [(1, random_prose(1, 9), "")])
        ).collect()
        == []
    )


def test_splits_text_into_question_and_answer(spark):
    texts = [
        "Why? Or how? Thus.",
        "Pick one. ANSWER: b",
        "a b c d e f g h",
        "word",
        None,
    ]
    expected = [
        ("Why? Or how?", " Thus."),
        ("Pick one. ANSWER:", " b"),
        ("a b c d e f ", "g h"),
    ]
    result_df = split_question_answer(
        spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    )
    assert_same_rows(result_df.drop("item_id"), [*expected, ("word", ""), ("", "")])
