import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strikesieve.llm import queries
from strikesieve.llm.license_rules import RULES
from strikesieve.llm.licenses import (
    KEY_PHRASES,
    Detection,
    resolve_overlaps,
    with_licenses,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, random_prose, read_texts_by_id

NOTICES = {
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["apache-2.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU General Public License as published by the Free Software Foundation, either version 3 of the License,\n"
    " * or (at your option) any later version.": ["gpl-3.0-or-later"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0": ["cc-by-nc-sa-3.0"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Released under the MIT License. Or under GPLv3.": ["mit", "gpl-3.0"],
    "© 2020. Alle Rechte vorbehalten. Tous droits réservés.": ["reserved", "reserved"],
    "Er kam mit dem Zug. The general public has rights, and a table is reserved.": [],
}


def reference_summary(text: str) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    mentions = [
        (start, label)
        for phrase, label in KEY_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_summary_matches_reference_on_sample_documents(spark, data_dir):
    actual = queries.license_summary(spark, data_dir).collect()
    expected = [
        (doc_id, *reference_summary(text))
        for doc_id, text in read_texts_by_id(data_dir).items()
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
    assert all(0 < row.score < 1 if row.labels else row.score == 0 for row in actual)


def test_labels_notice_with_most_specific_rule(spark):
    actual_df = with_licenses(make_documents_df(spark, enumerate(NOTICES))).select(
        "text", "detections.label"
    )
    assert dict(actual_df.collect()) == NOTICES


def test_handles_edge_case_texts(spark):
    texts = [
        None,
        "",
        "cc",
        "CC_BY cc cc\x00by",
        "écc by cc byé",
        "cc by",
        "All rights reserved. " * 5000,
    ]
    rows = [
        *enumerate(texts),
        (None, f"{random_prose(1, 50_000)} general-public-license"),
        (None, "cc by"),
        (None, "cc by"),
    ]
    actual_df = with_licenses(make_documents_df(spark, rows)).selectExpr(
        "doc_id",
        "n_words",
        "size(mentions)",
        "array_min(mentions.start)",
        "array_max(mentions.start)",
        "row",
    )
    assert_same_rows(
        actual_df,
        [(doc_id, *reference_summary(text or "")[:4], "mine") for doc_id, text in rows],
    )
    assert with_licenses(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("found", "expected"),
    [
        ([(1, 3, "inner", 0.9), (0, 5, "outer", 0.6)], ["outer"]),
        (
            [(0, 3, "weak", 0.6), (0, 3, "strong", 0.9), (0, 3, "later", 0.9)],
            ["strong"],
        ),
        (
            [(0, 3, "weak", 0.6), (2, 5, "strong", 0.9), (5, 6, "apart", 0.1)],
            ["strong", "apart"],
        ),
        ([(0, 3, "one", 0.6), (2, 5, "other", 0.6)], ["one", "other"]),
    ],
)
def test_resolves_overlapping_detections(found, expected):
    assert [
        detection.label
        for detection in resolve_overlaps(Detection(*fields) for fields in found)
    ] == expected


def test_keyword_prefilter_has_no_false_negatives():
    for rule in RULES:

        @settings(max_examples=12, deadline=None, database=None, derandomize=True)
        @given(match=st.from_regex(rule.pattern, fullmatch=True), rule=st.just(rule))
        def assert_contains_keyword(match, rule):
            assert set(match.split(" ")) & set(rule.keywords.split()), rule

        assert_contains_keyword()
