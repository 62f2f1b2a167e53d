import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from strikesieve.llm import queries
from strikesieve.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from strikesieve.llm.shingles import build_shingle_sets, compute_minhash_signatures
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    random_prose,
    reference_connected_components,
    read_texts_by_id,
)


def brute_force_dedup(texts: dict[int, str], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n_shared in overlaps
        if n_shared
        and 100 * n_shared >= 80 * (len(shingles[a]) + len(shingles[b]) - n_shared)
    ]
    return [
        (doc, len(shingles[doc]), root, doc == root)
        for doc, root in reference_connected_components(shingles, edges).items()
    ]


def test_matches_brute_force_on_sample_documents(spark, data_dir):
    assert_same_rows(
        queries.near_duplicate_documents(spark, data_dir),
        brute_force_dedup(read_texts_by_id(data_dir), 4),
    )


def test_clusters_near_similarity_threshold_match_brute_force(spark):
    base = random_prose(1, 150)
    template = random_prose(2, 90)
    chain_words = random_prose(3, 400).split()
    texts = [
        *(apply_random_edits(base, seed, 1 + seed % 5) for seed in range(120)),
        *(
            f"{template} {random_prose(100 + seed, 6 + seed % 14)}"
            for seed in range(90)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *[random_prose(4, 30)] * 100,
        *(
            None,
            "",
            " \t\n",
            "",
            "One two",
            "one\u000bTWO ",
            "two one",
            "É b",
            "é b",
            "a b",
            "a b",
        ),
        *("a b c d e f g h i", "a b c d e f g h", "k l m n o p q r", "k l m n o p q"),
        *(random_prose(5, 60_000), apply_random_edits(random_prose(5, 60_000), 1, 500)),
    ]
    texts_by_id = {(i * 7919) % 1009 - 500: text for i, text in enumerate(texts)}
    actual_df = find_near_duplicates(
        make_documents_df(spark, texts_by_id.items()), MinHash(block_texts=8)
    )
    assert_same_rows(actual_df, brute_force_dedup(texts_by_id, 5))


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    first, second, third = (random_prose(seed, 200) for seed in range(3))
    rows = [
        (1, first),
        (1, first),
        (1, apply_random_edits(first, 1, 1)),
        (1, second),
        (None, second),
        (None, third),
        (2, None),
    ]
    docs_df = make_documents_df(spark, [*rows, (3, None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "row"),
        [(doc_id, "mine") for doc_id in (1, 1, None, 2, 3)],
    )


def test_empty_table_has_no_duplicates(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_collisions_follow_binomial_distribution_assumed_by_threshold():
    texts = [
        " ".join(f"w{pair}x{i}" for i in range(start, start + 90))
        for pair in range(2000)
        for start in (0, 10)
    ]
    signatures = compute_minhash_signatures(
        *build_shingle_sets(pa.array(texts), 1), 128
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.4)
    assert collisions.std() == pytest.approx(np.sqrt(128 * 0.8 * 0.2), rel=0.06)
    assert collisions.min() >= MinHash().min_collisions


def test_rejects_too_few_coordinates():
    with pytest.raises(ValueError):
        MinHash(n_coordinates=4)
