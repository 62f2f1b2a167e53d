import math

import numpy as np
import pytest

from strikesieve.llm import embeddings, queries
from strikesieve.llm.embeddings import RandomProjectionLSH, find_near_duplicate_vectors
from strikesieve.llm.tiles import tiled
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    reference_connected_components,
    read_table_rows,
    with_conflicting_columns,
)


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(is_similar, 1)).tolist()
    )
    return [
        (i, int(is_similar[i].sum()) - 1, root, i == root) for i, root in roots.items()
    ]


def test_sample_vectors_match_brute_force(spark, data_dir):
    rows = sorted(
        read_table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    ids = [row["vec_id"] for row in rows]
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    result_df = queries.near_duplicate_embeddings(spark, data_dir)
    assert_same_rows(
        result_df,
        [
            (ids[i], n_links, ids[root], is_kept)
            for i, n_links, root, is_kept in expected
        ],
    )


def test_recall_at_threshold_and_in_clusters_larger_than_window(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((2000, 32))
    noisy_copies = base_vectors[:600] + rng.standard_normal((600, 32)) * 0.32
    cluster = rng.standard_normal(32) + rng.standard_normal((400, 32)) * rng.uniform(
        0, 0.3, (400, 1)
    )
    vectors = np.vstack(
        [base_vectors, noisy_copies, cluster, np.repeat(cluster[:3], 50, axis=0)]
    )
    lsh = RandomProjectionLSH(window=16, block_vectors=50, passes_per_job=8)
    actual = sorted(
        find_near_duplicate_vectors(
            table(spark, enumerate(vectors.tolist())), lsh
        ).collect()
    )
    expected = brute_force_dedup(vectors)
    assert actual[2600:] == expected[2600:]
    assert all(
        row.n_links <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row.n_links for row in actual[:2600])
        >= 0.99 * sum(expected_row[1] for expected_row in expected[:2600])
        > 400
    )


@pytest.mark.parametrize("block_vectors", [100, 1024])
def test_finds_near_duplicates_in_dense_region_of_non_duplicates(
    spark, configure, monkeypatch, block_vectors
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    monkeypatch.setattr(embeddings, "_LEAST_JOB_VECTORS", 100_000)
    rng = np.random.default_rng(5)

    def rotate_randomly(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
        orthogonal = rng.standard_normal(unit_vectors.shape)
        orthogonal -= np.vecdot(orthogonal, unit_vectors)[:, None] * unit_vectors
        return cosine * unit_vectors + math.sqrt(
            1 - cosine**2
        ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)

    # Vectors in the dense region have a pairwise cosine similarity of about 0.88.
    dense_region = rotate_randomly(np.full((2500, 64), 1 / 8), math.sqrt(0.88))
    vectors = np.vstack(
        [
            dense_region,
            rotate_randomly(dense_region[:200], 0.955),
            rng.standard_normal((1000, 64)),
        ]
    )
    lsh = RandomProjectionLSH(window=4, block_vectors=block_vectors, passes_per_job=9)
    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist())), lsh
    )
    assert_same_rows(result_df, brute_force_dedup(vectors))


def test_tight_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    tiled_row_counts = []

    def tiled_spy(*args):
        tiled_row_counts.append(tiled(*args).count())
        return tiled(*args)

    monkeypatch.setattr(embeddings, "tiled", tiled_spy)
    # Vectors are about 7 degrees from the centroid and 10 from each other; half the threshold angle is 9.1 degrees.
    vectors = np.ones(128) + rng.standard_normal((300, 128)) * 0.125
    result_df = find_near_duplicate_vectors(table(spark, enumerate(vectors.tolist())))
    assert_same_rows(result_df, [(i, 299, 0, i == 0) for i in range(300)])
    assert tiled_row_counts == [0]


def test_borderline_pairs_use_exact_cosine_similarity(spark):
    rng, vectors = np.random.default_rng(2), []
    for cosine in [0.95 + 1e-9, 0.95 - 1e-9] * 40:
        base, orthogonal = np.linalg.qr(rng.standard_normal((48, 2))).Q.T
        vectors += [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    vectors_df = table(spark, enumerate(np.array(vectors).tolist()))
    result_df = find_near_duplicate_vectors(
        vectors_df, RandomProjectionLSH(recall=1 - 1e-12, passes_per_job=20)
    )
    assert_same_rows(result_df, brute_force_dedup(np.array(vectors)))


def test_many_shuffle_partitions_do_not_truncate_windows(spark, configure):
    configure({"spark.sql.shuffle.partitions": "120"})
    rng = np.random.default_rng(3)
    vectors = (
        np.repeat(rng.standard_normal((20, 32)), 2, axis=0)
        + rng.standard_normal((40, 32)) * 0.18
    )
    assert_same_rows(
        find_near_duplicate_vectors(table(spark, enumerate(vectors.tolist()))),
        brute_force_dedup(vectors),
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (None, [3e-300, 4e-300]),
    ]
    rows += [(22, [3.0, 4.0, 0.0]), (23, [-3.0, -4.0])]
    expected = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23)]
    assert_same_rows(
        find_near_duplicate_vectors(table(spark, [*enumerate(invalid_vectors), *rows])),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []


def test_pass_count_grows_with_table_size():
    assert (
        RandomProjectionLSH().n_passes(10**4)
        < RandomProjectionLSH().n_passes(10**9)
        < 100
    )
