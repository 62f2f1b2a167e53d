import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from strikesieve.llm.batches import map_groups
from strikesieve.llm.components import EDGE_SCHEMA, connected_components, union_roots
from strikesieve.llm.tiles import iter_tile_sides, tiled
from strikesieve.operators.execution import get_checkpoint_dir
from strikesieve.operators.scratch import ScratchSpace
from tests.llm.corpora import reference_connected_components


@pytest.mark.parametrize("task_links", [10, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, task_links):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 900),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    rng.shuffle(edges)
    expected = reference_connected_components(range(1200), edges)
    with ScratchSpace(spark) as scratch:
        actual = connected_components(
            spark.createDataFrame(edges, EDGE_SCHEMA), scratch, task_links
        ).collect()
    assert sorted(actual) == [
        (node, root) for node, root in expected.items() if node != root
    ]
    assert union_roots(np.arange(1200), *np.array(edges).T).tolist() == list(
        expected.values()
    )


def test_scratch_space_removes_only_its_own_directory(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    with ScratchSpace(spark) as scratch:
        assert scratch.table(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_bounded_tiles_cover_each_pair_with_an_unsettled_member_once(spark):
    members_df = spark.range(90).selectExpr(
        "id % 2 AS group", "id AS node", "id >= 20 AS settled", "1 AS weight"
    )
    batch = (
        tiled(members_df, 5).orderBy("tile").toArrow().combine_chunks().to_batches()[0]
    )
    nodes, node_pairs = batch["node"].to_pylist(), []
    for left, right in iter_tile_sides(batch):
        assert len(left) < 15 and len(right) < 15
        index_pairs = (
            combinations(left, 2)
            if left is right
            else ((a, b) for a in left for b in right)
        )
        node_pairs += [tuple(sorted((nodes[a], nodes[b]))) for a, b in index_pairs]
    assert sorted(node_pairs) == [
        (a, b) for a, b in combinations(range(90), 2) if a < 20 and a % 2 == b % 2
    ]


def test_map_groups_does_not_split_groups_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(400).selectExpr("floor(sqrt(id)) AS key")
    sizes_df = map_groups(
        df,
        "key",
        lambda batch: np.unique_counts(batch["key"].to_numpy()),
        "key long, size long",
    )
    assert sorted(sizes_df.collect()) == [(key, 2 * key + 1) for key in range(20)]
