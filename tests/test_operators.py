import random
import statistics
from datetime import datetime, timedelta
from itertools import groupby
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from strikesieve.operators import columns, neighbours
from strikesieve.operators.execution import run_concurrently
from strikesieve.operators.joins import skew_aware_join
from strikesieve.operators.numbering import assign_ids, repeat_rows_with_ids
from strikesieve.operators.ranking import compute_group_medians, compute_value_ranks
from strikesieve.operators.running import aggregate_as_of
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows


def test_rejects_column_name_collisions(spark):
    with pytest.raises(columns.ColumnError, match="a_b"):
        columns.normalize_headers(make_df(spark, "`A B` int, `a/b` int", []))
    with pytest.raises(columns.ColumnError, match="rank"):
        columns.rename_columns(
            make_df(spark, "iv_rank int, rank int", []), {"iv_rank": "rank"}
        )


def test_truncates_strings_by_code_points(spark):
    df = make_df(
        spark,
        "`a.b` string, n int",
        [("x" * 255, 1), ("x" * 256, 2), ("📉" * 300, 3), (None, 4)],
    )
    assert collect_rows(columns.truncate_strings(df)) == [
        ("x" * 255, 1),
        ("x" * 255, 2),
        ("📉" * 255, 3),
        (None, 4),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_ids_are_consecutive_for_any_position_distribution(spark, partitions):
    rng = random.Random(partitions)
    positions = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 20, 44, 63)
        for _ in range(400)
    }
    rows = [
        (rng.choice(["a", "b", None]), position, rng.randint(1, 3))
        for position in positions
    ]
    expected_numbered, expected_repeated = [], []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        expected_numbered += [(*row, n) for n, row in enumerate(group, start=1)]
        expected_repeated += [
            (*row[:2], n)
            for n, row in enumerate(
                (row for row in group for _ in range(row[2])), start=1
            )
        ]

    df = make_df(
        spark, "report string, position bigint, copies bigint", rows
    ).repartition(partitions)
    assert_same_rows(assign_ids(df, ["position"], ["report"]), expected_numbered)
    assert_same_rows(
        repeat_rows_with_ids(df, "copies", ["position"], ["report"]), expected_repeated
    )


def test_high_fanout_row_is_distributed_across_partitions(spark):
    df = make_df(
        spark, "position bigint, copies bigint", [(1, 2), (2, 1_000_003), (3, 1)]
    )
    repeated_df = repeat_rows_with_ids(df, "copies", ["position"])
    id_stats_df = repeated_df.selectExpr(
        "count(*)", "count(DISTINCT id)", "min(id)", "max(id)"
    )
    assert collect_rows(id_stats_df) == [(1_000_006, 1_000_006, 1, 1_000_006)]
    assert (
        max(
            count
            for _, count in collect_rows(
                repeated_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 200_000
    )


def test_as_of_aggregates_match_brute_force(spark):
    rng = random.Random(7)

    def random_key_and_timestamp() -> tuple:
        return rng.choice("aab"), datetime(2025, 3, 9, 2) + timedelta(
            seconds=rng.randrange(0, 900, 5) / 2
        )

    events = [
        (*random_key_and_timestamp(), rng.randint(1, 9), rng.random())
        for _ in range(300)
    ]
    lookups = list(
        {random_key_and_timestamp() for _ in range(200)}
        | {("c", datetime(2026, 1, 1)), ("a", datetime(1969, 1, 1))}
    )
    expected = []
    for key, as_of in lookups:
        prior_events = [
            event for event in events if event[0] == key and event[1] <= as_of
        ]
        total = sum(event[2] for event in prior_events) or None
        peak = max((event[3] for event in prior_events), default=None)
        expected.append((key, as_of, total, peak))

    schema = "key string, at timestamp_ntz"
    lookups_df = make_df(spark, schema, lookups)
    events_df = make_df(spark, f"{schema}, total bigint, peak double", events)
    assert_same_rows(
        aggregate_as_of(
            lookups_df, events_df, "key", "at", {"total": F.sum, "peak": F.max}
        ),
        expected,
    )


def test_ranks_and_medians_are_exact(spark):
    rng = random.Random(9)
    value_pool = [0.0, 5e-324, 1.0, 1.0000001, 1e300]
    value_pool += [rng.uniform(-3, 3) * 10 ** rng.randint(-3, 3) for _ in range(60)]
    groups = {size: rng.choices(value_pool, k=size) for size in (1, 2, 3, 4, 101, 400)}
    df = make_df(
        spark,
        "key int, value double",
        [(key, value) for key, values in groups.items() for value in [*values, None]],
    )

    expected_medians = [
        (key, key, statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(compute_group_medians(df, ["key"], "value"), expected_medians)
    expected_ranks = [
        (key, v, values.count(v), sum(other < v for other in values))
        for key, values in groups.items()
        for v in set(values)
    ]
    assert_same_rows(compute_value_ranks(df, ["key"], "value"), expected_ranks)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_key_is_split_when_right_side_is_too_large_to_broadcast(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 3 > 0, '0', string(id % 1000)) AS symbol", "id"
    )
    counts_df = (
        spark.range(900).selectExpr("string(id) AS symbol").groupBy("symbol").count()
    )
    totals_df = (
        skew_aware_join(skewed_df, counts_df, ["symbol"], how).groupBy("symbol").sum()
    )

    assert_same_rows(
        totals_df.collect(),
        skewed_df.join(counts_df, "symbol", how).groupBy("symbol").sum(),
    )
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("count", [1, 4, 3000])
def test_nearest_neighbours_are_exact_with_duplicate_points(spark, count):
    rng = np.random.default_rng(count)
    points = np.column_stack(
        [rng.integers(0, 4, count), rng.normal(size=count), rng.lognormal(0, 2, count)]
    )
    points[: count // 3] = points[0]
    df = make_df(
        spark,
        "name string, x double, y double, z double",
        [(str(n), *point) for n, point in enumerate(points.tolist())],
    )

    actual = collect_rows(
        neighbours.nearest_neighbours(df, "name", ["x", "y", "z"], k=5)
    )
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    sorted_distances = np.sort(distances, axis=1)
    assert (
        len({(name, peer) for name, _, peer, _ in actual})
        == len(actual)
        == count * min(5, count - 1)
    )
    for name, rank, peer, distance in actual:
        assert (
            distance
            == pytest.approx(distances[int(name), int(peer)])
            == sorted_distances[int(name), rank - 1]
        )


def test_concurrent_steps_overlap_and_all_finish_before_error_is_raised(spark):
    barrier, counts = Barrier(2, timeout=30), []
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
