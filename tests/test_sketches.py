"""Test that sketch estimates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from strikesieve import Inputs
from strikesieve.settings import DEFAULT_SCREEN
from strikesieve.sketches import membership, queries, volume
from tests.brute_force import read_rows, query_sql_rows, universe_sizes
from tests.comparing import assert_same_rows, collect_rows


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_contracts(spark, any_dir):
    contracts_by_day = defaultdict(list)
    for row in query_sql_rows(any_dir, "option_sightings"):
        for day in (row["day"], None):
            contracts_by_day[day].append(
                (row["symbol"], row["expiry"], row["strike_price"], row["type"])
            )
    actual = {
        day: counts
        for day, *counts in collect_rows(
            queries.approx_distinct_contracts(spark, any_dir)
        )
    }
    assert actual == {
        day: [len(contracts), approx_count(len(set(contracts)))]
        for day, contracts in contracts_by_day.items()
    }


def test_quantiles(spark, any_dir):
    values = defaultdict(list)
    for row in read_rows(any_dir, "unusual_volume"):
        for measure in ("price", "volume"):
            if row[measure] is not None and 0 < row[measure] < math.inf:
                values[row["seen_at"].date(), measure].append(row[measure])
    actual = collect_rows(queries.approx_volume_quantiles(spark, any_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, percentile) for key in values for percentile in (10, 50, 90, 99)
    )
    for day, measure, percentile, n_values, estimate in actual:
        sorted_values = sorted(values[day, measure])
        assert n_values == len(sorted_values)
        assert (
            bisect_left(sorted_values, estimate) <= (percentile + 0.5) / 100 * n_values
        )
        assert (
            bisect_right(sorted_values, estimate) >= (percentile - 0.5) / 100 * n_values
        )


def assert_heavy_hitters(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {
        symbol for symbol, count in exact_counts.items() if count >= 0.004 * total
    } <= {row[0] for row in actual}
    for symbol, n_rows, n_total in actual:
        assert n_total == total and exact_counts[symbol] >= 0.002 * total
        assert abs(n_rows - exact_counts[symbol]) <= math.ceil(0.001 * total)


def test_heavy_hitters(spark, any_dir):
    exact_counts = Counter(
        row["symbol"]
        for row in read_rows(any_dir, "unusual_volume")
        if row["symbol"] is not None
    )
    assert_heavy_hitters(
        collect_rows(queries.approx_heavy_symbols(spark, any_dir)), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(1, 400_000, 1, 6).selectExpr(
        "string(if(id % 2 = 0, id, floor(-400000 / id))) AS symbol"
    )
    assert_heavy_hitters(
        collect_rows(volume.find_heavy_hitters(df)),
        Counter(symbol for (symbol,) in collect_rows(df)),
    )


def test_rolling_symbols(spark, any_dir):
    days = {row["seen_at"].date() for row in read_rows(any_dir, "unusual_volume")}
    screened_pairs = {
        (row["seen_at"].date(), row["symbol"])
        for row in query_sql_rows(any_dir, "filter_price_volume")
    }
    expected = {
        (day, window_days): approx_count(
            len(
                {
                    symbol
                    for seen_date, symbol in screened_pairs
                    if 0 <= (day - seen_date).days < window_days
                }
                - {None}
            )
        )
        for day in days
        for window_days in (1, 7, 30)
    }
    assert {
        (day, window_days): n
        for day, window_days, n in collect_rows(
            queries.approx_rolling_symbols(spark, any_dir)
        )
    } == expected


def test_daily_sketches_merge_late_and_duplicate_rows(spark, awkward_dir, warehouse):
    volume_df = Inputs(spark, awkward_dir).volume
    table = warehouse.table("sketches")
    volume.store_symbol_sketches(
        volume_df.filter("volume <= 1000"), DEFAULT_SCREEN, table
    )
    assert {
        n for _, _, n in collect_rows(volume.estimate_rolling_symbols(table.read()))
    } == {0}
    for batch_df in (
        volume_df.filter("symbol <= 'S3'"),
        volume_df.filter("symbol >= 'HOT'"),
    ):
        volume.store_symbol_sketches(batch_df, DEFAULT_SCREEN, table)
    assert_same_rows(
        volume.estimate_rolling_symbols(table.read()),
        queries.approx_rolling_symbols(spark, awkward_dir),
    )


def test_prefilter_has_no_false_negatives(spark, any_dir):
    actual = collect_rows(queries.approx_universe_prefilter(spark, any_dir))
    members = set(universe_sizes(any_dir))
    ideas = [
        (row["report"], row["src_pos"], row["symbol"])
        for row in query_sql_rows(any_dir, "idea_texts")
    ]
    assert_same_rows([row[:3] for row in actual], ideas)
    passed, rejected = (
        {row[2] for row in actual if row[3] is may_pass} for may_pass in (True, False)
    )
    assert not rejected & (members | passed) and None not in passed
    assert len(passed - members) <= max(3, 0.03 * len(rejected))


def test_large_bloom_filter_has_low_false_positive_rate(spark):
    symbols_df = spark.range(200_000).selectExpr(
        "string(id) AS symbol", "id < 100000 AS is_member"
    )
    probed_df = membership.probe_bloom_filter(
        symbols_df, membership.build_bloom_filter(symbols_df.filter("is_member"))
    )
    pass_rates = dict(
        collect_rows(
            probed_df.selectExpr("is_member", "int(may_pass) AS passes")
            .groupBy("is_member")
            .avg()
        )
    )
    assert pass_rates[True] == 1 and pass_rates[False] < 0.005
