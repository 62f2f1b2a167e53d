"""Test shuffle volume of the as-of analyses, and null and duplicate handling for hot and non-hot symbols."""

import json
import random
import re
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import DataFrame

from strikesieve.analytics import closes, context
from strikesieve.catalog import QUERIES
from strikesieve.operators.hot_keys import split_hot_keys
from strikesieve.settings import DEFAULT_SCREEN
from tests.awkward import write_tables
from tests.building import make_df
from tests.comparing import STATEMENTS, assert_same_rows, run_sql

START = datetime(2025, 3, 3)
SYMBOLS = [f"S{number}" for number in range(200)]
N_SIGHTINGS = 20_000
SYMBOL_PARTITIONING_PATTERN = r"hashpartitioning\(symbol#\d+, \d+\)"


def make_sightings(symbols: list[str], interval: timedelta) -> list[dict]:
    return [
        {
            "src_pos": n,
            "symbol": symbols[n % len(symbols)],
            "price": 20.0,
            "volume": 2000,
            "seen_at": START + n * interval,
        }
        for n in range(N_SIGHTINGS)
    ]


def make_short_puts(symbols: list[str]) -> list[dict]:
    values = {
        "stock_price": "20",
        "strike_price": "19",
        "premium": "1",
        "expiry": "4/17/2025",
    }
    return [
        {
            "src_pos": n,
            "symbol": symbol,
            "captured_at": START + timedelta(days=1, minutes=n),
            **values,
        }
        for n, symbol in enumerate(symbols)
    ]


def eligible(symbols: list[str]) -> dict[str, list[dict]]:
    """Build input tables that mark the given symbols as liquid and profitable."""
    response = {"answered_at": START, "payload": '{"ebitda": 5}'}
    return {
        "liquidity": [{"symbol": symbol} for symbol in symbols],
        "fundamentals_feed": [
            {"answer_id": n, "symbol": symbol, **response}
            for n, symbol in enumerate(symbols)
        ],
    }


def day(offset: int) -> date:
    return START.date() + timedelta(days=offset)


def make_quotes(symbols: list[str]) -> list[dict]:
    return [
        {
            "quote_id": n,
            "symbol": symbol,
            "close_date": day(offset),
            "close": 15.0 + n % 7,
        }
        for n, (offset, symbol) in enumerate(product(range(50), symbols))
    ]


def make_trade_tables(symbols: list[str]) -> dict[str, list[dict]]:
    """Build input tables that open one trade per symbol."""
    volume = make_sightings(symbols, timedelta(seconds=1))[: len(symbols)]
    return {
        "unusual_volume": volume,
        "short_puts": make_short_puts(symbols),
        **eligible(symbols),
    }


def random_symbol_and_time(rng: random.Random) -> tuple:
    """Return a random (symbol, timestamp) pair, skewed toward one hot symbol, with frequent ties and nulls."""
    symbol = rng.choice(["HOT", rng.choice([None, "", " S1", *SYMBOLS[:60]])])
    return symbol, rng.choice(
        [None, *(START + timedelta(days=days) for days in range(16))]
    )


def iter_shuffle_exchanges(node) -> Iterator[tuple[str, int]]:
    """Yield the output partitioning and row count of each shuffle exchange in an executed plan."""
    name = node.nodeName()
    if name == "Exchange":
        yield node.outputPartitioning().toString(), node.metrics().apply(
            "shuffleRecordsWritten"
        ).value()
    if name == "AdaptiveSparkPlan":
        yield from iter_shuffle_exchanges(node.executedPlan())
    if name.endswith("QueryStage"):
        yield from iter_shuffle_exchanges(node.plan())
    for index in range(node.children().size()):
        yield from iter_shuffle_exchanges(node.children().apply(index))


def n_rows(shuffles: list[tuple[str, int]], partitioning_pattern: str = "") -> int:
    return sum(
        count
        for partitioning, count in shuffles
        if re.match(partitioning_pattern, partitioning)
    )


@pytest.fixture
def shuffles_of(spark, configure, monkeypatch, tmp_path):
    """Provide a runner that checks a query against its reference SQL and returns its shuffles.

    Automatic broadcast joins are disabled. Shuffles of checkpointed DataFrames are included.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    def run_query(name: str, **tables: list[dict]) -> list[tuple[str, int]]:
        input_dir = write_tables(tmp_path, tables)
        result_df = QUERIES[name](spark, input_dir)
        assert_same_rows(result_df.collect(), run_sql(input_dir, STATEMENTS[name]))
        return [
            shuffle
            for df in (*checkpointed_dfs, result_df)
            for shuffle in iter_shuffle_exchanges(
                df._jdf.queryExecution().executedPlan()
            )
        ]

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return run_query


@pytest.mark.parametrize("hot_keys", [[], ["HOT"], ["HOT", "", None]])
def test_split_hot_keys_routes_rows_by_key_frequency(spark, hot_keys):
    rare_rows = [(key,) for key in [None, "", *SYMBOLS] * 2 if key not in hot_keys]
    frequent_rows = [(key,) for key in hot_keys * 100]
    non_hot_df, hot_df = split_hot_keys(
        make_df(spark, "key string", rare_rows + frequent_rows).repartition(70), "key"
    )
    assert_same_rows(non_hot_df, rare_rows)
    assert_same_rows(hot_df, frequent_rows)


def test_price_check_shuffles_each_observation_once(shuffles_of):
    volume = make_sightings(SYMBOLS, timedelta(seconds=10))
    shuffles = shuffles_of(
        "idea_price_check", unusual_volume=volume, short_puts=make_short_puts(SYMBOLS)
    )
    assert N_SIGHTINGS <= n_rows(shuffles) < 1.1 * N_SIGHTINGS


def test_price_check_does_not_shuffle_hot_symbol_observations_to_one_partition(
    shuffles_of,
):
    volume = make_sightings(SYMBOLS + ["HOT"] * len(SYMBOLS), timedelta(seconds=1))
    shuffles = shuffles_of(
        "idea_price_check",
        unusual_volume=volume,
        short_puts=make_short_puts([*SYMBOLS, "HOT"]),
    )
    assert 0 < n_rows(shuffles, SYMBOL_PARTITIONING_PATTERN) < 0.6 * N_SIGHTINGS


def test_price_check_preserves_null_and_duplicate_rows(spark):
    rng = random.Random(3)
    prices = [None, float("nan"), float("inf"), 0.0, 5.0, 8.0, 10.0]
    volume = [
        (*random_symbol_and_time(rng), rng.choice([None, 1, 2, 3]), rng.choice(prices))
        for _ in range(2000)
    ]
    ideas = [
        ("short_puts", n % 50, *random_symbol_and_time(rng), 20.0) for n in range(400)
    ] * 2
    valid_rows = [row for row in volume if None not in row[:2] and row[3] in (5, 8, 10)]
    expected = []
    for report, src_pos, symbol, captured_at, price in ideas:
        prior_rows = [
            row[1:]
            for row in valid_rows
            if row[0] == symbol and captured_at and row[1] <= captured_at
        ]
        seen_at, _, seen_price = max(
            prior_rows,
            key=lambda row: (row[0], row[1] or 0, row[2]),
            default=[None] * 3,
        )
        expected.append(
            (
                report,
                src_pos,
                symbol,
                price,
                seen_at,
                seen_price,
                seen_price and price / seen_price,
            )
        )

    result_df = context.join_last_seen_prices(
        make_df(
            spark,
            "report string, src_pos bigint, symbol string, captured_at timestamp_ntz, price double",
            ideas,
        ),
        make_df(
            spark,
            "symbol string, seen_at timestamp_ntz, src_pos bigint, price double",
            volume,
        ),
    )
    assert_same_rows(result_df, expected)


def test_portfolio_shuffles_closes_once_and_reshuffles_only_traded_symbols(shuffles_of):
    quotes = make_quotes([f"S{number}" for number in range(2000)])
    shuffles = shuffles_of(
        "paper_portfolio_daily", daily_closes=quotes, **make_trade_tables(SYMBOLS[:10])
    )
    assert len(quotes) <= n_rows(shuffles) < len(quotes) + 2000


def test_portfolio_does_not_shuffle_hot_symbol_closes_to_one_partition(shuffles_of):
    quotes = make_quotes(SYMBOLS + ["HOT"] * len(SYMBOLS))
    shuffles = shuffles_of(
        "paper_portfolio_daily", daily_closes=quotes, **make_trade_tables(["S1", "HOT"])
    )
    assert 0 < n_rows(shuffles) < 0.6 * len(quotes)


@pytest.mark.parametrize("others", [[], SYMBOLS * 3], ids=["hot", "ordinary"])
def test_portfolio_preserves_null_and_duplicate_rows(spark, others):
    idea_rows = [
        (1, "A", 0, 3),
        (1, "A", 0, 3),
        (2, "A", 4, 5),
        (3, None, 0, 3),
        (4, "UNQUOTED", 0, 3),
    ]
    ideas_df = make_df(
        spark,
        "src_pos bigint, symbol string, day date, expiry date",
        [
            (src_pos, symbol, day(open_offset), day(expiry_offset))
            for src_pos, symbol, open_offset, expiry_offset in idea_rows
        ],
    ).selectExpr(
        *(
            "*",
            "'short_puts' AS report",
            "day AS captured_at",
            "datediff(expiry, day) AS days_left",
            "'Put' AS type",
        ),
        *(
            "20D AS price",
            "19D AS strike",
            "double(NULL) AS buy_strike",
            "1D AS premium",
        ),
    )
    quotes = [
        *(
            (1, "A", day(-1), 1.0),
            (2, "A", day(0), 18.0),
            (2, "A", day(0), 17.0),
            (3, "A", day(0), float("nan")),
        ),
        *(
            (None, "A", day(3), 16.0),
            (4, "A", day(4), None),
            (5, "A", day(5), 15.0),
            (5, "A", day(5), 15.0),
        ),
        *((6, "A", day(6), 1.0), (7, "A", None, 1.0), (8, None, day(0), 1.0)),
        *((9, symbol, day(0), 1.0) for symbol in others),
    ]
    schema = "quote_id bigint, symbol string, close_date date, close double"
    portfolio_df = closes.compute_paper_portfolio(
        ideas_df, make_df(spark, schema, quotes)
    )
    assert_same_rows(
        portfolio_df.filter("report = 'short_puts'").drop("report"),
        [
            *(
                (None, 0, 0, 0.0, 0.0, 0.0),
                (day(-1), 0, 0, 0.0, 0.0, 0.0),
                (day(0), 3, 0, 200.0, 0.0, 0.0),
            ),
            *((day(3), 0, 3, 0.0, 0.0, 200.0), (day(4), 1, 3, 100.0, 0.0, 100.0)),
            *((day(5), 0, 4, 0.0, -300.0, 500.0), (day(6), 0, 4, 0.0, -300.0, 500.0)),
        ],
    )


def test_screen_shuffles_each_observation_once(shuffles_of):
    volume = make_sightings(SYMBOLS, timedelta(seconds=10))
    shuffles = shuffles_of(
        "point_in_time_screen",
        unusual_volume=volume,
        short_puts=make_short_puts(SYMBOLS),
        **eligible(SYMBOLS),
    )
    assert N_SIGHTINGS <= n_rows(shuffles) < 1.1 * N_SIGHTINGS


def test_screen_does_not_reshuffle_window_bounds_of_rejected_captures(shuffles_of):
    ideas = make_short_puts(SYMBOLS * 25)
    volume = make_sightings(SYMBOLS, timedelta(seconds=1))[: len(SYMBOLS)]
    tables = eligible(SYMBOLS[:2]) | {"liquidity": eligible(SYMBOLS)["liquidity"]}
    shuffles = shuffles_of(
        "point_in_time_screen", unusual_volume=volume, short_puts=ideas, **tables
    )
    # Three shuffled rows per idea: a lookup at each bound of its lookback window, then the join to its result.
    assert 3 * len(ideas) <= n_rows(shuffles) < 3.2 * len(ideas)


def test_screen_plan_does_not_broadcast_liquidity_table(spark, tmp_path):
    screened_df = QUERIES["point_in_time_screen"](
        spark, write_tables(tmp_path, make_trade_tables(SYMBOLS))
    )
    plan = screened_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\w+)Join \[symbol#\d+, _key_hash", plan) == ["SortMerge"]


@pytest.mark.parametrize("recent_days", [0, 1, 7])
def test_screen_handles_null_and_duplicate_rows(spark, recent_days):
    rng = random.Random(5)
    volume = [
        (*random_symbol_and_time(rng), rng.choice([None, 20.0]), 2000)
        for _ in range(1000)
    ] * 2
    responses = [
        (*random_symbol_and_time(rng), n, rng.choice([None, -1.0, 2.0, 3.0]))
        for n in range(600)
    ] * 2
    ideas = [
        ("short_puts", n % 50, *random_symbol_and_time(rng)) for n in range(600)
    ] * 2
    liquid_symbols = ["HOT", "", *SYMBOLS[:50]]
    expected = []
    for report, src_pos, symbol, captured_at in (
        idea for idea in ideas if idea[2] in liquid_symbols and idea[3]
    ):
        symbol_volume, symbol_responses = (
            [row for row in rows if row[0] == symbol and row[1]]
            for rows in (volume, responses)
        )
        n_recent = sum(
            captured_at - timedelta(days=recent_days) < row[1] <= captured_at
            for row in symbol_volume
            if row[2]
        )
        ebitda = max(
            (row for row in symbol_responses if row[1] <= captured_at), default=[None]
        )[-1]
        if n_recent and (ebitda or 0) > 0:
            expected.append((report, src_pos, symbol, n_recent, ebitda))

    feed = [
        (*response[:3], json.dumps({"ebitda": response[3]})) for response in responses
    ]
    screened_df = context.apply_point_in_time_screen(
        make_df(
            spark,
            "report string, src_pos bigint, symbol string, captured_at timestamp_ntz",
            ideas,
        ),
        make_df(
            spark,
            "symbol string, seen_at timestamp_ntz, price double, volume bigint",
            volume,
        ),
        make_df(
            spark,
            "symbol string",
            [(symbol,) for symbol in [None, *liquid_symbols, *liquid_symbols]],
        ),
        make_df(
            spark,
            "symbol string, answered_at timestamp_ntz, answer_id bigint, payload string",
            feed,
        ),
        DEFAULT_SCREEN,
        recent_days,
    )
    assert bool(expected) == bool(recent_days)
    assert_same_rows(screened_df, expected)
