"""Test audit and analysis queries against hand-computed results on small inputs that cover boundary values and ties."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from strikesieve.catalog import QUERIES
from tests.awkward import SOURCES, write_tables
from tests.comparing import assert_same_rows


def day(day_of_month: int) -> date:
    return date(2025, 3, day_of_month)


def at(day_of_month: int, seconds: float = 0) -> datetime:
    return datetime(2025, 3, day_of_month, 12) + timedelta(seconds=seconds)


def seen(symbol: str | None = "A", on: int = 3, **values) -> dict:
    defaults = {
        "price": 20.0,
        "volume": 2000,
        "expiry": "3/21/2025",
        "strike_price": 20.0,
        "type": "Call",
    }
    return {"symbol": symbol, "seen_at": at(on), **defaults, **values}


def idea(symbol: str | None = "A", on: int = 3, **values) -> dict:
    quote = {
        "price": "$20",
        "stock_price": "$20",
        "expiry": "3/21/2025",
        "premium": "1",
        "strike_price": "20",
    }
    legs = {
        "strategy": "Bullish",
        "type": "Put",
        "sell_strike": "20",
        "buy_strike": "15",
        "width": "5",
    }
    return {
        "symbol": symbol,
        "captured_at": at(on),
        "prem_width": "20%",
        **quote,
        **legs,
        **values,
    }


def make_symbol_rows(*symbols: str, **values) -> list[dict]:
    return [{"symbol": symbol, **values} for symbol in symbols]


def make_cache_row(
    symbol: str, ebitda: float | None = 5.0, on: int = 28, **values
) -> dict:
    return {"symbol": symbol, "ebitda": ebitda, "fetched_date": day(on), **values}


def make_answer_row(
    symbol: str, on: int, ebitda: float | None, seconds: float = 0
) -> dict:
    """Build a fundamentals feed row. An EBITDA of None represents a failed request (null payload)."""
    payload = None if ebitda is None else f'{{"ebitda": {ebitda}}}'
    return {"symbol": symbol, "answered_at": at(on, seconds), "payload": payload}


def closes(symbol: str, prices: dict[int, float]) -> list[dict]:
    return [
        {"symbol": symbol, "close_date": day(on), "close": price}
        for on, price in prices.items()
    ]


SINGLE_SYMBOL_TABLES = {
    "unusual_volume": [seen()],
    "liquidity": make_symbol_rows("A"),
    "ticker_cache": [make_cache_row("A")],
}
# A has two qualifying volume rows and two liquidity rows. B is not in the liquidity table, C has a null EBITDA,
# D is unprofitable, and no row for E meets both the price and volume thresholds.
MIXED_OUTCOME_TABLES = {
    "unusual_volume": [
        *(
            seen(price=15.0, volume=1001),
            seen(price=30.0, volume=3003, type="PUT"),
            seen("B"),
            seen("C"),
            seen("D"),
        ),
        *(seen("E", price=14.99), seen("E", volume=1000), seen(None)),
    ],
    "liquidity": make_symbol_rows("A", "A", "C", "D", "E", "F"),
    "ticker_cache": [
        make_cache_row("A", industry="Oil"),
        make_cache_row("B"),
        make_cache_row("C", None),
        make_cache_row("D", 0.0),
        make_cache_row("E"),
    ],
    "short_puts": [
        *map(idea, ["A", "B", "C", "D", "E", "F", None]),
        idea(expiry="weekly"),
    ],
}
OUTCOMES = "published not_liquid no_ebitda unprofitable below_limits no_volume no_symbol unreadable".split()
EXPECTED_VOLATILITY = math.log(2) * math.sqrt(10 / 9 * 252)

# Query name -> (input tables, select expressions with an optional WHERE clause, expected rows).
EXAMPLES = {
    "screen_funnel": (
        MIXED_OUTCOME_TABLES,
        "step, n_rows, n_symbols",
        [(1, 8, 5), (2, 8, 4), (3, 7, 3), (4, 6, 2), (5, 5, 2), (6, 4, 1)],
    ),
    "idea_rejection_reasons": (
        MIXED_OUTCOME_TABLES,
        "src_pos, outcome, copies",
        [
            (position, outcome, 4 * (position == 1))
            for position, outcome in enumerate(OUTCOMES, 1)
        ],
    ),
    "fanout_audit": (MIXED_OUTCOME_TABLES, "*", [("A", 2, 2, 1, 4, 1.0)]),
    "threshold_sweep": (
        MIXED_OUTCOME_TABLES,
        "int(min_price), volume_above, n_rows, n_symbols, n_ideas WHERE min_price > 5 AND volume_above = 500",
        [
            (10, 500, 6, 2, 3),
            (15, 500, 5, 2, 3),
            (25, 500, 2, 1, 2),
            (50, 500, 0, 0, 0),
            (100, 500, 0, 0, 0),
        ],
    ),
    "industry_rollup": (
        MIXED_OUTCOME_TABLES,
        "*",
        [
            *(
                (0, "Oil", "Call", 1, 1, 1001, 15.0),
                (0, "Oil", "Put", 1, 1, 3003, 30.0),
            ),
            *((1, "Oil", None, 2, 1, 4004, 26.25), (2, None, None, 2, 1, 4004, 26.25)),
        ],
    ),
    "report_validation": (
        {
            "credit_spreads": [idea(price="(5)", expiry="2/30/2025")],
            "short_puts": [idea(expiry="", premium=None)],
        },
        "report, column_name, raw_value, blocking",
        [
            *(
                ("credit_spreads", "price", "(5)", True),
                ("credit_spreads", "expiry", "2/30/2025", False),
            ),
            ("short_puts", "expiry", "", True),
        ],
    ),
    "spread_consistency": (
        {
            "credit_spreads": [
                idea(
                    sell_strike="1000000000.30",
                    buy_strike="1000000000.10",
                    width="0.205",
                    premium="0.041",
                ),
                idea(width="5.00500000000000000000000000000000000000001"),
                *(
                    idea(premium="5", prem_width="100"),
                    idea(prem_width="21%"),
                    idea(prem_width="18.99%"),
                ),
                *(idea(strategy="BEARISH"), idea(strategy="Bearish", sell_strike="--")),
            ]
        },
        "src_pos, rule",
        [(2, "width"), (3, "premium"), (5, "ratio"), (6, "direction")],
    ),
    "best_spreads_daily": (
        SINGLE_SYMBOL_TABLES
        | {
            "credit_spreads": [
                idea(
                    sell_strike="100.3000000001",
                    buy_strike="100.1000000001",
                    premium="0.2",
                    prem_width="99",
                ),
                *(
                    idea(),
                    idea(),
                    idea(type="call", buy_strike="22.5", premium="0.4"),
                    idea("B"),
                ),
            ]
        },
        "type, place, src_pos, max_profit, max_loss, break_even",
        [("Put", 1, 2, 100.0, 400.0, 19.0), ("Call", 1, 4, 40.0, 210.0, 20.4)],
    ),
    "symbol_mismatch_audit": (
        {
            "liquidity": make_symbol_rows("B.K", "BK", "BK", "."),
            "unusual_volume": [*map(seen, ["b-k", "b-k", "BK", "-"])],
        },
        "*",
        [
            ("unusual_volume", "b-k", 2, "BK", 2, "BK"),
            ("unusual_volume", "-", 1, "", 0, None),
        ],
    ),
    "liquidity_master": (
        {
            "liquidity": make_symbol_rows(
                "A", "A", liquidity=2, rank="9%", earning_date="AM 3/20/2025"
            )
            + make_symbol_rows("A", liquidity=1, rank="14%", earning_date="soon")
            + make_symbol_rows("B", None, rank="high")
        },
        "*",
        [("A", 3, 2, 1, 14.0, day(20)), ("B", 1, 1, None, None, None)],
    ),
    "volume_quality_daily": (
        {
            "unusual_volume": [
                *(
                    seen(None, price=math.nan),
                    seen(None, price=math.nan),
                    seen(volume=0, type="call"),
                ),
                *(seen(expiry="3/3/2025"), seen(expiry="3/2/2025")),
            ]
        },
        "*",
        [(day(3), 5, 2, 2, 1, 1, 1, 1)],
    ),
    "late_arrival_audit": (
        {
            "unusual_volume": [
                seen(seen_at=at(5, -delay_seconds))
                for delay_seconds in (0, 60.9, 61, 3601, 86400, -5)
            ]
        },
        "*",
        [(day(5), 5, 2, 1, 0, 3601), (day(4), 1, 1, 1, 0, 86400)],
    ),
    "cache_feed_drift": (
        {
            "ticker_cache": [
                make_cache_row("A", 1.0, 20),
                make_cache_row("A", 2.0, 20),
                make_cache_row("B", 0.0, 29),
                make_cache_row("C"),
            ],
            "fundamentals_feed": [
                make_answer_row("A", 1, 2),
                make_answer_row("A", 2, None),
                make_answer_row("B", 1, 3),
                make_answer_row("D", 1, 4),
            ],
        },
        "*",
        [
            *(("A", "same", 2.0, 2.0, 8, False), ("B", "differs", 0.0, 3.0, -1, True)),
            *(
                ("C", "cache_only", 5.0, None, 0, False),
                ("D", "feed_only", None, 4.0, None, False),
            ),
        ],
    ),
    "provider_reliability_daily": (
        {
            "fundamentals_feed": [
                make_answer_row("A", 3, 1),
                make_answer_row("A", 3, None),
                make_answer_row("B", 3, None),
                make_answer_row("B", 3, 1),
            ]
        },
        "*",
        [(day(3), 4, 0, 2, 2, 1, 1)],
    ),
    "cache_lifetime_sweep": (
        {
            "fundamentals_feed": [
                make_answer_row("A", 1, 1),
                make_answer_row("A", 2, 2),
                make_answer_row("A", 4, -2),
            ]
        },
        "*",
        [(1, 2, 2, 1), (3, 1, 1, 1)],
    ),
    "csv_type_inference": (
        {
            "run_files": [
                {
                    "file_name": "f",
                    "content": "a,b,c,d,e\n 1,1,TRUE,$1,\n-2,9223372036854775808,false\n",
                }
            ]
        },
        "header, inferred_type, n_values, n_nulls",
        [
            *zip(
                "abcde",
                ["bigint", "double", "boolean", "string", "empty"],
                [2, 2, 2, 1, 0],
                [0, 0, 0, 1, 2],
            )
        ],
    ),
    "normalize_headers": (
        {
            "run_files": [
                {"file_name": "credit_spread.csv", "content": header}
                for header in ("IV Rank,Rank", "IV Rank,")
            ]
        },
        "header, name, n_files, n_collisions",
        [("IV Rank", "rank", 2, 1), ("Rank", "rank", 1, 1)],
    ),
    "income_yields": (
        SINGLE_SYMBOL_TABLES
        | {
            "short_puts": [
                idea(on=11, strike_price="10"),
                idea(on=11, strike_price="50"),
                idea(on=21),
                idea("B"),
            ],
            "covered_calls": [idea(on=11, strike_price="10")],
        },
        "report, src_pos, days_left, annual_yield, day_median",
        [
            ("short_puts", 1, 10, 3.65, 2.19),
            ("short_puts", 2, 10, 0.73, 2.19),
            ("covered_calls", 1, 10, 1.825, 1.825),
        ],
    ),
    "idea_outcomes": (
        {
            "unusual_volume": [
                seen(on=17, price=99.0),
                seen(on=17, price=12.0),
                seen(on=22),
                seen("B", 16),
            ],
            "credit_spreads": [idea(), idea(buy_strike="0")],
            "covered_calls": [idea(), idea("B")],
            "short_puts": [
                idea(strike_price="12"),
                idea(on=21),
                idea(expiry="3/29/2025"),
            ],
        },
        "report, src_pos, settle, worthless, pnl",
        [
            *(
                ("credit_spreads", 1, 12.0, False, -400.0),
                ("covered_calls", 1, 12.0, True, -700.0),
            ),
            ("short_puts", 1, 12.0, True, 100.0),
        ],
    ),
    "put_roll_chains": (
        {
            "short_puts": [
                *(idea(expiry="3/7/2025"), idea(on=4, expiry="3/7/2025", premium="9")),
                *(
                    idea(on=11, expiry="3/14/2025", premium="2"),
                    idea(on=11, expiry="3/15/2025", premium="4"),
                ),
                idea(on=19, premium="8"),
            ]
        },
        "src_pos, next_pos, last_pos, n_rolls, total_premium",
        [
            (1, 3, 3, 1, 3.0),
            (3, None, 3, 0, 2.0),
            (4, 5, 5, 1, 12.0),
            (5, None, 5, 0, 8.0),
        ],
    ),
    "idea_price_check": (
        {
            "unusual_volume": [
                seen(price=5.0),
                seen(price=10.0),
                seen(price=0.0),
                seen(seen_at=at(3, 1)),
            ],
            "short_puts": [idea(), idea(on=2)],
        },
        "src_pos, seen_at, seen_price, price_ratio",
        [(1, at(3), 10.0, 2.0), (2, None, None, None)],
    ),
    "point_in_time_screen": (
        {
            "unusual_volume": [
                seen(),
                seen(seen_at=at(3, 1)),
                seen(on=10),
                seen(seen_at=at(10, 1)),
                seen("B", 10),
            ],
            "liquidity": make_symbol_rows("A", "A"),
            "fundamentals_feed": [
                make_answer_row("A", 10, -1),
                make_answer_row("A", 10, 7),
                make_answer_row("A", 10, -1, 1),
                make_answer_row("B", 1, 1),
            ],
            "short_puts": [idea(on=10), idea(on=9), idea(on=11), idea("B", 10)],
        },
        "src_pos, n_recent, ebitda",
        [(1, 2, 7.0)],
    ),
    "screen_backtest": (
        {
            "unusual_volume": [seen(), seen(on=21, price=18.0), seen("B", 21)],
            "liquidity": make_symbol_rows("A"),
            "fundamentals_feed": [make_answer_row("A", 1, 1)],
            "short_puts": [idea(), idea(strike_price="18", premium="2"), idea("B")],
        },
        "passed, n_ideas, worthless_share, winning_share, mean_pnl, worst_pnl",
        [(True, 2, 0.5, 0.5, 50.0, -100.0), (False, 1, 1.0, 1.0, 100.0, 100.0)],
    ),
    "earnings_before_expiry": (
        {
            "liquidity": [
                *make_symbol_rows("A", earning_date="AM 3/2/2025"),
                *make_symbol_rows("A", "A", earning_date="PM 3/21/2025"),
            ],
            "short_puts": [
                idea(),
                idea(earnings_date="3/22/2025 (19)"),
                idea("B"),
                idea(expiry=None),
            ],
        },
        "src_pos, earnings_date, source, exposed",
        [
            *((1, day(21), "liquidity", True), (2, day(22), "idea", False)),
            *((3, None, "none", None), (4, day(21), "liquidity", None)),
        ],
    ),
    "signal_agreement": (
        {
            "overbought_oversold": make_symbol_rows(
                "A", "B", condition=" Oversold", list_date=day(3)
            )
            + make_symbol_rows("B", condition="overbought", list_date=day(3)),
            "credit_spreads": [
                idea(),
                idea(on=10),
                idea(on=11),
                idea(on=4, strategy="bearish"),
                idea("B", 4),
            ],
        },
        "src_pos, signal, agrees",
        [
            (1, "none", None),
            (2, "oversold", True),
            (3, "none", None),
            (4, "oversold", False),
            (5, "mixed", None),
        ],
    ),
    "report_daily_changes": (
        {
            "credit_spreads": [
                *(
                    idea(),
                    idea("B"),
                    idea("C"),
                    idea(on=7, premium="3"),
                    idea(on=7, premium=None),
                ),
                *(idea("C", 7, premium="$1.00"), idea("D", 7)),
            ]
        },
        "day, symbol, change, old_premium, new_premium",
        [
            (day(7), "A", "repriced", 1.0, None),
            (day(7), "B", "removed", 1.0, None),
            (day(7), "D", "added", None, 1.0),
        ],
    ),
    "idea_listing_streaks": (
        {
            "short_puts": [
                idea(on=7),
                idea(on=10),
                idea(on=10),
                idea(None, 11),
                idea(on=12),
            ]
        },
        "first_day, last_day, n_days, n_ideas, is_open",
        [(day(7), day(10), 2, 3, False), (day(12), day(12), 1, 1, True)],
    ),
    "universe_turnover_daily": (
        SINGLE_SYMBOL_TABLES
        | {
            "unusual_volume": [seen(), seen(on=4), seen(on=5, volume=1000), seen(on=10)]
        },
        "*",
        [(day(3), 1, 1, 0), (day(4), 1, 0, 0), (day(5), 0, 0, 1), (day(10), 1, 1, 0)],
    ),
    "put_call_ratio_daily": (
        {
            "unusual_volume": [
                *(
                    seen(volume=900),
                    seen(volume=40, expiry="2025-03-21", type="CALL"),
                    seen(volume=0),
                ),
                *(seen(volume=10, type="Put"), seen(on=4, type="Put")),
            ]
        },
        "*",
        [("A", day(3), 2, 40, 10, 0.25), ("A", day(4), 1, 0, 2000, None)],
    ),
    "volume_spikes": (
        {
            "unusual_volume": [
                *(
                    seen(symbol, on, volume=volume)
                    for symbol in "ABC"
                    for on, volume in ((1, 3), (2, 3), (3, 4))
                ),
                *(
                    seen("A", 21, volume=10),
                    seen("B", 21, volume=9),
                    seen("C", 22, volume=99),
                ),
                *(seen(None, on) for on in range(4, 21)),
            ]
        },
        "*",
        [("A", day(21), 10, 3, 10 / 3, 3.0)],
    ),
    "spread_strike_activity": (
        {
            "unusual_volume": [
                seen(),
                *(
                    seen(type="put", strike_price=strike)
                    for strike in (15.0, 20.0, 20.0, 20.5)
                ),
            ],
            "credit_spreads": [
                idea(),
                idea(sell_strike="20.5", buy_strike="30"),
                idea(buy_strike=None),
            ],
        },
        "src_pos, n_sightings, n_strikes, max_volume",
        [(1, 3, 2, 2000), (2, 1, 1, 2000), (3, 0, 0, None)],
    ),
    "industry_peer_ranks": (
        {
            "unusual_volume": [*map(seen, "ABCDE")],
            "liquidity": make_symbol_rows(*"ABCDE"),
            "ticker_cache": [
                make_cache_row(symbol, industry="Oil", enterprisetoebitda=ratio)
                for symbol, ratio in zip("ABCDE", (2.0, 2.0, 5.0, 9.0, 0.0))
            ],
        },
        "symbol, n_peers, cheap_rank, peer_median",
        [("A", 4, 1, 3.5), ("B", 4, 1, 3.5), ("C", 4, 3, 3.5), ("D", 4, 4, 3.5)],
    ),
    "fundamentals_history": (
        {
            "fundamentals_feed": [
                make_answer_row("A", *row_args)
                for row_args in ((1, 1), (2, 9), (2, 1), (3, None), (4, 2))
            ]
        },
        "version, ebitda, valid_from, valid_to, n_answers",
        [(1, 1.0, at(1), at(4), 2), (2, 2.0, at(4), None, 1)],
    ),
    "paper_portfolio_daily": (
        SINGLE_SYMBOL_TABLES
        | {
            "fundamentals_feed": [make_answer_row("A", 1, 1)],
            "short_puts": [
                idea(expiry="3/6/2025"),
                idea(on=4, expiry="3/6/2025", premium="9"),
            ],
            "daily_closes": closes("A", {2: 1.0, 4: 99.0, 7: 1.0})
            + closes("A", {4: 17.0})
            + closes("B", {3: 0.0}),
        },
        "day, n_open, n_settled, open_pnl, settled_pnl, drawdown WHERE report = 'short_puts'",
        [
            *((day(2), 0, 0, 0.0, 0.0, 0.0), (day(3), 1, 0, 100.0, 0.0, 0.0)),
            *((day(4), 1, 0, -200.0, 0.0, 300.0), (day(7), 0, 1, 0.0, -200.0, 300.0)),
        ],
    ),
    "volatility_premium": (
        {
            "short_puts": [
                idea(on=12),
                idea(on=11),
                idea("B", 12),
                idea(None),
                idea(captured_at=at(31, 86400)),
            ],
            "daily_closes": closes(
                "A", {on: 10.0 + 10 * (on % 2) for on in range(1, 12)}
            )
            + closes("B", dict.fromkeys(range(1, 12), 5.0)),
        },
        "src_pos, n_returns, realized_vol, implied_vol / vol_ratio",
        [
            (1, 10, EXPECTED_VOLATILITY, EXPECTED_VOLATILITY),
            (2, 9, None, None),
            (3, 10, 0.0, None),
            (4, 0, None, None),
            (5, 9, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the examples selected for this session and return their futures, keyed by query name.

    The queries run concurrently because, on inputs this small, they spend most of their time waiting.
    """
    position_columns = {source.name: next(iter(source.types)) for source in SOURCES}
    selected_tests = (
        item
        for item in request.session.items
        if item.originalname == "test_worked_example"
    )

    def run_example(name: str, data_dir) -> list:
        tables, select_spec, _ = EXAMPLES[name]
        numbered_tables = {
            table: [
                {position_columns[table]: position} | row
                for position, row in enumerate(rows, 1)
            ]
            for table, rows in tables.items()
        }
        columns, _, condition = select_spec.partition(" WHERE ")
        result_df = QUERIES[name](
            spark, write_tables(data_dir, numbered_tables)
        ).filter(condition or "true")
        return result_df.selectExpr(*columns.split(", ")).collect()

    with ThreadPoolExecutor(4) as pool:
        query_names = (test.callspec.params["name"] for test in selected_tests)
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][2])
