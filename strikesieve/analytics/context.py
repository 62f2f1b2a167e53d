"""Enrich ideas with point-in-time data about their underlying stock."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.functions.numbers import is_finite_positive
from strikesieve.functions.text import earnings_date
from strikesieve.operators.execution import materialize
from strikesieve.operators.joins import skew_aware_join
from strikesieve.operators.picking import last_per_key
from strikesieve.operators.running import aggregate_as_of
from strikesieve.plans.universe import passes_limits
from strikesieve.settings import Screen
from strikesieve.sources.feed import get_valid_responses


def join_last_seen_prices(ideas: DataFrame, volume: DataFrame) -> DataFrame:
    """Compare each idea's quoted stock price with the latest price observed at or before its capture time."""
    prices = volume.filter(is_finite_positive("price")).selectExpr(
        "symbol", "seen_at AS captured_at", "src_pos", "price"
    )
    observation = F.expr("struct(captured_at AS seen_at, src_pos, price)")
    as_of_prices = aggregate_as_of(
        ideas,
        prices,
        "symbol",
        "captured_at",
        {"seen": F.max},
        computed={"seen": observation},
    )
    return skew_aware_join(
        ideas, as_of_prices, ["symbol", "captured_at"], "left"
    ).selectExpr(
        "report",
        "src_pos",
        "symbol",
        "price",
        "seen.seen_at",
        "seen.price AS seen_price",
        "price / seen.price AS price_ratio",
    )


def apply_point_in_time_screen(
    ideas: DataFrame,
    volume: DataFrame,
    liquidity: DataFrame,
    feed: DataFrame,
    screen: Screen,
    lookback_days: int = 7,
) -> DataFrame:
    """Return the ideas that pass the screen using recent volume and the latest feed response as of capture time.

    The observation count in a lookback window is the difference between the running counts at its two boundaries.
    """
    interval_sql = f"INTERVAL {lookback_days} DAYS"
    boundaries = ideas.selectExpr(
        "symbol",
        f"stack(2, 1, captured_at, -1, captured_at - {interval_sql}) AS (sign, at)",
    )
    observations = volume.filter(passes_limits(screen)).selectExpr(
        "symbol", "seen_at AS at", "1L AS n_so_far"
    )
    responses = get_valid_responses(feed, ["ebitda"]).selectExpr(
        "symbol",
        "answered_at AS at",
        "struct(answered_at, answer_id, ebitda) AS answer",
    )
    events = observations.unionByName(materialize(responses), allowMissingColumns=True)
    as_of_state = aggregate_as_of(
        boundaries,
        events,
        "symbol",
        "at",
        {"n_so_far": F.sum, "answer": F.max},
        carried=["sign"],
    )
    # If this filter drops a window's end row, at most its start row remains, whose negative count is filtered out below.
    candidates = (
        as_of_state.filter("n_so_far > 0 AND (sign < 0 OR answer.ebitda > 0)")
        .groupBy(
            "symbol", F.expr(f"if(sign > 0, at, at + {interval_sql}) AS captured_at")
        )
        .agg(
            F.expr("sum(sign * n_so_far) AS n_recent"),
            F.expr("max(answer.ebitda) FILTER (WHERE sign > 0) AS ebitda"),
        )
        .filter("n_recent > 0")
    )
    # Force a sort-merge join: the list grows with the symbol count, and Spark would broadcast it on a size underestimate.
    liquid_symbols = liquidity.select("symbol").distinct().hint("merge")
    passing = skew_aware_join(candidates, liquid_symbols, ["symbol"])
    return skew_aware_join(ideas, passing, ["symbol", "captured_at"]).select(
        "report", "src_pos", "symbol", "n_recent", "ebitda"
    )


def flag_earnings_exposure(ideas: DataFrame, liquidity: DataFrame) -> DataFrame:
    """Flag ideas held through earnings. A missing earnings date falls back to the next one on the liquidity list."""
    listed_dates = liquidity.groupBy("symbol").agg(
        F.collect_set(earnings_date("earning_date")).alias("dates")
    )
    missing_date_keys = (
        ideas.filter("earnings_date IS NULL").select("symbol", "day").distinct()
    )
    next_dates = missing_date_keys.join(listed_dates, "symbol").selectExpr(
        "symbol",
        "day",
        "array_min(filter(dates, listed -> listed >= day)) AS listed_date",
    )
    date_sql = "coalesce(earnings_date, listed_date)"
    return skew_aware_join(ideas, next_dates, ["symbol", "day"], "left").selectExpr(
        "report",
        "src_pos",
        "symbol",
        "expiry",
        f"{date_sql} AS earnings_date",
        "CASE WHEN earnings_date IS NOT NULL THEN 'idea' ELSE nvl2(listed_date, 'liquidity', 'none') END AS source",
        f"CASE WHEN expiry IS NOT NULL THEN {date_sql} BETWEEN day AND expiry END AS exposed",
    )


def signal_agreement(
    spreads: DataFrame, signals: DataFrame, valid_days: int = 7
) -> DataFrame:
    """Flag whether each spread bets on a reversal of its stock's latest overbought or oversold signal."""
    normalized_signals = signals.selectExpr(
        "symbol", "list_date", "lower(trim(condition)) AS condition"
    )
    daily_signals = (
        normalized_signals.filter("condition IN ('overbought', 'oversold')")
        .groupBy("symbol", "list_date")
        .agg(
            F.expr(
                "if(min(condition) = max(condition), min(condition), 'mixed') AS signal"
            )
        )
    )
    effective_dates = F.array(
        *(F.date_add("list_date", offset) for offset in range(1, valid_days + 1))
    )
    latest_signals = last_per_key(
        daily_signals.withColumn("day", F.explode(effective_dates)),
        ["symbol", "day"],
        ["list_date"],
    )
    ideas = spreads.selectExpr(
        "src_pos",
        "symbol",
        "to_date(captured_at) AS day",
        "lower(trim(strategy)) AS strategy",
    )
    return skew_aware_join(ideas, latest_signals, ["symbol", "day"], "left").selectExpr(
        "src_pos",
        "symbol",
        "list_date",
        "coalesce(signal, 'none') AS signal",
        """CASE WHEN signal != 'mixed' AND strategy IN ('bearish', 'bullish')
                THEN (strategy = 'bearish') = (signal = 'overbought') END AS agrees""",
    )
