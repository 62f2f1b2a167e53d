"""Yield, risk and realized P&L of trade ideas."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikesieve.functions import pricing, text
from strikesieve.functions.exact import parse_exact_numbers
from strikesieve.functions.numbers import is_finite_positive
from strikesieve.operators.execution import materialize
from strikesieve.operators.joins import skew_aware_join
from strikesieve.operators.picking import first_per_key, last_per_key
from strikesieve.operators.ranking import compute_group_medians
from strikesieve.plans.ideas import TRADE_KEY
from strikesieve.plans.specs import COVERED_CALLS, CREDIT_SPREADS
from strikesieve.plans.universe import Universe

SHARES_PER_OPTION = 100
# Predicate on `load_dated_ideas` output: the idea has a valid quote and expires after its capture date.
IS_TRADABLE = "price > 0 AND strike > 0 AND premium > 0 AND days_left > 0"


def select_top_spreads(
    spreads: DataFrame, universe: Universe, top_n: int = 10
) -> DataFrame:
    """Return the top screened spreads by premium-to-width ratio per day and option type, at most one per symbol."""
    money_cols = ["sell_strike", "buy_strike", "premium"]
    parsed = spreads.select(
        F.to_date("captured_at").alias("day"),
        text.option_type("type").alias("type"),
        "symbol",
        "src_pos",
        text.percent("prem_width").alias("prem_width"),
        *money_cols,
    )
    screened = universe.keep_members(parsed.dropna(subset=["type", "prem_width"]))
    screened, (sell, buy, premium) = parse_exact_numbers(
        screened, money=money_cols, percent=[]
    )
    candidates = screened.filter((premium.sign() > 0) & (premium < abs(sell - buy)))
    with_sort_key = candidates.withColumn(
        "order", F.expr("struct(-prem_width, src_pos)")
    )
    best_per_symbol = first_per_key(with_sort_key, ["day", "type", "symbol"], ["order"])
    # Spark applies the rank limit in each task before the shuffle, which avoids sorting all of a day's rows.
    rank = F.row_number().over(Window.partitionBy("day", "type").orderBy("order"))
    top_spreads = best_per_symbol.withColumn("place", rank).filter(
        F.col("place") <= top_n
    )

    is_call = F.col("type") == "Call"
    return top_spreads.select(
        "day",
        "type",
        F.col("place").cast("bigint"),
        "src_pos",
        "symbol",
        "prem_width",
        (premium * SHARES_PER_OPTION).to_double().alias("max_profit"),
        ((abs(sell - buy) - premium) * SHARES_PER_OPTION).to_double().alias("max_loss"),
        F.when(is_call, (sell + premium).to_double())
        .otherwise((sell - premium).to_double())
        .alias("break_even"),
    )


def compute_annual_yields(ideas: DataFrame, universe: Universe) -> DataFrame:
    """Compute each screened idea's annualized premium yield on capital, along with its report's daily median."""
    yields = universe.keep_members(ideas.filter(IS_TRADABLE)).selectExpr(
        "report",
        "day",
        "src_pos",
        "symbol",
        "days_left",
        "premium / if(type = 'Call', price, strike) * 365 / days_left AS annual_yield",
    )
    yields = materialize(yields)
    with_median = skew_aware_join(
        yields,
        compute_group_medians(yields, ["report", "day"], "annual_yield"),
        ["report", "day"],
    )
    return with_median.selectExpr(
        "report",
        "src_pos",
        "symbol",
        "days_left",
        "annual_yield",
        "median AS day_median",
    )


def add_implied_volatility(
    ideas: DataFrame, min_time_value: float = 0.005
) -> DataFrame:
    """Add `implied_vol`, the volatility implied by the premium, or null if the time value is below `min_time_value`."""
    time_value = F.col("premium") - pricing.payoff("price", "strike")
    # Amounts are parsed from decimal strings, so anything past nine decimal places is floating-point error.
    valid_time_value = F.when(
        F.expr(IS_TRADABLE) & (F.round(time_value, 9) >= min_time_value), time_value
    )
    volatility = pricing.implied_volatility(
        "price", "strike", F.expr("days_left / 365"), valid_time_value
    )
    return ideas.withColumn("implied_vol", volatility)


def can_be_valued() -> Column:
    """Return a predicate on `load_dated_ideas` output: the idea is tradable and all its legs are fully specified."""
    return F.expr(
        f"type IS NOT NULL AND {IS_TRADABLE} AND (report != '{CREDIT_SPREADS.name}' OR buy_strike > 0)"
    )


def profit_at_expiry(price_col: str) -> Column:
    """Return an idea's per-contract P&L if it expires at the stock price in `price_col`, rounded to cents."""
    long_leg_pnl = (
        F.when(
            F.col("report") == CREDIT_SPREADS.name,
            pricing.payoff(price_col, "buy_strike"),
        )
        .when(F.col("report") == COVERED_CALLS.name, F.col(price_col) - F.col("price"))
        .otherwise(0)
    )
    return F.round(
        SHARES_PER_OPTION
        * (F.col("premium") - pricing.payoff(price_col, "strike") + long_leg_pnl),
        2,
    )


def settle_expired_ideas(
    ideas: DataFrame, volume: DataFrame, as_of_date: date, lookback_days: int = 4
) -> DataFrame:
    """Return the ideas that have expired by `as_of_date`, with `settle`, `worthless` and `pnl` added.

    Ideas settle at the last price observed on the expiry date or the `lookback_days` before, and are dropped if none.
    """
    expired = ideas.filter(can_be_valued() & (F.col("expiry") <= F.lit(as_of_date)))
    lookback_dates = F.array(
        *(F.date_sub("expiry", offset) for offset in range(lookback_days + 1))
    )
    lookup_keys = (
        expired.select("symbol", "expiry")
        .distinct()
        .withColumn("day", F.explode(lookback_dates))
    )
    prices = volume.filter(is_finite_positive("price")).selectExpr(
        "symbol", "to_date(seen_at) AS day", "seen_at", "src_pos", "price AS settle"
    )
    closes = last_per_key(prices, ["symbol", "day"], ["seen_at", "src_pos"])
    settlement_prices = last_per_key(
        closes.join(lookup_keys, ["symbol", "day"]), ["symbol", "expiry"], ["day"]
    )
    settled = skew_aware_join(
        expired,
        settlement_prices.select("symbol", "expiry", "settle"),
        ["symbol", "expiry"],
    )
    return settled.withColumns(
        {
            "worthless": pricing.payoff("settle", "strike") == 0,
            "pnl": profit_at_expiry("settle"),
        }
    )


def backtest(settled_ideas: DataFrame, screened_ideas: DataFrame) -> DataFrame:
    """Summarize the outcomes of settled ideas per report, split by whether they appear in `screened_ideas`."""
    pass_flags = screened_ideas.selectExpr("report", "src_pos", "true AS passed")
    flagged = settled_ideas.join(pass_flags, ["report", "src_pos"], "left").fillna(
        False, "passed"
    )
    return flagged.groupBy("report", "passed").agg(
        F.expr("count(*) AS n_ideas"),
        F.expr("avg(int(worthless)) AS worthless_share"),
        F.expr("avg(int(pnl > 0)) AS winning_share"),
        F.expr("avg(pnl) AS mean_pnl"),
        F.expr("min(pnl) AS worst_pnl"),
    )


def build_roll_chains(puts: DataFrame, grace_days: int = 4) -> DataFrame:
    """Build the chain of later trades that each short-put trade can be rolled into.

    A trade rolls into the symbol's first trade captured on its expiry date or within `grace_days` after. Only the
    first trade of a day can be a roll target, so a symbol's chains all share one array with at most one element
    per date, and each chain is computed in a single pass over it.
    """
    valid_puts = puts.filter(
        "symbol IS NOT NULL AND strike > 0 AND premium > 0 AND days_left > 0"
    )
    order_cols = ["captured_at", "src_pos"]
    trades = materialize(
        first_per_key(
            valid_puts.select(*TRADE_KEY, *order_cols, "day", "premium"),
            TRADE_KEY,
            order_cols,
        )
    )
    roll_targets = (
        first_per_key(trades, ["symbol", "day"], order_cols)
        .groupBy("symbol")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(day, src_pos, expiry, premium))) AS openers"
            )
        )
    )
    expiries = trades.groupBy("symbol").agg(F.collect_set("expiry").alias("expiries"))

    initial_state_sql = "struct(expiry AS due, bigint(NULL) AS next_pos, bigint(NULL) AS last_pos, 0L AS n_rolls, 0D AS earned)"
    can_roll_sql = f"datediff(opener.day, chain.due) BETWEEN 0 AND {grace_days}"
    next_state_sql = """struct(
        opener.expiry AS due,
        coalesce(chain.next_pos, opener.src_pos) AS next_pos,
        opener.src_pos AS last_pos,
        chain.n_rolls + 1 AS n_rolls,
        chain.earned + opener.premium AS earned)"""
    chain_sql = f"aggregate(openers, {initial_state_sql}, (chain, opener) -> if({can_roll_sql}, {next_state_sql}, chain))"
    chains = roll_targets.join(expiries, "symbol").selectExpr(
        "symbol",
        f"inline(transform(expiries, expiry -> struct(expiry AS expiry, {chain_sql} AS chain)))",
    )
    return skew_aware_join(trades, chains, ["symbol", "expiry"]).selectExpr(
        "src_pos",
        "symbol",
        "chain.next_pos",
        "coalesce(chain.last_pos, src_pos) AS last_pos",
        "chain.n_rolls",
        "premium + chain.earned AS total_premium",
    )
