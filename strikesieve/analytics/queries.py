"""Named analytics queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from strikesieve.analytics import closes, companies, context, listings, returns, volume
from strikesieve.plans.fundamentals import resolve_symbols, get_candidate_symbols
from strikesieve.plans.ideas import (
    SINGLE_OPTION_REPORTS,
    load_dated_ideas,
    load_raw_ideas,
    typed_ideas,
)
from strikesieve.plans.specs import CREDIT_SPREADS, SHORT_PUTS
from strikesieve.plans.universe import Universe
from strikesieve.settings import DEFAULT_SCREEN, Screen
from strikesieve.sources.inputs import Inputs


def best_spreads_daily(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Return the top ten screened credit spreads per day and option type, with max profit, max loss and break-even."""
    inputs = Inputs(spark, data_dir)
    return returns.select_top_spreads(
        inputs.credit_spreads, Universe.of(inputs, screen)
    )


def income_yields(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Compute the annualized yield of each screened covered call and short put, along with the daily median."""
    inputs = Inputs(spark, data_dir)
    return returns.compute_annual_yields(
        load_dated_ideas(inputs, SINGLE_OPTION_REPORTS), Universe.of(inputs, screen)
    )


def implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized implied volatility of each covered call and short put."""
    with_implied_vol = returns.add_implied_volatility(
        load_dated_ideas(Inputs(spark, data_dir), SINGLE_OPTION_REPORTS)
    )
    return with_implied_vol.select("report", "src_pos", "symbol", "implied_vol")


def volatility_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of implied to trailing 30-day realized volatility for each covered call and short put."""
    inputs = Inputs(spark, data_dir)
    with_implied_vol = returns.add_implied_volatility(
        load_dated_ideas(inputs, SINGLE_OPTION_REPORTS)
    )
    return closes.add_realized_volatility(with_implied_vol, inputs.closes).selectExpr(
        *("report", "src_pos", "symbol", "implied_vol", "n_returns", "realized_vol"),
        "CASE WHEN realized_vol >= 1e-6 THEN implied_vol / realized_vol END AS vol_ratio",
    )


def paper_portfolio_daily(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Paper-trade the ideas that passed the point-in-time screen and return daily position counts, P&L and drawdown."""
    inputs = Inputs(spark, data_dir)
    screened_ideas = point_in_time_screen(spark, data_dir, screen)
    return closes.compute_paper_portfolio(
        load_dated_ideas(inputs).join(
            screened_ideas, ["report", "src_pos"], "left_semi"
        ),
        inputs.closes,
    )


def idea_outcomes(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Compute the P&L of each expired idea, settled at the last price observed on or before its expiry."""
    inputs = Inputs(spark, data_dir)
    settled = returns.settle_expired_ideas(
        load_dated_ideas(inputs), inputs.volume, screen.day
    )
    return settled.select("report", "src_pos", "symbol", "settle", "worthless", "pnl")


def put_roll_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chain of later puts that each short put could be rolled into."""
    return returns.build_roll_chains(
        load_dated_ideas(Inputs(spark, data_dir), [SHORT_PUTS])
    )


def idea_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each idea's quoted stock price with the latest price as of its capture time to detect stale quotes."""
    inputs = Inputs(spark, data_dir)
    return context.join_last_seen_prices(typed_ideas(inputs), inputs.volume)


def point_in_time_screen(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Screen each idea using only the volume and fundamentals available at its capture time."""
    inputs = Inputs(spark, data_dir)
    return context.apply_point_in_time_screen(
        load_raw_ideas(inputs), inputs.volume, inputs.liquidity, inputs.feed, screen
    )


def screen_backtest(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Backtest the screen by comparing the P&L of ideas that passed it at capture time with those that didn't."""
    return returns.backtest(
        idea_outcomes(spark, data_dir, screen),
        point_in_time_screen(spark, data_dir, screen),
    )


def earnings_before_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ideas that would be held through an earnings announcement, filling missing dates from the liquidity list."""
    inputs = Inputs(spark, data_dir)
    return context.flag_earnings_exposure(load_dated_ideas(inputs), inputs.liquidity)


def signal_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each credit spread's direction with its stock's latest overbought or oversold signal."""
    inputs = Inputs(spark, data_dir)
    return context.signal_agreement(inputs.credit_spreads, inputs.signals)


def report_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credit spreads that were added, removed or repriced between consecutive report days."""
    return listings.detect_daily_changes(
        load_dated_ideas(Inputs(spark, data_dir), [CREDIT_SPREADS])
    )


def idea_listing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive report days that each symbol stayed on each report."""
    return listings.compute_listing_streaks(load_raw_ideas(Inputs(spark, data_dir)))


def universe_turnover_daily(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Count the symbols entering and leaving the universe each day, which shows how fast a volume list goes stale."""
    return listings.compute_universe_turnover(
        Universe.of(Inputs(spark, data_dir), screen)
    )


def put_call_ratio_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily put and call volume from the day's latest observation of each option."""
    return volume.compute_daily_put_call_volume(Inputs(spark, data_dir).volume)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a symbol's option volume far exceeds its trailing average."""
    return volume.detect_volume_spikes(Inputs(spark, data_dir).volume)


def spread_strike_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unusual option activity between each credit spread's two strikes."""
    inputs = Inputs(spark, data_dir)
    return volume.compute_activity_between_strikes(
        typed_ideas(inputs, [CREDIT_SPREADS]), inputs.volume
    )


def industry_rollup(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Aggregate the screened universe by industry and option type, with subtotals and a grand total."""
    return volume.compute_industry_rollup(
        Universe.of(Inputs(spark, data_dir), screen, ["ebitda", "industry"])
    )


def price_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier stock prices, which can wrongly pass or fail the price limit."""
    return volume.clip_price_outliers(Inputs(spark, data_dir).volume)


def industry_peer_ranks(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Rank profitable, liquid companies by valuation within their industry."""
    inputs = Inputs(spark, data_dir)
    symbols = get_candidate_symbols(inputs.volume, inputs.liquidity)
    fields = ["industry", "ebitda", "enterprisetoebitda"]
    return companies.rank_industry_peers(
        resolve_symbols(symbols, inputs.cache, inputs.feed, screen.as_of, fields)
    )


def fundamentals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history that cache upserts overwrite, with one validity period per change in EBITDA or industry."""
    return companies.build_fundamentals_history(Inputs(spark, data_dir).feed)
