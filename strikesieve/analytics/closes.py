"""Realized volatility and paper portfolio valuation from daily closing prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikesieve.analytics.returns import can_be_valued, profit_at_expiry
from strikesieve.functions.numbers import is_finite_positive
from strikesieve.operators.execution import materialize
from strikesieve.operators.hot_keys import split_hot_keys
from strikesieve.operators.joins import skew_aware_join
from strikesieve.operators.picking import first_per_key, last_per_key
from strikesieve.plans.specs import REPORTS

TRADING_DAYS_PER_YEAR = 252
_QUOTE_COLUMNS = ("symbol", "close_date", "quote_id", "close")
_TRADE_KEY = ("report", "symbol", "type", "strike", "buy_strike", "expiry")
_TOTAL_COLUMNS = ("n_open", "n_settled", "open_pnl", "settled_pnl")


def build_price_histories(closes: DataFrame) -> DataFrame:
    """Collect each symbol's latest valid close per date into a sorted `history` array, bounded at one entry per date."""
    latest_closes = _get_latest_valid_closes(closes)
    return latest_closes.groupBy("symbol").agg(
        F.expr("sort_array(collect_list(struct(close_date, close))) AS history")
    )


def _get_latest_valid_closes(closes: DataFrame) -> DataFrame:
    valid_closes = closes.filter(is_finite_positive("close")).select(*_QUOTE_COLUMNS)
    return last_per_key(valid_closes, ["symbol", "close_date"], ["quote_id"])


def add_realized_volatility(
    ideas: DataFrame, closes: DataFrame, lookback_days: int = 30, min_returns: int = 10
) -> DataFrame:
    """Add `n_returns` and `realized_vol`, the annualized volatility over the `lookback_days` before each idea's day."""
    symbol_days = (
        ideas.select("symbol", "day")
        .distinct()
        .join(build_price_histories(closes), "symbol")
    )
    recent_prices_sql = f"filter(history, entry -> datediff(day, entry.close_date) BETWEEN 1 AND {lookback_days}).close AS prices"
    log_returns = symbol_days.selectExpr("symbol", "day", recent_prices_sql).selectExpr(
        "symbol",
        "day",
        "explode(transform(prices, (price, at) -> ln(price / get(prices, at - 1)))) AS change",
    )
    volatility = log_returns.groupBy("symbol", "day").agg(
        F.expr("count(change) AS n_returns"),
        F.expr(f"stddev_samp(change) * sqrt({TRADING_DAYS_PER_YEAR}) AS realized_vol"),
    )
    joined = skew_aware_join(ideas, volatility, ["symbol", "day"], "left").fillna(
        0, "n_returns"
    )
    return joined.withColumn(
        "realized_vol", F.when(F.col("n_returns") >= min_returns, F.col("realized_vol"))
    )


def compute_paper_portfolio(ideas: DataFrame, closes: DataFrame) -> DataFrame:
    """Open each trade in `ideas` at its first listing and value each report's portfolio at every daily close.

    To avoid joining trades to the calendar, each trade emits portfolio deltas, which are aggregated per day and
    then accumulated into running totals.
    """
    valid_ideas = ideas.filter(can_be_valued()).select(
        *_TRADE_KEY, "captured_at", "src_pos", "day", "price", "premium"
    )
    trades = materialize(
        first_per_key(valid_ideas, _TRADE_KEY, ["captured_at", "src_pos"])
    )
    histories = build_price_histories(_get_holding_period_closes(closes, trades))
    deltas = _compute_portfolio_deltas(
        skew_aware_join(trades, histories, ["symbol"], "left")
    )
    report_col = F.explode(F.lit([report.name for report in REPORTS])).alias("report")
    calendar = (
        closes.selectExpr("close_date AS day", "true AS is_close")
        .distinct()
        .select(report_col, "*")
    )

    grouped = deltas.unionByName(calendar, allowMissingColumns=True).groupBy(
        "report", "day"
    )
    daily = grouped.agg(
        F.max("is_close").alias("is_close"),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
    )
    running_window = Window.partitionBy("report").orderBy("day")
    portfolio = daily.withColumns(
        {
            name: F.coalesce(F.sum(name).over(running_window), F.lit(0))
            for name in _TOTAL_COLUMNS
        }
    )
    # Values are whole cents, so rounding only removes accumulated floating-point error.
    portfolio = portfolio.filter("is_close").withColumns(
        {name: F.round(name, 2) for name in _TOTAL_COLUMNS[2:]}
    )
    equity = F.col("open_pnl") + F.col("settled_pnl")
    drawdown = F.round(
        F.greatest(F.max(equity).over(running_window), F.lit(0)) - equity, 2
    )
    return portfolio.select(
        "report", "day", *_TOTAL_COLUMNS, drawdown.alias("drawdown")
    )


def _get_holding_period_closes(closes: DataFrame, trades: DataFrame) -> DataFrame:
    """Return each symbol's closes from first trade to last expiry, partitioned by symbol for the history aggregation.

    Hot symbols are first deduplicated to one close per date, so no single task receives all of their quotes.
    """
    holding_periods = trades.groupBy("symbol").agg(
        F.expr("min(day) AS first_day"), F.expr("max(expiry) AS last_day")
    )
    regular_quotes, hot_quotes = split_hot_keys(
        closes.select(*_QUOTE_COLUMNS), "symbol"
    )
    quotes = regular_quotes.unionByName(_get_latest_valid_closes(hot_quotes))
    # The hash join's build side has one row per traded symbol, and closes of untraded symbols are dropped without a sort.
    return quotes.join(holding_periods.hint("shuffle_hash"), "symbol").filter(
        "close_date BETWEEN first_day AND last_day"
    )


def _compute_portfolio_deltas(trades: DataFrame) -> DataFrame:
    """Emit deltas for opening each trade at its quoted price, marking it at each close and settling at the last mark."""
    holding_closes_sql = "coalesce(filter(history, entry -> entry.close_date BETWEEN day AND expiry), array())"
    with_marks = trades.withColumn(
        "marks",
        F.expr(
            f"array_prepend({holding_closes_sql}, struct(day AS close_date, price AS close))"
        ),
    )
    daily_marks = with_marks.selectExpr(
        "* EXCEPT (history, marks, day)",
        """inline(transform(marks, (mark, at) -> struct(
            mark.close_date AS day, mark.close, get(marks, at - 1).close AS before, at = size(marks) - 1 AS last)))""",
    )
    is_first = F.isnull("before")
    pnl = profit_at_expiry("close")

    def build_delta(
        day_col: str, n_open: Column, n_settled: int, open_pnl: Column
    ) -> Column:
        columns = (
            F.col(day_col),
            n_open.cast("long"),
            F.lit(n_settled),
            open_pnl,
            -open_pnl * n_settled,
        )
        return F.struct(
            *(
                column.alias(name)
                for column, name in zip(columns, ("day", *_TOTAL_COLUMNS))
            )
        )

    mark_delta = build_delta(
        "day",
        is_first,
        0,
        pnl - F.when(is_first, 0).otherwise(profit_at_expiry("before")),
    )
    settlement_delta = F.when(F.col("last"), build_delta("expiry", F.lit(-1), 1, -pnl))
    return daily_marks.select(
        "report", F.inline(F.array_compact(F.array(mark_delta, settlement_delta)))
    )
