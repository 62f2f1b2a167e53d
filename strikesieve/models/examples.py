"""Training examples and feature definitions for each model.

Every dataset has a `split` column, and only `train` rows are used for fitting. Features are point-in-time: none uses
data from after its row's timestamp.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikesieve.analytics.returns import IS_TRADABLE
from strikesieve.models.fitting import FeatureSpec
from strikesieve.operators.calendar import build_active_day_calendar
from strikesieve.sources.feed import latest_answers

PROFITABILITY_FEATURES = FeatureSpec(
    {
        "risk": "overallrisk - 5.5",
        "has_risk": "overallrisk IS NOT NULL",
        "log_shares_short": "log10(sharesshort) - 6.5",
        "log_quick_ratio": "ln(quickratio)",
        "log_current_ratio": "ln(currentratio)",
        "has_current_ratio": "currentratio IS NOT NULL",
        "growth": "tanh(revenuegrowth)",
    },
    categories=["industry"],
)

# Log-moneyness: positive when the option is out of the money, negative when it is in the money.
_LOG_MONEYNESS_SQL = "(if(type = 'Call', 1, -1) * (ln(strike) - ln(price)))"
_SQRT_YEARS_SQL = "sqrt(days_left / 365)"
_IV_RANK_SQL = "(least(greatest(coalesce(iv_rank, 50), 0), 100) / 100)"
_SPANS_EARNINGS_SQL = "int(coalesce(earnings_date BETWEEN day AND expiry, false))"
_PAYOFF_SQL = "least(greatest(if(type = 'Call', 1, -1) * (1 - strike / price), 0), 1)"


def _time_value_sql(volatility: float) -> str:
    """Return SQL for a closed-form approximation of an option's time value per dollar of stock."""
    stddev = f"({volatility} * {_SQRT_YEARS_SQL})"
    z = f"(abs({_LOG_MONEYNESS_SQL}) / {stddev})"
    return f"0.4 * {stddev} * exp(-1.25 * {z} - 0.33 * {z} * {z})"


PREMIUM_FEATURES = FeatureSpec(
    {
        "payoff": _PAYOFF_SQL,
        "distance": f"least(abs({_LOG_MONEYNESS_SQL}), 0.5)",
        "root_years": f"least({_SQRT_YEARS_SQL}, 1)",
        **{
            f"value_at_{volatility}": _time_value_sql(volatility)
            for volatility in (0.2, 0.4, 0.8)
        },
        **{
            f"rank_at_{volatility}": f"{_IV_RANK_SQL} * {_time_value_sql(volatility)}"
            for volatility in (0.4, 0.8)
        },
        "earnings": f"{_SPANS_EARNINGS_SQL} * {_time_value_sql(0.8)}",
    }
)

OUTCOME_FEATURES = FeatureSpec(
    {
        "cushion": f"asinh(3 * {_LOG_MONEYNESS_SQL} / {_SQRT_YEARS_SQL})",
        "cushion_in_premiums": f"asinh({_LOG_MONEYNESS_SQL} * price / premium)",
        "is_call": "type = 'Call'",
        "is_spread": "buy_strike IS NOT NULL",
        "rank": _IV_RANK_SQL,
        "holds_earnings": _SPANS_EARNINGS_SQL,
    }
)

ACTIVITY_FEATURES = FeatureSpec(
    {
        "log_sightings": "ln(n_today)",
        "log_daily_sightings": "ln(n_in_month / least(day_no, 20))",
        "active_share_of_week": "days_in_week / least(day_no + 1, 6)",
        "active_share_of_month": "days_in_month / least(day_no + 2, 22)",
    }
)


def build_profitability_examples(feed_df: DataFrame) -> DataFrame:
    """Label each symbol's latest response by whether EBITDA is positive, holding out 25% of symbols by hash."""
    split_sql = "CASE WHEN ebitda IS NULL THEN 'unknown' WHEN md5(symbol) < '4' THEN 'test' ELSE 'train' END"
    labelled_df = latest_answers(feed_df).selectExpr(
        "*", f"{split_sql} AS split", "ebitda > 0 AS label"
    )
    return labelled_df.drop("ebitda", "enterprisetoebitda")


def build_premium_examples(ideas_df: DataFrame, test_from: date) -> DataFrame:
    """Return tradable ideas with their premium per dollar of stock as both `actual` and `label`."""
    return ideas_df.filter(f"{IS_TRADABLE} AND iv_rank IS NOT NULL").selectExpr(
        "*",
        f"if(day < DATE '{test_from}', 'train', 'test') AS split",
        "premium / price AS actual",
        "premium / price AS label",
    )


def build_outcome_examples(settled_df: DataFrame, test_from: date) -> DataFrame:
    """Label settled ideas by whether they expired worthless. Ideas still open on `test_from` go to the `gap` split."""
    cutoff_sql = f"DATE '{test_from}'"
    split_sql = f"CASE WHEN expiry < {cutoff_sql} THEN 'train' WHEN day >= {cutoff_sql} THEN 'test' ELSE 'gap' END"
    return settled_df.selectExpr(
        "* EXCEPT (settle, worthless, pnl)",
        f"{split_sql} AS split",
        "worthless AS label",
    )


def build_activity_examples(volume_df: DataFrame, test_from: date) -> DataFrame:
    """Return rolling activity per symbol and active day, labelled by whether the next trading day is also active.

    Events are aggregated by day first, so the window functions process only one row per symbol and day.
    """
    counts_df = (
        volume_df.filter("symbol IS NOT NULL")
        .groupBy("symbol", F.to_date("seen_at").alias("day"))
        .count()
    )
    daily_df = counts_df.withColumnRenamed("count", "n_today").join(
        build_active_day_calendar(volume_df, "seen_at"), "day"
    )
    symbol_window = Window.partitionBy("symbol").orderBy("day_no")
    week_window = symbol_window.rangeBetween(-4, 0)
    month_window = symbol_window.rangeBetween(-19, 0)
    split_sql = f"CASE WHEN next_day IS NULL THEN 'unknown' WHEN day < DATE '{test_from}' THEN 'train' ELSE 'test' END"
    return daily_df.withColumns(
        {
            "split": F.expr(split_sql),
            "label": F.when(
                F.isnotnull("next_day"),
                F.equal_null(F.lead("day").over(symbol_window), "next_day"),
            ),
            "days_in_week": F.count("*").over(week_window),
            "days_in_month": F.count("*").over(month_window),
            "n_in_month": F.sum("n_today").over(month_window),
        }
    )
