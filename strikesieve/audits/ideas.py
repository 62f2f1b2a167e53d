"""Data quality checks on the raw reports and their symbols."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.functions import text
from strikesieve.functions.exact import parse_exact_numbers
from strikesieve.operators.joins import skew_aware_join
from strikesieve.plans.specs import ReportSpec
from strikesieve.sources.schemas import LIQUIDITY

_MONEY_COLUMNS = (
    "price",
    "stock_price",
    "sell_strike",
    "buy_strike",
    "strike_price",
    "premium",
    "width",
)
_COLUMN_PARSERS = {
    **dict.fromkeys(_MONEY_COLUMNS, text.money),
    "prem_width": text.percent,
    "iv_rank": text.percent,
    "expiry": text.date_text,
    "earnings_date": text.earnings_date,
}
_MONEY_TOLERANCE = "0.005"


def find_unparseable_values(raw_df: DataFrame, report: ReportSpec) -> DataFrame:
    """Return every report value that fails to parse, and whether it blocks its row from being published."""
    parse_checks = [
        F.when(
            text.is_unreadable(name, parser),
            F.expr(
                f"struct('{name}' AS column_name, {name} AS raw_value, {name in report.readers} AS blocking)"
            ),
        )
        for name, parser in _COLUMN_PARSERS.items()
        if name in raw_df.columns
    ]
    results = raw_df.select(
        F.lit(report.name).alias("report"), "src_pos", F.inline(F.array(*parse_checks))
    )
    return results.filter("column_name IS NOT NULL")


def find_spread_rule_violations(spreads: DataFrame) -> DataFrame:
    """Return one row per credit spread and violated rule. A rule is skipped if a required value is missing.

    `width` must equal the distance between the strikes, `premium` must lie between zero and the width, `ratio` must
    match premium / width within one percentage point, and `direction` must be a bullish put (sell strike above buy
    strike) or a bearish call (sell strike below buy strike).
    """
    money_cols = ["sell_strike", "buy_strike", "width", "premium"]
    parsed, (sell, buy, width, premium, ratio) = parse_exact_numbers(
        spreads, money=money_cols, percent=["prem_width"]
    )
    spread_type = F.expr("lower(strategy || '/' || type)")
    strike_diff_sign = (sell - buy).sign()
    is_valid_direction = ((spread_type == "bullish/put") & (strike_diff_sign > 0)) | (
        (spread_type == "bearish/call") & (strike_diff_sign < 0)
    )
    violations = {
        "width": abs(width - abs(sell - buy)) > _MONEY_TOLERANCE,
        "premium": width.is_known() & ~((premium.sign() > 0) & (premium < width)),
        "ratio": (width.sign() > 0) & (abs(ratio * width - premium * 100) > width),
        "direction": spread_type.isNotNull()
        & strike_diff_sign.isNotNull()
        & ~is_valid_direction,
    }
    violated_rules = F.array_compact(
        F.array(
            *(F.when(is_violated, rule) for rule, is_violated in violations.items())
        )
    )
    return parsed.select("src_pos", F.explode(violated_rules).alias("rule"), "symbol")


def find_unlisted_symbols(
    sources: Mapping[str, DataFrame], liquidity: DataFrame
) -> DataFrame:
    """Return each source's symbols missing from the liquidity list, with suggested matches by normalized symbol."""
    normalized_symbol = F.upper(F.regexp_replace("symbol", "[^A-Za-z0-9]", "")).alias(
        "folded"
    )
    listed = liquidity.select("symbol").distinct()
    candidates = (
        listed.groupBy(normalized_symbol)
        .agg(
            F.expr("count(*) AS n_candidates"),
            F.expr("min(struct(length(symbol), symbol)).symbol AS suggestion"),
        )
        .filter("folded != ''")
    )
    source_symbols = (
        df.select(F.lit(name).alias("source"), "symbol") for name, df in sources.items()
    )
    symbol_counts = (
        reduce(DataFrame.union, source_symbols)
        .dropna()
        .groupBy("source", "symbol")
        .agg(F.expr("count(*) AS n_rows"))
    )
    unlisted = symbol_counts.join(listed, "symbol", "left_anti").select(
        "*", normalized_symbol
    )
    return skew_aware_join(unlisted, candidates, ["folded"], "left").selectExpr(
        "source",
        "symbol",
        "n_rows",
        "folded",
        "coalesce(n_candidates, 0) AS n_candidates",
        "suggestion",
    )


def summarize_liquidity(liquidity: DataFrame) -> DataFrame:
    """Return one typed row per listed symbol, with its total and distinct row counts."""
    versions = (
        liquidity.filter("symbol IS NOT NULL")
        .groupBy(*LIQUIDITY.types)
        .agg(F.expr("count(*) AS n_rows"))
    )
    return versions.groupBy("symbol").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(*) AS n_versions"),
        F.expr("min(liquidity) AS tier"),
        F.max(text.percent("rank")).alias("iv_rank"),
        F.min(text.earnings_date("earning_date")).alias("earnings_date"),
    )
