"""Combine the three reports into a single table of trade ideas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.functions.text import (
    date_text,
    earnings_date,
    money,
    option_type,
    percent,
)
from strikesieve.plans.specs import (
    COVERED_CALLS,
    CREDIT_SPREADS,
    REPORTS,
    SHORT_PUTS,
    ReportSpec,
)
from strikesieve.sources.inputs import Inputs

SINGLE_OPTION_REPORTS = (COVERED_CALLS, SHORT_PUTS)
# Within a report, typed ideas that match on these columns are listings of the same trade.
TRADE_KEY = ("symbol", "expiry", "strike")

_SINGLE_LEG_COLUMNS = {
    "price": "stock_price",
    "strike": "strike_price",
    "buy_strike": "string(NULL)",
}
# Each report's source expressions for the columns whose names differ between reports.
_COLUMN_MAPPINGS = {
    CREDIT_SPREADS: {
        "type": "type",
        "price": "price",
        "strike": "sell_strike",
        "buy_strike": "buy_strike",
    },
    COVERED_CALLS: {"type": "'Call'", **_SINGLE_LEG_COLUMNS},
    SHORT_PUTS: {"type": "'Put'", **_SINGLE_LEG_COLUMNS},
}
_PARSERS = {
    "type": option_type,
    "price": money,
    "strike": money,
    "buy_strike": money,
    "expiry": date_text,
    "premium": money,
    "iv_rank": percent,
    "earnings_date": earnings_date,
}


def load_raw_ideas(
    inputs: Inputs, reports: Sequence[ReportSpec] = REPORTS
) -> DataFrame:
    """Union the given reports under a common schema, leaving their values as unparsed strings."""

    def load_report(report: ReportSpec) -> DataFrame:
        value_exprs = (
            f"{_COLUMN_MAPPINGS[report].get(name, name)} AS {name}" for name in _PARSERS
        )
        source_df = inputs.table(report.source)
        return source_df.selectExpr(
            f"'{report.name}' AS report",
            "src_pos",
            "symbol",
            "captured_at",
            *value_exprs,
        )

    return reduce(DataFrame.unionByName, map(load_report, reports))


def parse_idea_columns(raw_df: DataFrame) -> DataFrame:
    """Parse the string columns from `load_raw_ideas`. An unparseable value becomes null without affecting the others."""
    return raw_df.withColumns({name: parser(name) for name, parser in _PARSERS.items()})


def typed_ideas(inputs: Inputs, reports: Sequence[ReportSpec] = REPORTS) -> DataFrame:
    return parse_idea_columns(load_raw_ideas(inputs, reports))


def load_dated_ideas(
    inputs: Inputs, reports: Sequence[ReportSpec] = REPORTS
) -> DataFrame:
    """Load typed ideas with `day` (the capture date) and `days_left` (days from capture to expiry)."""
    dated_df = typed_ideas(inputs, reports).withColumn("day", F.to_date("captured_at"))
    return dated_df.withColumn("days_left", F.datediff("expiry", "day").cast("bigint"))


def idea_rejection_reason() -> Column:
    """Return the reason a row from `load_raw_ideas` can't be published in its report, or null if it is valid."""

    def rejection_reason_for(report: ReportSpec) -> Column:
        return report.problem(
            lambda name: "price" if name == report.price_column else name
        )

    return F.coalesce(
        *(
            F.when(F.col("report") == report.name, rejection_reason_for(report))
            for report in REPORTS
        )
    )


def load_valid_ideas(inputs: Inputs) -> DataFrame:
    """Load the ideas that pass validation, with columns `report`, `src_pos`, `symbol`, `captured_at` and `price`."""
    valid_df = load_raw_ideas(inputs).filter(F.isnull(idea_rejection_reason()))
    return valid_df.select(
        "report", "src_pos", "symbol", "captured_at", money("price").alias("price")
    )
