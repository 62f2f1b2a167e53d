"""Change history and industry peer rankings for company fundamentals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.operators.execution import materialize
from strikesieve.operators.joins import skew_aware_join
from strikesieve.operators.picking import last_per_key
from strikesieve.operators.ranking import compute_group_medians, compute_value_ranks
from strikesieve.operators.running import (
    MINUTE_TIERS,
    time_position_tiers,
    with_running_aggregates,
    with_previous_row,
)
from strikesieve.sources.feed import RESPONSE_ORDER, get_valid_responses


def rank_industry_peers(fundamentals: DataFrame) -> DataFrame:
    """Rank profitable companies by EV/EBITDA within their industry, cheapest first, and add the industry median."""
    multiple_col = "enterprisetoebitda"
    profitable = fundamentals.filter(
        f"industry IS NOT NULL AND ebitda > 0 AND {multiple_col} > 0"
    )
    companies = materialize(profitable.select("symbol", "industry", multiple_col))
    ranked = skew_aware_join(
        companies,
        compute_value_ranks(companies, ["industry"], multiple_col),
        ["industry", multiple_col],
    )
    return skew_aware_join(
        ranked,
        compute_group_medians(companies, ["industry"], multiple_col),
        ["industry"],
    ).selectExpr(
        "symbol",
        "industry",
        multiple_col,
        "n_values AS n_peers",
        "n_below + 1 AS cheap_rank",
        "median AS peer_median",
    )


def build_fundamentals_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one validity period per change in a symbol's EBITDA or industry."""
    window_kwargs = {
        "group_by": ["symbol"],
        "order_by": ["answered_at"],
        "tiers": MINUTE_TIERS,
    }
    responses = last_per_key(
        get_valid_responses(feed, ["ebitda", "industry"]),
        ["symbol", "answered_at"],
        ["answer_id"],
    )
    flagged = with_previous_row(
        materialize(responses), ["ebitda", "industry"], **window_kwargs
    ).selectExpr(
        "symbol",
        "answered_at",
        "ebitda",
        "industry",
        "bigint(previous IS NULL OR NOT (ebitda <=> previous.ebitda AND industry <=> previous.industry)) AS starts",
    )
    numbered = with_running_aggregates(
        materialize(flagged), {"started": (F.sum, "starts")}, **window_kwargs
    )
    # A response that starts a new version also closes the previous version.
    events = numbered.selectExpr(
        "*", "explode(sequence(0, starts)) AS closes"
    ).selectExpr(
        "symbol",
        "coalesce(started, 0) + starts - closes AS version",
        "if(closes = 0, struct(answered_at, ebitda, industry), NULL) AS answer",
        "if(closes = 1, answered_at, NULL) AS closed_at",
    )
    versions = events.groupBy("symbol", "version").agg(
        F.expr("min(answer) AS opening"),
        F.expr("max(closed_at) AS valid_to"),
        F.expr("count(answer) AS n_answers"),
    )
    return versions.filter("version > 0").selectExpr(
        "symbol",
        "version",
        "opening.ebitda",
        "opening.industry",
        "opening.answered_at AS valid_from",
        "valid_to",
        "n_answers",
    )


def get_ebitda_readings(feed: DataFrame) -> DataFrame:
    """Return the distinct valid responses with a non-null EBITDA."""
    return get_valid_responses(feed, ["ebitda"]).dropna(subset="ebitda").distinct()


def detect_profitability_changes(readings: DataFrame) -> DataFrame:
    """Return the readings at which a symbol switches between profitable and unprofitable."""
    tiers = time_position_tiers("answer_id")
    with_previous = with_previous_row(
        readings, ["ebitda"], group_by=["symbol"], order_by=RESPONSE_ORDER, tiers=tiers
    )
    return with_previous.filter("(ebitda > 0) != (previous.ebitda > 0)").selectExpr(
        "answer_id",
        "symbol",
        "answered_at",
        "previous.ebitda AS old_ebitda",
        "ebitda AS new_ebitda",
        "ebitda > 0 AS profitable",
    )
