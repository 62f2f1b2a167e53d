"""Day-over-day changes in the reports and the universe."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikesieve.operators.calendar import build_active_day_calendar
from strikesieve.operators.picking import last_per_key
from strikesieve.plans.universe import Universe

_SPREAD_KEY = ("symbol", "type", "strike", "buy_strike", "expiry")


def detect_daily_changes(spreads: DataFrame) -> DataFrame:
    """Return the spreads that were added, removed or repriced since the previous report day."""
    calendar = build_active_day_calendar(spreads, "captured_at")
    valid_spreads = spreads.select(
        "day", *_SPREAD_KEY, "captured_at", "src_pos", "premium"
    ).dropna(subset=_SPREAD_KEY)
    listings = last_per_key(
        valid_spreads, ["day", *_SPREAD_KEY], ["captured_at", "src_pos"]
    ).join(calendar, "day")
    # Emit each listing as the new state for its own day (except the first day) and as the old state for the next day.
    states = listings.selectExpr(
        *_SPREAD_KEY,
        "premium",
        "stack(2, true, if(day_no > 1, day, NULL), false, next_day) AS (is_new, day)"
    )
    changes = (
        states.filter("day IS NOT NULL")
        .groupBy("day", *_SPREAD_KEY)
        .agg(
            F.expr(
                "CASE WHEN count(*) = 2 THEN 'repriced' WHEN max(is_new) THEN 'added' ELSE 'removed' END AS change"
            ),
            F.expr("max(premium) FILTER (WHERE NOT is_new) AS old_premium"),
            F.expr("max(premium) FILTER (WHERE is_new) AS new_premium"),
        )
    )
    return changes.filter(
        "change != 'repriced' OR old_premium IS DISTINCT FROM new_premium"
    )


def compute_listing_streaks(ideas: DataFrame) -> DataFrame:
    """Return each streak of consecutive report days on which a symbol is listed in a report.

    Ideas are pre-aggregated, so each window partition has only one row per day.
    """
    valid_ideas = ideas.filter("symbol IS NOT NULL")
    daily_counts = valid_ideas.groupBy(
        "report", "symbol", F.to_date("captured_at").alias("day")
    ).count()
    numbered = daily_counts.join(
        build_active_day_calendar(ideas, "captured_at", ["report"]), ["report", "day"]
    )
    # Gaps and islands: the report's day number minus the symbol's row number is constant within a streak.
    streak_id = F.col("day_no") - F.row_number().over(
        Window.partitionBy("report", "symbol").orderBy("day")
    )
    streaks = numbered.withColumn("run", streak_id).groupBy("report", "symbol", "run")
    return streaks.agg(
        F.expr("min(day) AS first_day"),
        F.expr("max(day) AS last_day"),
        F.expr("count(*) AS n_days"),
        F.expr("sum(count) AS n_ideas"),
        F.expr("bool_or(next_day IS NULL) AS is_open"),
    ).drop("run")


def compute_universe_turnover(universe: Universe) -> DataFrame:
    """Count the symbols in each trading day's universe, and how many entered and left since the previous one."""
    calendar = build_active_day_calendar(universe.volume, "seen_at")
    members = universe.sizes(F.to_date("seen_at").alias("day")).join(calendar, "day")
    # Emit each member as a current member for its own day and as a previous member for the next day.
    memberships = members.selectExpr(
        "symbol", "stack(2, true, day, false, next_day) AS (is_now, day)"
    ).dropna(subset="day")
    states = memberships.groupBy("symbol", "day").agg(
        F.expr("max(is_now) AS is_in"), F.expr("max(NOT is_now) AS was_in")
    )
    return (
        states.unionByName(calendar.select("day"), allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.expr("count_if(is_in) AS n_symbols"),
            F.expr("count_if(is_in AND NOT was_in) AS n_entered"),
            F.expr("count_if(was_in AND NOT is_in) AS n_left"),
        )
    )
