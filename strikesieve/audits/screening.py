"""Diagnostics for the screen's filters. Counts are aggregated per symbol to avoid materializing the join fan-out."""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.operators.joins import skew_aware_join
from strikesieve.plans.ideas import idea_rejection_reason
from strikesieve.plans.universe import (
    Universe,
    count_listings,
    passes_limits,
    passes_price,
    passes_volume,
)

# Maps each screen stage to a SQL expression for a symbol's remaining row count after that stage.
_FUNNEL_STAGES = {
    "input": "n_seen",
    "liquid": "n_seen * n_listings",
    "has_ebitda": "if(ebitda IS NOT NULL, n_seen * n_listings, 0)",
    "profitable": "if(ebitda > 0, n_seen * n_listings, 0)",
    "price": "if(ebitda > 0, n_priced * n_listings, 0)",
    "volume": "if(ebitda > 0, n_passing * n_listings, 0)",
}


def build_symbol_profiles(universe: Universe) -> DataFrame:
    """Return volume row counts, listing count and EBITDA for each symbol in the volume table, including null."""
    volume_counts = universe.volume.groupBy("symbol").agg(
        F.expr("count(*) AS n_seen"),
        F.count_if(passes_price(universe.screen.min_price)).alias("n_priced"),
        F.count_if(passes_limits(universe.screen)).alias("n_passing"),
    )
    with_listings = volume_counts.join(
        count_listings(universe.liquidity), "symbol", "left"
    )
    return with_listings.join(
        universe.fundamentals.selectExpr("symbol", "nanvl(ebitda, NULL) AS ebitda"),
        "symbol",
        "left",
    )


def compute_screen_funnel(universe: Universe) -> DataFrame:
    """Count the rows and symbols remaining after each stage of the screen."""
    stage_exprs = (
        f"""struct({step}L AS step, '{stage}' AS stage, coalesce(sum({count_expr}), 0) AS n_rows,
                   count_if(symbol IS NOT NULL AND {count_expr} > 0) AS n_symbols)"""
        for step, (stage, count_expr) in enumerate(_FUNNEL_STAGES.items(), start=1)
    )
    return (
        build_symbol_profiles(universe)
        .selectExpr(f"array({', '.join(stage_exprs)}) AS stages")
        .selectExpr("inline(stages)")
    )


def get_rejection_reasons(raw_ideas: DataFrame, universe: Universe) -> DataFrame:
    """Return each idea's first failed check (or `published`) and its row count in the published table (`copies`)."""
    ideas = raw_ideas.select(
        "report", "src_pos", "symbol", idea_rejection_reason().alias("problem")
    )
    outcome = F.expr("""CASE WHEN problem IS NOT NULL THEN 'unreadable'
                WHEN symbol IS NULL THEN 'no_symbol'
                WHEN n_seen IS NULL THEN 'no_volume'
                WHEN n_listings IS NULL THEN 'not_liquid'
                WHEN ebitda IS NULL THEN 'no_ebitda'
                WHEN ebitda <= 0 THEN 'unprofitable'
                WHEN n_passing = 0 THEN 'below_limits'
                ELSE 'published' END""")
    classified = skew_aware_join(
        ideas, build_symbol_profiles(universe), ["symbol"], "left"
    ).withColumn("outcome", outcome)
    return classified.selectExpr(
        "report",
        "src_pos",
        "symbol",
        "outcome",
        "if(outcome = 'published', n_passing * n_listings, 0) AS copies",
    )


def compute_join_fanout(valid_ideas: DataFrame, universe: Universe) -> DataFrame:
    """Return each universe symbol's fan-out (volume rows x listings x ideas) and its share of all published rows."""
    symbol_counts = (
        universe.sizes()
        .join(_count_ideas_by_symbol(valid_ideas), "symbol", "left")
        .fillna(0, "n_ideas")
    )
    fanout = symbol_counts.selectExpr(
        "symbol",
        "n_sightings",
        "n_listings",
        "n_ideas",
        "copies * n_ideas AS n_published",
    )
    total = fanout.agg(F.sum("n_published")).scalar()
    return fanout.withColumn("share", F.try_divide("n_published", total))


def sweep_thresholds(
    ideas: DataFrame,
    universe: Universe,
    min_prices: Sequence[int],
    volume_thresholds: Sequence[int],
) -> DataFrame:
    """Compute the universe size and passing idea count for every threshold pair in one scan of the volume table.

    Each volume row is bucketed by the highest thresholds it passes, so each symbol has at most one count per pair.
    """
    price_bucket = _highest_passed_threshold(min_prices, passes_price).alias("price")
    volume_bucket = _highest_passed_threshold(volume_thresholds, passes_volume).alias(
        "volume"
    )
    bucket_counts = (
        universe.volume.groupBy("symbol", price_bucket, volume_bucket).count().dropna()
    )
    symbols = (
        bucket_counts.groupBy("symbol")
        .agg(F.expr("collect_list(struct(price, volume, count)) AS steps"))
        .join(universe.eligible(), "symbol")
        .join(_count_ideas_by_symbol(ideas), "symbol", "left")
    )

    threshold_pairs = ", ".join(
        f"({price}L, {volume}L)"
        for price, volume in product(min_prices, volume_thresholds)
    )
    grid_expr = f"inline(array({threshold_pairs})) AS (min_price, volume_above)"
    n_passing = "aggregate(steps, 0L, (n, s) -> n + if(s.price >= min_price AND s.volume >= volume_above, s.count, 0))"
    grid_counts = symbols.selectExpr("*", grid_expr).withColumn(
        "n_rows", F.expr(f"n_listings * {n_passing}")
    )
    zero_counts = ideas.sparkSession.sql(f"SELECT {grid_expr}, 0L AS n_rows")
    return (
        grid_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("min_price", "volume_above")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count_if(n_rows > 0) AS n_symbols"),
            F.expr("coalesce(sum(n_ideas) FILTER (WHERE n_rows > 0), 0) AS n_ideas"),
        )
    )


def _highest_passed_threshold(
    thresholds: Sequence[int], predicate: Callable[[int], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(predicate(threshold), threshold)
            for threshold in sorted(thresholds, reverse=True)
        )
    )


def _count_ideas_by_symbol(ideas: DataFrame) -> DataFrame:
    return ideas.groupBy("symbol").agg(F.expr("count(*) AS n_ideas"))
