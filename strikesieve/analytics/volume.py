"""Analyses of unusual option volume observations by symbol, strike and industry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikesieve.functions.numbers import is_finite, is_finite_positive
from strikesieve.functions.text import date_text, option_type
from strikesieve.operators.calendar import build_active_day_calendar
from strikesieve.operators.columns import with_column_no_pushdown
from strikesieve.operators.execution import materialize
from strikesieve.operators.joins import skew_aware_join
from strikesieve.operators.picking import last_per_key
from strikesieve.operators.scratch import ScratchSpace
from strikesieve.plans.universe import Universe

# The columns that identify an option.
OPTION_KEY = ("symbol", "expiry", "strike_price", "type")


def option_sightings(volume: DataFrame) -> DataFrame:
    """Return the observations with a complete option key, with `expiry` parsed as a date and `type` normalized."""
    valid_observations = volume.filter(
        F.isnotnull("symbol") & is_finite("strike_price")
    )
    contract_terms = F.struct(
        date_text("expiry").alias("expiry"), option_type("type").alias("type")
    )
    parsed = with_column_no_pushdown(
        valid_observations, "_terms", contract_terms
    ).selectExpr("* EXCEPT (expiry, type, _terms)", "_terms.*")
    return parsed.dropna(subset=["expiry", "type"])


def compute_daily_put_call_volume(volume: DataFrame) -> DataFrame:
    """Sum daily put and call volume per symbol. Volume is cumulative, so each option's latest observation is used."""
    observations = option_sightings(volume.filter("volume > 0")).selectExpr(
        *OPTION_KEY, "to_date(seen_at) AS day", "seen_at", "src_pos", "volume"
    )
    latest_observations = last_per_key(
        observations, [*OPTION_KEY, "day"], ["seen_at", "src_pos"]
    )
    totals = latest_observations.groupBy("symbol", "day").agg(
        F.expr("count(*) AS n_contracts"),
        F.expr("sum(if(type = 'Call', volume, 0)) AS call_volume"),
        F.expr("sum(if(type = 'Put', volume, 0)) AS put_volume"),
    )
    return totals.withColumn(
        "put_call_ratio", F.try_divide("put_volume", "call_volume")
    )


def detect_volume_spikes(
    volume: DataFrame,
    trailing_days: int = 20,
    min_active_days: int = 3,
    min_ratio: int = 3,
) -> DataFrame:
    """Return the days on which a symbol's volume is at least `min_ratio` times its mean over the preceding trading days.

    Observations are pre-aggregated, so each window partition has only one row per day.
    """
    daily = compute_daily_put_call_volume(volume).selectExpr(
        "symbol", "day", "call_volume + put_volume AS day_volume"
    )
    trailing_window = (
        Window.partitionBy("symbol").orderBy("day_no").rangeBetween(-trailing_days, -1)
    )
    decimal_volume = F.col("day_volume").cast("decimal(20,0)")
    trailing_stats = daily.join(
        build_active_day_calendar(volume, "seen_at"), "day"
    ).withColumns(
        {
            "active_days": F.count("*").over(trailing_window),
            "total": F.sum(decimal_volume).over(trailing_window),
        }
    )
    n_days = F.col("active_days")
    spikes = trailing_stats.filter(
        (n_days >= min_active_days)
        & (decimal_volume * n_days >= min_ratio * F.col("total"))
    )
    baseline_sql = "(double(total) / active_days)"
    return spikes.selectExpr(
        "symbol",
        "day",
        "day_volume",
        "active_days",
        f"{baseline_sql} AS baseline",
        f"day_volume / {baseline_sql} AS ratio",
    )


def _strike_bucket_sql(strike_col: str) -> str:
    """Return SQL that maps strikes to ordered buckets about 4% wide. Strikes are clamped to [-1e9, 1e9]."""
    return f"floor(asinh(least(greatest({strike_col}, -1e9), 1e9)) * 24)"


def compute_activity_between_strikes(
    spreads: DataFrame, volume: DataFrame
) -> DataFrame:
    """Aggregate the observations that match each spread's symbol, expiry and type and lie between its two strikes.

    This is a bucketed range join. Observations are aggregated per strike and spreads deduplicated to distinct ranges,
    so each range is joined only to the strikes in the buckets it covers rather than the whole option chain.
    """
    chain_key = ["symbol", "expiry", "type"]
    observations = option_sightings(volume)
    strikes = observations.groupBy(*OPTION_KEY).agg(
        F.expr("count(*) AS n"), F.expr("max(volume) AS volume")
    )
    spread_key = [*chain_key, "strike", "buy_strike"]
    ranges = spreads.select(*spread_key).dropna().distinct()
    bucketed_ranges = ranges.withColumn(
        "band",
        F.expr(
            f"explode(sequence({_strike_bucket_sql('strike')}, {_strike_bucket_sql('buy_strike')}))"
        ),
    )
    activity = (
        skew_aware_join(
            strikes.withColumn("band", F.expr(_strike_bucket_sql("strike_price"))),
            bucketed_ranges,
            [*chain_key, "band"],
        )
        .filter(
            "strike_price BETWEEN least(strike, buy_strike) AND greatest(strike, buy_strike)"
        )
        .groupBy(*spread_key)
        .agg(
            F.expr("sum(n) AS n_sightings"),
            F.expr("count(*) AS n_strikes"),
            F.expr("max(volume) AS max_volume"),
        )
    )
    joined = skew_aware_join(spreads, activity, spread_key, "left").fillna(
        0, ["n_sightings", "n_strikes"]
    )
    return joined.select("src_pos", "symbol", "n_sightings", "n_strikes", "max_volume")


def compute_industry_rollup(universe: Universe) -> DataFrame:
    """Roll up the universe's observations by industry and side (`level` 0), by industry (1) and overall (2)."""
    side = F.coalesce(option_type("type"), F.lit("Other"))
    observations = universe.passing_sightings()
    type_totals = observations.groupBy("symbol", "type").agg(
        F.expr("count(*) AS n"),
        F.expr("sum(volume) AS volume"),
        F.expr("sum(price * volume) AS turnover"),
    )
    eligible_totals = skew_aware_join(
        type_totals, universe.eligible(), ["symbol"]
    ).withColumn("side", side)
    # A rollup of empty input has no grand total, so add a placeholder row and filter out its groups afterwards.
    padded = eligible_totals.unionByName(
        eligible_totals.sparkSession.sql("SELECT 0L AS n, 0L AS volume"),
        allowMissingColumns=True,
    )
    totals = padded.rollup("industry", "side").agg(
        F.expr("bigint(grouping(industry) + grouping(side)) AS level"),
        F.expr("sum(n) AS n_sightings"),
        F.expr("count(DISTINCT symbol) AS n_symbols"),
        F.expr("sum(volume) AS total_volume"),
        F.expr("try_divide(sum(turnover), sum(volume)) AS mean_price"),
    )
    return totals.filter("level = 2 OR n_sightings > 0").selectExpr(
        "level", "* EXCEPT (level)"
    )


def clip_price_outliers(volume: DataFrame, n_sigma: float = 3.5) -> DataFrame:
    """Return the observations rejected by sigma clipping each symbol's log prices until convergence.

    The input is scanned twice regardless of the iteration count. It is aggregated to distinct prices, each iteration
    tightens the bounds of the symbols that had outliers in the previous one, and the bounds are joined back to it.
    """
    valid_observations = volume.filter(
        F.isnotnull("symbol") & is_finite_positive("price")
    )
    observations = valid_observations.selectExpr(
        "src_pos", "symbol", "price", "ln(price) AS level"
    )
    with ScratchSpace(volume.sparkSession) as scratch:
        log_price_counts = scratch.table(
            observations.groupBy("symbol", "level").count()
        )
        empty_bounds_sql = (
            "cast(array() AS array<struct<low: double, high: double>>) AS limits"
        )
        active_symbols = log_price_counts.groupBy("symbol").agg(
            F.expr("sum(count * level) / sum(count) AS centre"),
            F.expr(empty_bounds_sql),
        )
        bounds_history = active_symbols.limit(0)
        while not (
            active_symbols := scratch.table(
                _tighten_clipping_bounds(log_price_counts, active_symbols, n_sigma)
            )
        ).isEmpty():
            bounds_history = bounds_history.union(active_symbols)
        final_bounds = materialize(
            bounds_history.groupBy("symbol").agg(
                F.expr("max_by(limits, size(limits)) AS limits")
            )
        )
    round_no_sql = "array_position(transform(limits, pass -> level NOT BETWEEN pass.low AND pass.high), true) AS round_no"
    return (
        skew_aware_join(observations, final_bounds, ["symbol"])
        .selectExpr("src_pos", "symbol", "price", round_no_sql)
        .filter("round_no > 0")
    )


def _tighten_clipping_bounds(
    log_price_counts: DataFrame, active_symbols: DataFrame, n_sigma: float
) -> DataFrame:
    """Run one clipping iteration and return the symbols that still have outliers, with the new bounds appended.

    Moments are computed about the previous iteration's `centre` for numerical stability.
    """
    within_bounds_sql = "forall(limits, pass -> level BETWEEN pass.low AND pass.high)"
    inliers = skew_aware_join(log_price_counts, active_symbols, ["symbol"]).filter(
        within_bounds_sql
    )
    moments = inliers.groupBy("symbol", "centre", "limits").agg(
        F.expr("sum(count * (level - centre)) / sum(count) AS shift"),
        F.expr("sum(count * pow(level - centre, 2)) / sum(count) AS square"),
        F.expr("min(level) AS least"),
        F.expr("max(level) AS most"),
    )
    max_deviation_sql = f"{n_sigma}D * sqrt(greatest(square - shift * shift, 0))"
    bounds = moments.selectExpr(
        "*",
        f"centre + shift - {max_deviation_sql} AS low",
        f"centre + shift + {max_deviation_sql} AS high",
    )
    unconverged = bounds.filter(
        "least < most AND low < high AND (least < low OR most > high)"
    )
    return unconverged.selectExpr(
        "symbol",
        "centre + shift AS centre",
        "array_append(limits, struct(low, high)) AS limits",
    )
