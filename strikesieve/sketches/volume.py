"""Sketches of the volume source. Each task pre-aggregates its rows, so only small sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.analytics.volume import OPTION_KEY, option_sightings
from strikesieve.functions.numbers import is_finite_positive
from strikesieve.plans.universe import passes_limits
from strikesieve.settings import Screen
from strikesieve.sources.stored import StoredTable

# HyperLogLog with 2**14 registers: 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# The error of a frequent-item count is at most 3.5 / 2**13 (0.043%) of the total row count.
_MAX_TRACKED_SYMBOLS = 6000
# Per-task frequent-item sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 64


def _hll_sketch(key: Column | str) -> Column:
    return F.hll_sketch_agg(key, _HLL_LG_CONFIG_K).alias("sketch")


def estimate_distinct_options(volume_df: DataFrame) -> DataFrame:
    """Count observations and estimate distinct options per day, plus a grand total row with a null `day`."""
    observations_df = option_sightings(volume_df).select(
        F.to_date("seen_at").alias("day"), F.xxhash64(*OPTION_KEY).alias("key")
    )
    daily_df = observations_df.groupBy("day").agg(
        F.expr("count(*) AS n"), _hll_sketch("key")
    )
    # Ensure the grand total row is present even when the input is empty.
    zero_count_df = volume_df.sparkSession.sql("SELECT 0L AS n")
    return (
        daily_df.withColumn("day", F.expr("explode(array(day, NULL))"))
        .unionByName(zero_count_df, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.expr("sum(n) AS n_sightings"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch, true)) AS n_contracts"),
        )
    )


def estimate_daily_quantiles(
    volume_df: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate daily quantiles of the finite, positive volumes and prices."""
    measures_df = volume_df.selectExpr(
        "to_date(seen_at) AS day", "double(volume) AS volume", "price"
    )
    values_df = measures_df.unpivot(
        "day", ["volume", "price"], "measure", "value"
    ).filter(is_finite_positive("value"))
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    summary_df = values_df.groupBy("day", "measure").agg(
        F.expr("count(*) AS n_values"), estimates.alias("estimate")
    )
    labeled_df = summary_df.withColumn(
        "percent", F.lit(list(percentiles)).cast("array<bigint>")
    )
    exploded_df = labeled_df.selectExpr(
        "day", "measure", "n_values", "inline(arrays_zip(percent, estimate))"
    )
    return exploded_df.select("day", "measure", "percent", "n_values", "estimate")


def find_heavy_hitters(volume_df: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Return the symbols estimated to account for at least `min_share` of the observations, with the exact total."""
    symbols_df = volume_df.filter("symbol IS NOT NULL").selectExpr(
        "symbol", f"spark_partition_id() % {_MERGE_GROUPS} AS part"
    )
    partial_sketches_df = symbols_df.groupBy("part").agg(
        F.expr("count(*) AS n"),
        F.expr(f"approx_top_k_accumulate(symbol, {_MAX_TRACKED_SYMBOLS}) AS sketch"),
    )
    # Group by a constant to skip empty partitions, which have no sketch and would make the merge fail.
    merged_df = partial_sketches_df.groupBy(F.lit("all")).agg(
        F.expr("sum(n) AS n_total"),
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_SYMBOLS}) AS sketch"),
    )
    top_k = min(int(1 / min_share) + 1, _MAX_TRACKED_SYMBOLS)
    counts_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (symbol, n_rows)", "n_total"
    )
    return counts_df.filter(F.col("n_rows") >= min_share * F.col("n_total"))


def store_symbol_sketches(
    volume_df: DataFrame, screen: Screen, table: StoredTable
) -> None:
    """Store a daily HyperLogLog sketch of the symbols that pass the thresholds.

    New sketches are merged with any already stored for the same day, so late and duplicate rows are handled safely.
    """
    # Hash first so that an empty-string symbol is counted; the sketch would otherwise skip it.
    symbol_hash = F.when(
        F.isnotnull("symbol") & passes_limits(screen), F.xxhash64("symbol")
    )
    daily_df = volume_df.groupBy(F.to_date("seen_at").alias("day")).agg(
        _hll_sketch(symbol_hash)
    )
    table.merge(
        daily_df,
        lambda existing_df: existing_df.union(daily_df)
        .groupBy("day")
        .agg(F.hll_union_agg("sketch").alias("sketch")),
    )


def estimate_rolling_symbols(
    sketches_df: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct symbols over calendar-day windows ending on each stored day, using only the sketches."""
    exploded_df = sketches_df.withColumn(
        "span_days", F.explode(F.lit(list(window_days)))
    ).selectExpr("*", "explode(sequence(0, span_days - 1)) AS age")
    rolling_df = exploded_df.groupBy(
        F.expr("day + age AS day"), F.expr("bigint(span_days) AS span_days")
    ).agg(
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_symbols"),
        F.expr("min(age) = 0 AS is_stored_day"),
    )
    return rolling_df.filter("is_stored_day").drop("is_stored_day")
