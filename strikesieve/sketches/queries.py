"""Sketch-based estimates exposed as named queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from strikesieve.plans.ideas import load_raw_ideas
from strikesieve.plans.universe import Universe
from strikesieve.settings import DEFAULT_SCREEN, Screen
from strikesieve.sketches import membership, volume
from strikesieve.sources.inputs import Inputs
from strikesieve.sources.warehouse import Warehouse


def approx_distinct_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct options with unusual volume, per day and overall, to within a few percent."""
    return volume.estimate_distinct_options(Inputs(spark, data_dir).volume)


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of option volume and stock price, for calibrating the screen's thresholds."""
    return volume.estimate_daily_quantiles(Inputs(spark, data_dir).volume)


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent symbols in the volume source, with estimated row counts."""
    return volume.find_heavy_hitters(Inputs(spark, data_dir).volume)


def approx_rolling_symbols(
    spark: SparkSession,
    data_dir: str,
    screen: Screen = DEFAULT_SCREEN,
    warehouse: str | None = None,
) -> DataFrame:
    """Update the stored daily sketches and estimate rolling distinct counts of symbols that pass the thresholds."""
    sketch_table = Warehouse.at(spark, warehouse).table("daily_symbol_sketches")
    volume.store_symbol_sketches(Inputs(spark, data_dir).volume, screen, sketch_table)
    return volume.estimate_rolling_symbols(sketch_table.read())


def approx_universe_prefilter(
    spark: SparkSession,
    data_dir: str,
    screen: Screen = DEFAULT_SCREEN,
    warehouse: str | None = None,
) -> DataFrame:
    """Store a Bloom filter of the universe's symbols and probe it for each trade idea, with no false negatives."""
    inputs = Inputs(spark, data_dir)
    bloom_table = Warehouse.at(spark, warehouse).table("universe_filter")
    bloom_table.replace(
        membership.build_bloom_filter(Universe.of(inputs, screen).sizes())
    )
    return membership.probe_bloom_filter(
        load_raw_ideas(inputs).select("report", "src_pos", "symbol"), bloom_table.read()
    )
