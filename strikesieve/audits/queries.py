"""Named audit queries over a directory of input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from strikesieve.audits import documents, ideas, provider, screening, volume
from strikesieve.plans.ideas import load_raw_ideas, load_valid_ideas
from strikesieve.plans.specs import REPORTS
from strikesieve.plans.universe import Universe
from strikesieve.settings import DEFAULT_SCREEN, Screen
from strikesieve.sources.inputs import Inputs
from strikesieve.sources.schemas import VOLUME

SWEEP_MIN_PRICES = (5, 10, 15, 25, 50, 100)
SWEEP_VOLUME_THRESHOLDS = (500, 1000, 2500, 10000, 50000)
SWEEP_CACHE_TTL_DAYS = (1, 3, 7, 14, 30)


def screen_funnel(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Count the volume rows and symbols remaining after each stage of the screen."""
    return screening.compute_screen_funnel(Universe.of(Inputs(spark, data_dir), screen))


def idea_rejection_reasons(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Label each idea as published or with its rejection reason."""
    inputs = Inputs(spark, data_dir)
    return screening.get_rejection_reasons(
        load_raw_ideas(inputs), Universe.of(inputs, screen)
    )


def fanout_audit(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Measure each symbol's join fan-out in the published tables from multiple volume and liquidity rows."""
    inputs = Inputs(spark, data_dir)
    return screening.compute_join_fanout(
        load_valid_ideas(inputs), Universe.of(inputs, screen)
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Compute the universe size and passing idea count over a grid of price and volume thresholds."""
    inputs = Inputs(spark, data_dir)
    return screening.sweep_thresholds(
        load_raw_ideas(inputs),
        Universe.of(inputs, screen),
        SWEEP_MIN_PRICES,
        SWEEP_VOLUME_THRESHOLDS,
    )


def report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every unparseable value in the three raw reports, and whether it blocks publishing."""
    inputs = Inputs(spark, data_dir)
    return reduce(
        DataFrame.union,
        (
            ideas.find_unparseable_values(inputs.table(report.source), report)
            for report in REPORTS
        ),
    )


def spread_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credit spreads with inconsistent strikes, width, premium, ratio or direction."""
    return ideas.find_spread_rule_violations(Inputs(spark, data_dir).credit_spreads)


def symbol_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols missing from the liquidity list, and matches that differ only in case, padding or punctuation."""
    inputs = Inputs(spark, data_dir)
    sources = [VOLUME, *(report.source for report in REPORTS)]
    return ideas.find_unlisted_symbols(
        {source.name: inputs.table(source) for source in sources}, inputs.liquidity
    )


def liquidity_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the liquidity list to one typed row per symbol, reporting duplicates and conflicts."""
    return ideas.summarize_liquidity(Inputs(spark, data_dir).liquidity)


def volume_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid values and duplicates in each day's volume rows."""
    return volume.compute_daily_quality(Inputs(spark, data_dir).volume)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each day's volume rows arrive, to tune batch delays and streaming watermarks."""
    return volume.compute_daily_lateness(Inputs(spark, data_dir).volume)


def cache_feed_drift(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Compare cached EBITDA with the latest provider responses, flagging drift that changes the screening result."""
    inputs = Inputs(spark, data_dir)
    return provider.detect_cache_drift(inputs.cache, inputs.feed, screen.day)


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level keys and JSON types in provider responses, to detect schema drift."""
    return provider.profile_payload_keys(Inputs(spark, data_dir).feed)


def provider_reliability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily provider failures and the symbols left without fundamentals as a result."""
    return provider.compute_daily_reliability(Inputs(spark, data_dir).feed)


def cache_lifetime_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often EBITDA of a given age is stale or changes the screening result, to tune the cache TTL."""
    return provider.compute_staleness_by_age(
        Inputs(spark, data_dir).feed, SWEEP_CACHE_TTL_DAYS
    )


def watch_list_health(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Report capture health per watch list, to find published tables left stale by repeated failures."""
    return documents.compute_watch_list_health(
        Inputs(spark, data_dir).pages, screen.day
    )


def page_capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each captured page's validation status, and whether dropping its last row discarded an idea."""
    return documents.audit_page_captures(Inputs(spark, data_dir).pages)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all its values, to detect schema drift between runs."""
    return documents.infer_column_types(Inputs(spark, data_dir).files)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw CSV header to its published column name and count name collisions."""
    return documents.audit_header_names(Inputs(spark, data_dir).files)
