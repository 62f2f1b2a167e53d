"""Individual screening steps exposed as named queries, for inspecting each step's output on a full input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikesieve.functions import times
from strikesieve.functions.text import ColumnParser, is_unreadable, money, percent
from strikesieve.operators import columns, grids, numbering
from strikesieve.operators.joins import skew_aware_join, upsert_rows
from strikesieve.plans import fundamentals, reports, universe
from strikesieve.plans.ideas import load_raw_ideas
from strikesieve.plans.pages import extract_tables
from strikesieve.plans.specs import COVERED_CALLS, CREDIT_SPREADS
from strikesieve.settings import DEFAULT_SCREEN, Screen
from strikesieve.sources.feed import filter_responses_by_day
from strikesieve.sources.inputs import Inputs


def fundamentals_feed_scan(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Return the provider responses on the run date for candidate symbols that are cache misses."""
    inputs = Inputs(spark, data_dir)
    symbols_df = fundamentals.get_candidate_symbols(inputs.volume, inputs.liquidity)
    cache_misses_df = fundamentals.find_cache_misses(
        symbols_df, inputs.cache, screen.as_of
    )
    return universe.join_on_symbol(
        filter_responses_by_day(inputs.feed, screen.day), cache_misses_df
    )


def filter_fresh(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Return the cache rows that are still fresh at the time of the run."""
    return fundamentals.project_fundamentals(
        fundamentals.filter_fresh_rows(Inputs(spark, data_dir).cache, screen.as_of)
    )


def freshness_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cache freshness cutoff and oldest fresh date as of each page's capture time."""
    as_of = F.col("captured_at")
    return Inputs(spark, data_dir).pages.select(
        "page_id",
        as_of.alias("as_of"),
        times.freshness_cutoff(as_of).alias("cutoff"),
        times.oldest_fresh_date(as_of).alias("oldest_fresh_date"),
    )


def one_row_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cache row for each symbol, regardless of freshness."""
    return fundamentals.project_fundamentals(
        fundamentals.get_latest_cache_rows(Inputs(spark, data_dir).cache)
    )


def project_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all cache rows to the schema shared by cached and fetched fundamentals."""
    return fundamentals.project_fundamentals(Inputs(spark, data_dir).cache)


def stamp_fetch_date(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Return the rows a refresh would write to the cache, with the run date as their fetch date."""
    inputs = Inputs(spark, data_dir)
    symbols_df = fundamentals.get_candidate_symbols(inputs.volume, inputs.liquidity)
    fetched_df = fundamentals.resolve_symbols(
        symbols_df, inputs.cache, inputs.feed, screen.as_of
    ).filter("source = 'feed'")
    return fundamentals.stamp_fetch_date(fetched_df.drop("source"), screen.as_of)


def cache_upsert(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Dry-run the refresh and return the cache as it would be after the upsert, without IDs."""
    fetched_df = stamp_fetch_date(spark, data_dir, screen)
    cache_df = fundamentals.project_fundamentals(
        Inputs(spark, data_dir).cache, fetched_df.columns
    )
    return upsert_rows(cache_df, fetched_df, ["symbol"])


def project_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the symbol join key from the liquidity table, keeping duplicates."""
    return universe.select_join_keys(Inputs(spark, data_dir).liquidity)


def join_liquid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join volume observations to the liquidity table on symbol, producing one row per matching listing."""
    inputs = Inputs(spark, data_dir)
    return universe.join_on_symbol(inputs.volume, inputs.liquidity)


def enrich_ebitda(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Enrich the observations of liquid symbols with EBITDA, which is null where unknown."""
    inputs = Inputs(spark, data_dir)
    ebitda_df = fundamentals.coalesce_fundamentals(
        inputs.cache, inputs.feed, screen.as_of, ["ebitda"]
    )
    listings_df = skew_aware_join(
        universe.select_join_keys(inputs.liquidity), ebitda_df, ["symbol"], "left"
    )
    return universe.join_on_symbol(inputs.volume, listings_df, "ebitda")


def filter_profitable(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Return the observations of liquid symbols with a positive EBITDA."""
    return enrich_ebitda(spark, data_dir, screen).filter(universe.is_profitable())


def filter_price_volume(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Return the observations that pass the price and volume thresholds."""
    return Inputs(spark, data_dir).volume.filter(universe.passes_limits(screen))


def join_universe(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Join raw credit spreads to the universe on symbol, producing one row per matching universe row."""
    inputs = Inputs(spark, data_dir)
    symbol_counts_df = (
        universe.Universe.of(inputs, screen).sizes().select("symbol", "copies")
    )
    repeated_df = numbering.repeat_rows(
        skew_aware_join(inputs.credit_spreads, symbol_counts_df, ["symbol"]), "copies"
    )
    return repeated_df.select(*inputs.credit_spreads.columns)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs 1..N to all observations in source order."""
    return numbering.assign_ids(
        Inputs(spark, data_dir).volume.select("src_pos", "symbol"), ["src_pos"]
    )


def drop_last_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all but the last row of each page's table, with cell values concatenated using ` | `."""
    records_df = grids.explode_records(
        extract_tables(Inputs(spark, data_dir).pages), ["page_id", "headers"]
    )
    values_sql = "transform(headers, (header, at) -> get(record, at))"
    return records_df.selectExpr(
        "page_id", "row_no", f"array_join({values_sql}, ' | ', '') AS cells"
    )


def truncate_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw covered calls with string columns truncated to 255 characters."""
    return columns.truncate_strings(Inputs(spark, data_dir).covered_calls)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw credit spread columns to their published names."""
    return columns.rename_columns(
        Inputs(spark, data_dir).credit_spreads, CREDIT_SPREADS.renames
    )


def add_publish_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the constant columns of a published trade idea to the raw covered calls."""
    return reports.set_constants(
        Inputs(spark, data_dir).covered_calls, COVERED_CALLS.constants
    )


def _parse_idea_column(inputs: Inputs, name: str, parser: ColumnParser) -> DataFrame:
    return load_raw_ideas(inputs).select(
        "report",
        "src_pos",
        F.col(name).alias("raw_value"),
        parser(name).alias("value"),
        is_unreadable(name, parser).alias("is_unreadable"),
    )


def clean_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade idea's implied volatility rank as a raw string and a parsed number."""
    return _parse_idea_column(Inputs(spark, data_dir), "iv_rank", percent)


def clean_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade idea's stock price as a raw string and a parsed number."""
    return _parse_idea_column(Inputs(spark, data_dir), "price", money)


def expiry_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade idea's expiry as a raw string and a start-of-day timestamp in UTC."""
    return _parse_idea_column(Inputs(spark, data_dir), "expiry", times.expiry_to_utc)
