"""Named query entry points for the streaming jobs.

Each reads its input tables as streams of landing files, processes all available input, and returns its result.
When rerun with the same `warehouse`, it resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from strikesieve.plans.fundamentals import load_fundamentals, project_fundamentals
from strikesieve.plans.universe import Universe
from strikesieve.settings import DEFAULT_SCREEN, Screen
from strikesieve.sources import schemas
from strikesieve.sources.inputs import Inputs
from strikesieve.sources.warehouse import Warehouse
from strikesieve.streaming.answers import CacheUpdater, ProfitabilityTracker
from strikesieve.streaming.documents import FileIngest, WatchListPublisher
from strikesieve.streaming.volume import (
    ActivitySessions,
    SightingDeduplicator,
    HourlyVolume,
    LiveUniverse,
    PutAlerts,
)


def stream_screen_universe(
    spark: SparkSession,
    data_dir: str,
    screen: Screen = DEFAULT_SCREEN,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain the universe, one row per symbol, from the stream of sightings."""
    inputs = Inputs(spark, data_dir)
    fundamentals_df = load_fundamentals(inputs, screen.as_of, ["ebitda"])
    job = LiveUniverse(
        Warehouse.at(spark, warehouse), inputs.liquidity, fundamentals_df, screen
    )
    return job.catch_up(inputs.stream(schemas.VOLUME))


def stream_publish_pages(
    spark: SparkSession,
    data_dir: str,
    screen: Screen = DEFAULT_SCREEN,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish each watch list, overwriting its rows whenever a newer valid capture arrives."""
    inputs = Inputs(spark, data_dir)
    job = WatchListPublisher(
        Warehouse.at(spark, warehouse), Universe.of(inputs, screen).sizes()
    )
    return job.catch_up(inputs.stream(schemas.PAGES))


def stream_file_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest the records of each CSV file exactly once and return the ingestion ledger."""
    return FileIngest(Warehouse.at(spark, warehouse)).catch_up(
        Inputs(spark, data_dir).stream(schemas.FILES)
    )


def stream_dedupe_volume(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Deduplicate the stream of sightings, since duplicates would multiply published ideas."""
    return SightingDeduplicator(Warehouse.at(spark, warehouse)).catch_up(
        Inputs(spark, data_dir).stream(schemas.VOLUME)
    )


def stream_volume_windows(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate each symbol's call and put sightings in hourly event-time windows."""
    return HourlyVolume(Warehouse.at(spark, warehouse)).catch_up(
        Inputs(spark, data_dir).stream(schemas.VOLUME)
    )


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Sessionize each symbol's sightings with a 30-minute inactivity gap."""
    return ActivitySessions(Warehouse.at(spark, warehouse)).catch_up(
        Inputs(spark, data_dir).stream(schemas.VOLUME)
    )


def stream_idea_alerts(
    spark: SparkSession,
    data_dir: str,
    screen: Screen = DEFAULT_SCREEN,
    warehouse: str | None = None,
) -> DataFrame:
    """Return alerts for heavy put trading within an hour after a short put was listed."""
    inputs = Inputs(spark, data_dir)
    job = PutAlerts(Warehouse.at(spark, warehouse), screen)
    return job.catch_up(
        inputs.stream(schemas.SHORT_PUTS), inputs.stream(schemas.VOLUME)
    )


def stream_profitability_flips(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the responses in which a symbol becomes profitable or unprofitable, and so enters or leaves the screen."""
    return ProfitabilityTracker(Warehouse.at(spark, warehouse)).catch_up(
        Inputs(spark, data_dir).stream(schemas.FEED)
    )
