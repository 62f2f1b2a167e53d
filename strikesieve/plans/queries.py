"""Screening jobs exposed as named queries over a directory of input tables.

Queries that write output take a `warehouse` root path, which defaults to a new, empty warehouse in the cluster's
shared directory. They return their output as read back from storage.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from strikesieve.operators import grids
from strikesieve.operators.columns import truncate_strings
from strikesieve.operators.execution import materialize, run_concurrently
from strikesieve.operators.numbering import assign_ids
from strikesieve.plans import (
    fundamentals,
    ideas,
    pages,
    reports,
    run_files,
    run_reports,
    snapshots,
)
from strikesieve.plans.backfill import backfill
from strikesieve.plans.expiries import infer_timestamps
from strikesieve.plans.incremental import TradeBook, VolumeArchive, split_into_batches
from strikesieve.plans.specs import (
    GENERIC_CLEANING,
    COVERED_CALLS,
    CREDIT_SPREADS,
    SHORT_PUTS,
    ReportSpec,
)
from strikesieve.plans.universe import Universe
from strikesieve.settings import DEFAULT_SCREEN, Screen
from strikesieve.sources.feed import FIELDS, parse_responses
from strikesieve.sources.inputs import Inputs
from strikesieve.sources.warehouse import Warehouse


def _publish_from_table(
    report: ReportSpec, inputs: Inputs, screen: Screen, warehouse: str | None
) -> DataFrame:
    store = Warehouse.at(inputs.spark, warehouse)
    target = store.published(report.target)
    symbol_counts = Universe.of(inputs, screen).sizes()
    spec = report.with_any_date_spelling(screen.any_date_spelling)
    reports.publish_report(
        inputs.table(report.source),
        spec,
        symbol_counts,
        target,
        store.quarantine(report.name),
    )
    return target.read()


def credit_spread_report(
    spark: SparkSession,
    data_dir: str,
    screen: Screen = DEFAULT_SCREEN,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish the credit spreads on liquid, profitable stocks with unusual option volume."""
    return _publish_from_table(
        CREDIT_SPREADS, Inputs(spark, data_dir), screen, warehouse
    )


def covered_call_report(
    spark: SparkSession,
    data_dir: str,
    screen: Screen = DEFAULT_SCREEN,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish the covered calls on liquid, profitable stocks with unusual option volume."""
    return _publish_from_table(
        COVERED_CALLS, Inputs(spark, data_dir), screen, warehouse
    )


def short_put_report(
    spark: SparkSession,
    data_dir: str,
    screen: Screen = DEFAULT_SCREEN,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish the short puts on liquid, profitable stocks with unusual option volume."""
    return _publish_from_table(SHORT_PUTS, Inputs(spark, data_dir), screen, warehouse)


def generic_report(
    spark: SparkSession,
    data_dir: str,
    screen: Screen = DEFAULT_SCREEN,
    warehouse: str | None = None,
) -> DataFrame:
    """Build the credit spread report with the generic spec, which needs only symbol and expiry. Prices stay strings."""
    inputs = Inputs(spark, data_dir)
    spec = GENERIC_CLEANING.with_any_date_spelling(screen.any_date_spelling)
    quarantine = Warehouse.at(spark, warehouse).quarantine("generic_report")
    raw_df = inputs.credit_spreads
    report_df, _ = run_concurrently(
        spark,
        lambda: reports.build_report(raw_df, spec, Universe.of(inputs, screen).sizes()),
        lambda: quarantine.replace(reports.get_invalid_rows(raw_df, spec)),
    )
    return report_df


def screen_universe(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Return volume observations on liquid, profitable stocks that meet both thresholds, once per liquidity listing."""
    return Universe.of(Inputs(spark, data_dir), screen).rows().drop("seen_at")


def screened_ideas_once(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Return each valid trade idea in the universe exactly once, with sequential IDs per report."""
    inputs = Inputs(spark, data_dir)
    screened_df = materialize(
        Universe.of(inputs, screen).keep_members(ideas.load_valid_ideas(inputs))
    )
    return assign_ids(screened_df, ["src_pos"], ["report"]).select(
        "report", "id", "src_pos", "symbol", "price"
    )


def typed_ideas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three reports as one typed table of trade ideas."""
    return ideas.typed_ideas(Inputs(spark, data_dir))


def free_form_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each idea's expiry as a UTC timestamp by inferring its format, and report how it was parsed."""
    expiries = ideas.load_raw_ideas(Inputs(spark, data_dir)).select(
        "report", "src_pos", "expiry"
    )
    return infer_timestamps(expiries, "expiry", source="report").withColumnRenamed(
        "instant", "expiry_utc"
    )


def extract_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each provider response into eight typed fields, distinguishing failures from empty responses."""
    return (
        parse_responses(Inputs(spark, data_dir).feed)
        .select("answer_id", "symbol", "answered", *FIELDS)
        .distinct()
    )


def resolve_fundamentals(
    spark: SparkSession, data_dir: str, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Look up each candidate symbol's fundamentals from a fresh cache entry, else the provider response, if any."""
    inputs = Inputs(spark, data_dir)
    symbols = fundamentals.get_candidate_symbols(inputs.volume, inputs.liquidity)
    return fundamentals.lookup_fundamentals(
        symbols, fundamentals.load_fundamentals(inputs, screen.as_of)
    )


def backfill_daily_reports(
    spark: SparkSession,
    data_dir: str,
    screen: Screen = DEFAULT_SCREEN,
    warehouse: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Backfill the reports for each past day from that day's ideas and volume."""
    return backfill(
        Inputs(spark, data_dir), Warehouse.at(spark, warehouse), screen, rebuild=rebuild
    ).read()


def merge_published_ideas(
    spark: SparkSession,
    data_dir: str,
    screen: Screen = DEFAULT_SCREEN,
    warehouse: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Incrementally merge the screened short puts into a persistent table with one row per trade."""
    inputs = Inputs(spark, data_dir)
    trade_book = TradeBook(Warehouse.at(spark, warehouse))
    universe_symbols = materialize(Universe.of(inputs, screen).sizes().select("symbol"))
    for batch_df in split_into_batches(inputs.short_puts, batches):
        trade_book.merge(batch_df, universe_symbols)
    return trade_book.read(screen)


def archive_volume_by_day(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally load volume observations into the archive and return a daily summary covering every row."""
    archive = VolumeArchive(Warehouse.at(spark, warehouse))
    for batch_df in split_into_batches(Inputs(spark, data_dir).volume, batches):
        archive.load(batch_df)
    return archive.summary()


def html_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each captured page's report table as ordered, named cells, excluding the last row."""
    return grids.explode_cells(
        pages.extract_tables(Inputs(spark, data_dir).pages), ["page_id"]
    )


def csv_scan(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Parse each CSV file into ordered, named cells. Unreadable files are quarantined with a reason."""
    parsed_files = materialize(
        grids.parse_csv_grids(Inputs(spark, data_dir).files).drop("content")
    )
    Warehouse.at(spark, warehouse).quarantine("run_files").replace(
        run_files.get_unreadable_files(parsed_files)
    )
    return grids.explode_cells(parsed_files, ["file_id"])


def csv_scan_fallback(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Read each run's raw credit spreads from its snapshot, or from its page if the snapshot is missing or unreadable."""
    inputs = Inputs(spark, data_dir)
    results = run_files.read_snapshots_or_pages(
        inputs.files, inputs.pages, CREDIT_SPREADS
    )
    Warehouse.at(spark, warehouse).quarantine("runs_without_snapshot").replace(
        results.troubles
    )
    return results.rows


def universe_from_files(
    spark: SparkSession,
    data_dir: str,
    screen: Screen = DEFAULT_SCREEN,
    warehouse: str | None = None,
) -> DataFrame:
    """Build each run's universe from its own CSV files. Failed runs are quarantined with a reason."""
    inputs = Inputs(spark, data_dir)
    fundamentals_df = fundamentals.load_fundamentals(inputs, screen.as_of, ["ebitda"])
    results = run_files.build_universes_from_files(
        inputs.files, fundamentals_df, screen
    )
    Warehouse.at(spark, warehouse).quarantine("runs_without_universe").replace(
        results.troubles
    )
    return results.rows


def csv_snapshot_sink(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the short puts CSV snapshot, truncating strings to 255 characters."""
    snapshot = Warehouse.at(spark, warehouse).snapshot(SHORT_PUTS.source.csv_name)
    snapshot.replace(
        truncate_strings(
            Inputs(spark, data_dir).short_puts.select(*SHORT_PUTS.source.types)
        )
    )
    return snapshot.read_as(SHORT_PUTS.source.schema)


def publish_run_folders(
    spark: SparkSession,
    data_dir: str,
    screen: Screen = DEFAULT_SCREEN,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish each run's reports from its own CSV files and universe. Unmatched records have a null `id`."""
    inputs = Inputs(spark, data_dir)
    store = Warehouse.at(spark, warehouse)
    fundamentals_df = fundamentals.load_fundamentals(inputs, screen.as_of, ["ebitda"])
    universes = run_files.build_universes_from_files(
        inputs.files, fundamentals_df, screen
    )
    result_df = run_reports.publish_runs(
        inputs.files, universes, store, any_date_spelling=screen.any_date_spelling
    )
    return result_df.selectExpr(
        *("run_id", "file_name", "row_no", "id", "symbol", "price", "rank", "expiry"),
        "array_join(transform(others, cell -> cell.name || '=' || coalesce(cell.value, '')), '|') AS other_columns",
    )


def snapshot_all_columns(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Snapshot every column of the captured pages per report, and flag columns outside the expected schema."""
    return snapshots.snapshot_all_columns(
        Inputs(spark, data_dir).pages, Warehouse.at(spark, warehouse)
    )
